"""Loads that validate rows or whole deliveries and quarantine invalid ones instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.jobs.load import LoadResult, load_targets
from loadbay.models.odd_batches import score_deliveries
from loadbay.operators.joins import join_lookup
from loadbay.operators.layouts import conform_to_schema
from loadbay.sizing import fits_broadcast
from loadbay.storage import ScratchSpace
from loadbay.targets import Target


def validate_products(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule each product row fails, or null if it is valid."""
    created_at = F.col("create_at")
    reason = (
        F.when(F.coalesce(F.trim("sensor_serial"), F.lit("")) == "", "no_sensor")
        .when(created_at.isNull(), "no_create_time")
        .when(created_at > F.col("modified_at"), "created_after_delivery")
        .when(F.col("product_expire") < created_at, "expires_before_creation")
    )
    landing_times = deliveries.select("file_id", "modified_at")
    if not fits_broadcast(landing_times):
        # Keep only files with rows created after landing; if few remain, the rows need no shuffle.
        latest = rows.groupBy("file_id").agg(F.max(created_at).alias("latest"))
        flagged = (
            landing_times.join(latest, "file_id")
            .filter("latest > modified_at")
            .drop("latest")
        )
        landing_times = ScratchSpace(rows.sparkSession).keep(flagged)
    joined = join_lookup(rows, landing_times, ["file_id"])
    return joined.withColumn("reason", reason).drop("modified_at")


def load_valid_products(
    rows: DataFrame,
    deliveries: DataFrame,
    target: Target,
    quarantine: Target,
    *,
    load_id: str | None = None,
) -> LoadResult:
    """Append valid rows to the target and invalid rows, with their ``reason``, to ``quarantine``.

    Neither is published unless their combined row count matches the source.
    """
    validated = validate_products(rows, deliveries)
    is_valid = F.col("reason").isNull()
    loads = {
        quarantine: validated.filter(~is_valid),
        target: validated.filter(is_valid).drop("reason"),
    }
    return load_targets(loads, "append", load_id=load_id, expected_rows=rows.count())[
        target
    ]


def load_text_rows(
    rows: DataFrame,
    target: Target,
    quarantine: Target,
    schema: StructType,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Conform all-string rows to ``schema``, append them and return each row's parse result.

    Rows with an unparseable value go to ``quarantine`` with their original text and
    ``bad_column``. A source that is missing a schema column is rejected before any write.
    """
    conformed = conform_to_schema(rows, schema)
    is_valid = F.col("bad_column").isNull()
    loads = {
        quarantine: conformed.filter(~is_valid).drop("typed"),
        target: conformed.filter(is_valid).select("typed.*"),
    }
    load_targets(loads, "append", load_id=load_id, expected_rows=rows.count())
    return conformed


def load_non_anomalous_deliveries(
    rows: DataFrame,
    deliveries: DataFrame,
    target: Target,
    quarantine: Target,
    *,
    load_id: str | None = None,
) -> DataFrame:
    """Append normal deliveries, list anomalous ones in ``quarantine`` and return all scores.

    Files missing from ``deliveries`` are also quarantined.
    """
    scores = score_deliveries(rows, deliveries)
    normal_files = scores.filter(~F.col("held_back")).select("file_id")
    loads = {
        quarantine: scores.filter("held_back").drop("held_back"),
        target: join_lookup(rows, normal_files, ["file_id"], "left_semi"),
    }
    load_targets(loads, "append", load_id=load_id)
    return scores
