"""Detect anomalous deliveries against a learned baseline and flag them for quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.hashing import row_hash
from loadbay.functions.times import MICROS_PER_HOUR, epoch_micros
from loadbay.products import PRODUCT_COLUMNS, PRODUCT_LAYOUT
from loadbay.storage import ScratchSpace

# A delivery is anomalous beyond this many robust standard deviations from the median.
ANOMALY_THRESHOLD = 5.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def profile_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``null_share``, ``repeat_share`` and ``delay_hours`` per delivery.

    The delay is measured from the median creation time to file arrival, so it is robust to outlier
    timestamps. A file that has rows but is missing from ``deliveries`` has a null ``file_path``.
    """
    n_nulls = sum(F.col(name).isNull().cast("int") for name in PRODUCT_COLUMNS)
    file_stats = (
        rows.groupBy("file_id", row_hash(PRODUCT_LAYOUT))
        .agg(
            F.count("*").alias("copies"),
            F.sum(n_nulls).alias("n_nulls"),
            F.min(epoch_micros(F.col("create_at"))).alias("created"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("n_nulls") / F.sum("copies") / len(PRODUCT_COLUMNS)).alias(
                "null_share"
            ),
            (1 - F.count("*") / F.sum("copies")).alias("repeat_share"),
            F.percentile_approx("created", 0.5).alias("created"),
        )
    )
    delay = (epoch_micros(F.col("modified_at")) - F.col("created")) / MICROS_PER_HOUR
    return deliveries.join(file_stats, "file_id", "full").select(
        "file_id",
        "file_path",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "null_share",
        "repeat_share",
        delay.alias("delay_hours"),
    )


def _anomaly_features() -> dict[str, tuple[Column, Column]]:
    """Return each feature, transformed to be roughly normal, with its expected sampling noise.

    After the arcsine transform, a proportion of n values has standard error 1 / (2 * sqrt(n))
    regardless of its level, so two nulls in a tiny file are not flagged as an anomaly. The log
    transform of size puts an empty file far below even a single-row file.
    """
    n_rows = F.greatest("n_rows", F.lit(1))
    return {
        "size": (F.log(F.col("n_rows") + 0.001), F.lit(0.1)),
        "nulls": (
            F.asin(F.sqrt("null_share")),
            0.5 / F.sqrt(n_rows * len(PRODUCT_COLUMNS)),
        ),
        "repeats": (F.asin(F.sqrt("repeat_share")), 0.5 / F.sqrt(n_rows)),
        "delay": (F.asinh("delay_hours"), F.lit(0.25)),
    }


def score_deliveries(
    rows: DataFrame, deliveries: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return delivery profiles with anomaly score ``oddness``, ``oddest_trait`` and ``held_back``.

    The baseline is the median and quartiles of each feature over all deliveries, which are robust
    to outliers. A file missing from ``deliveries`` is flagged for quarantine as ``unlisted``.
    """
    profiles = ScratchSpace(rows.sparkSession).keep(
        profile_deliveries(rows, deliveries)
    )
    features = _anomaly_features()
    quartiles = profiles.select(
        *(
            F.percentile_approx(value, [0.25, 0.5, 0.75])
            for value, _ in features.values()
        )
    ).first()
    scores = []
    for (name, (value, noise_std)), feature_quartiles in zip(
        features.items(), quartiles
    ):
        q1, median, q3 = feature_quartiles or (0.0, 0.0, 0.0)
        score = F.abs(value - median) / F.hypot(noise_std, (q3 - q1) / _NORMAL_IQR)
        scores.append(
            F.struct(score.alias("oddness"), F.lit(name).alias("oddest_trait"))
        )
    scored = profiles.withColumn("oddest", F.greatest(*scores))
    is_unlisted = F.col("file_path").isNull()
    top_feature = F.when(is_unlisted, "unlisted").otherwise(
        F.col("oddest.oddest_trait")
    )
    return scored.select(
        *profiles.columns,
        "oddest.oddness",
        top_feature.alias("oddest_trait"),
        (is_unlisted | (F.col("oddest.oddness") > threshold)).alias("held_back"),
    )
