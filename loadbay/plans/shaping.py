"""Plans that validate or transform rows during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs import reshaping, screening
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import (
    PRODUCT_COLUMNS_SQL,
    read_products,
    read_table,
    read_tables,
    table_path,
)
from loadbay.products import PRODUCT_COLUMNS, PRODUCT_LAYOUT
from loadbay.sources.parquet import open_source


def _parse_source_timestamp_sql(column: str) -> str:
    time_pattern = r"[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    tz_pattern = r"(Z|[+-]\d\d:\d\d)"
    trimmed = f"trim(raw.{column}, ' ')"
    return rf"""
    CASE WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d({time_pattern}{tz_pattern}?)?') AND {trimmed} >= '0001'
         THEN try_cast(regexp_replace({trimmed}, '{tz_pattern}$', '') AS TIMESTAMP) END
    """


TYPED_TEXT_ROWS_SQL = f"""
WITH parsed AS (
    SELECT *, {_parse_source_timestamp_sql("create_at")} AS created,
           {_parse_source_timestamp_sql("product_expire")} AS expires,
           CASE WHEN create_at IS NOT NULL AND created IS NULL THEN 'create_at'
                WHEN product_expire IS NOT NULL AND expires IS NULL THEN 'product_expire'
           END AS bad_column
    FROM product_feed_text raw
)
SELECT record_id, department_name, sensor_serial, created AS create_at, product_name,
       expires AS product_expire, bad_column IS NULL AS accepted, bad_column
FROM parsed
"""


def conform_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load string-typed batches cast to the target schema and return each row's parse result."""
    sandbox = Sandbox(spark)
    conformed_df = screening.load_text_rows(
        open_source(spark, table_path(data_dir, "product_feed_text"), PRODUCT_LAYOUT),
        sandbox.table("product_master"),
        sandbox.table("unreadable_rows"),
        PRODUCT_LAYOUT,
    )
    is_accepted = F.col("bad_column").isNull().alias("accepted")
    return conformed_df.select("record_id", "typed.*", is_accepted, "bad_column")


ROW_VERDICTS_SQL = f"""
SELECT file_id, row_no, {PRODUCT_COLUMNS_SQL},
       CASE WHEN coalesce(trim(sensor_serial, ' '), '') = '' THEN 'no_sensor'
            WHEN create_at IS NULL THEN 'no_create_time'
            WHEN create_at > modified_at THEN 'created_after_delivery'
            WHEN product_expire < create_at THEN 'expires_before_creation'
            ELSE 'loaded' END AS verdict
FROM product_feed LEFT JOIN source_files USING (file_id)
"""


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid feed rows, quarantine the rest, and return both with their validation status."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("product_rows")
    quarantine = sandbox.table("invalid_rows")
    screening.load_valid_products(feed_df, deliveries_df, target, quarantine)
    loaded_df = target.read().withColumn("verdict", F.lit("loaded"))
    return loaded_df.unionByName(
        quarantine.read().withColumnRenamed("reason", "verdict")
    )


def detect_odd_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deliveries by size, nulls, duplicates and delay, and load the non-anomalous ones."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    sandbox = Sandbox(spark)
    target = sandbox.table("product_rows")
    quarantine = sandbox.table("held_back_deliveries")
    return screening.load_non_anomalous_deliveries(
        feed_df, deliveries_df, target, quarantine
    )


SCHEMA_EVOLUTION_SQL = """
SELECT * FROM product_master UNION ALL BY NAME
SELECT * EXCLUDE (tag_bytes, temperatures, device) FROM product_feed_wide
"""


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append batches with the new schema, adding their non-binary scalar columns to the target."""
    master_df, wide_df = read_tables(
        spark, data_dir, "product_master", "product_feed_wide"
    )
    target = Sandbox(spark).table("product_master", holding=master_df)
    reshaping.append_widening(wide_df, target)
    return target.read()


PARENTS_WITH_READINGS_SQL = """
WITH readings AS (
    SELECT record_id, (generate_subscripts(temperatures, 1) - 1)::INTEGER AS reading_no,
           unnest(temperatures) AS temperature
    FROM product_feed_wide
)
SELECT record_id, reading_no, sensor_serial, create_at, device.firmware AS device_firmware,
       device.battery_pct AS device_battery_pct, lower(hex(tag_bytes)) AS tag_hex,
       len(temperatures)::INTEGER AS n_temperatures, temperature
FROM product_feed_wide LEFT JOIN readings USING (record_id)
"""


def nested_to_flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested batches into parent and child tables and return the joined result."""
    sandbox = Sandbox(spark)
    parent_table = sandbox.table("packs")
    readings_table = reshaping.ChildTable(
        sandbox.table("pack_temperatures"), "reading_no", "temperature"
    )
    wide_df = read_table(spark, data_dir, "product_feed_wide")
    reshaping.load_flattened(
        wide_df, "record_id", parent_table, {"temperatures": readings_table}
    )
    joined_df = parent_table.read().join(
        readings_table.target.read(), "record_id", "left"
    )
    return joined_df.select(
        "record_id",
        "reading_no",
        "sensor_serial",
        "create_at",
        "device_firmware",
        "device_battery_pct",
        "tag_hex",
        "n_temperatures",
        "temperature",
    )


def normalized_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load master, then feed, into a fact table and three lookups; return denormalized rows."""
    sandbox = Sandbox(spark)
    fact_table = sandbox.table("registrations")
    lookups = [
        reshaping.LookupTable(
            sandbox.table("departments"), "department_id", "department_name"
        ),
        reshaping.LookupTable(sandbox.table("sensors"), "sensor_id", "sensor_serial"),
        reshaping.LookupTable(sandbox.table("products"), "product_id", "product_name"),
    ]
    for load_no, name in enumerate(["product_master", "product_feed"], start=1):
        products_df = read_products(spark, data_dir, name)
        reshaping.load_normalized(
            products_df, fact_table, lookups, load_id=str(load_no)
        )
    return reshaping.denormalize_facts(fact_table.read_with_load_id(), lookups).select(
        F.col("load_id").cast("int").alias("load_no"),
        *(lookup.id_column for lookup in lookups),
        *PRODUCT_COLUMNS,
    )
