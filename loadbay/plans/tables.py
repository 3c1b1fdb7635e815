"""Schemas and readers for the plant's tables."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.products import PRODUCT_COLUMNS

_PRODUCT_DDL = (
    "department_name string, sensor_serial string, create_at timestamp_ntz, product_name string, "
    "product_expire timestamp_ntz"
)

TABLE_SCHEMAS = {
    # Every delivered row, with its source file ID and position within that file.
    "product_feed": f"file_id bigint, row_no bigint, {_PRODUCT_DDL}",
    # Batches from a producer that writes every field as a string.
    "product_feed_text": (
        "record_id bigint, sensor_serial string, product_name string, product_expire string, "
        "create_at string, department_name string, shift_note string"
    ),
    # Batches with a newer schema.
    "product_feed_wide": (
        "record_id bigint, sensor_serial string, create_at timestamp_ntz, product_name string, "
        "product_expire timestamp_ntz, quantity int, unit_price decimal(12,4), weight_kg double, "
        "passed_check boolean, packed_on date, tag_bytes binary, temperatures array<float>, "
        "device struct<firmware:string,battery_pct:int>"
    ),
    # Initial contents of the target, before a job starts.
    "product_master": _PRODUCT_DDL,
    # One row per delivery of a file to the landing folder.
    "source_files": (
        "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp_ntz"
    ),
    # A CSV staging folder, one row per file with its full binary content.
    "staged_files": "staged_id bigint, file_path string, modified_at timestamp_ntz, content binary",
    # Manifest of previously loaded files.
    "load_manifest": (
        "target_name string, file_path string, size_bytes bigint, modified_at timestamp_ntz, "
        "loaded_at timestamp_ntz"
    ),
    # One row per attempt of a daily load.
    "load_runs": (
        "run_id bigint, retry_of bigint, target_name string, route string, save_mode string, "
        "chunk_size bigint, max_records_per_file bigint, executor_cores int, "
        "executor_instances int, executor_memory_gb int, source_rows bigint, "
        "scheduled_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "run_state string"
    ),
    # Progress events logged by each load attempt.
    "load_events": (
        "event_id bigint, run_id bigint, logged_at timestamp_ntz, unit_no int, unit_state string, "
        "n_rows bigint, message string"
    ),
}

FEED_POSITION_COLUMNS = ["file_id", "row_no"]

# The product columns as a SQL select list.
PRODUCT_COLUMNS_SQL = ", ".join(PRODUCT_COLUMNS)


def products_equal_sql(left: str, right: str) -> str:
    """Build a null-safe SQL equality condition on the product columns of two relations."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in PRODUCT_COLUMNS
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_products(
    spark: SparkSession, data_dir: str, name: str = "product_feed"
) -> DataFrame:
    """Read the five product columns from a table (``product_feed`` by default)."""
    return read_table(spark, data_dir, name).select(*PRODUCT_COLUMNS)
