"""Schema and daily load schedule of the product table used by the built-in jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Target table name and schema. Every column is nullable and there is no primary key.
PRODUCT_TABLE = "product.product_master"
PRODUCT_LAYOUT = StructType(
    [
        StructField("department_name", StringType()),
        StructField("sensor_serial", StringType()),
        StructField("create_at", TimestampNTZType()),
        StructField("product_name", StringType()),
        StructField("product_expire", TimestampNTZType()),
    ]
)
PRODUCT_COLUMNS = PRODUCT_LAYOUT.fieldNames()
TEXT_COLUMNS = ["department_name", "sensor_serial", "product_name"]

# Sort order for numbering product rows that have no source position.
PRODUCT_SORT_COLUMNS = [
    "create_at",
    "sensor_serial",
    "department_name",
    "product_name",
    "product_expire",
]

# The daily load starts at 01:00 and should finish within 30 minutes.
RUN_HOUR = 1
LOAD_SLA_SECONDS = 1800


def create_date() -> Column:
    """Return the product's registration date, derived from ``create_at``."""
    return F.col("create_at").cast("date").alias("create_date")


def with_create_date(df: DataFrame) -> DataFrame:
    return df.withColumn("create_date", create_date())
