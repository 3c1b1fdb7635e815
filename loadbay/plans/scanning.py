"""Plans that scan, count, sort and partition sources before a load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.frames import run_concurrently, create_local_df, union_all
from loadbay.operators import chunks, ordering
from loadbay.operators.layouts import COLUMN_DIFF_DDL, diff_schemas
from loadbay.operators.time_ranges import split_oversized_ranges
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import (
    FEED_POSITION_COLUMNS,
    TABLE_SCHEMAS,
    PRODUCT_COLUMNS_SQL,
    read_table,
    read_tables,
    table_path,
)
from loadbay.products import PRODUCT_COLUMNS, PRODUCT_LAYOUT, PRODUCT_SORT_COLUMNS
from loadbay.reports.deliveries import get_latest_per_path
from loadbay.sources.landing import scan_landing_folder
from loadbay.sources.parquet import scan_parquet
from loadbay.sources.replay import restore_parquet_files
from loadbay.targets.parquet_files import write_balanced_shards

PRODUCT_SOURCES = [
    "product_feed",
    "product_feed_text",
    "product_feed_wide",
    "product_master",
]
PLANNED_CHUNK_SIZES = [1_000, 100_000, 1_000_000]
N_WRITERS = 32

BATCH_TIME_SQL = r"""
CASE WHEN regexp_full_match(file_path, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])-\d\d-[0-5]\d\.parquet')
          AND file_path >= '0001'
     THEN try_strptime(file_path[:19], '%Y-%m-%d %H-%M-%S') END
"""

LANDED_ROWS_SQL = f"""
WITH newest AS (
    SELECT * FROM source_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
)
SELECT file_path, {BATCH_TIME_SQL} AS batch_time, {PRODUCT_COLUMNS_SQL}
FROM product_feed JOIN newest USING (file_id)
WHERE file_path LIKE '%.parquet' AND file_path NOT LIKE '%/%' AND file_path[1] NOT IN ('.', '_')
"""


def scan_landing_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest delivery per path to the landing folder and read ``*.parquet``."""
    feed_df, deliveries_df = read_tables(
        spark, data_dir, "product_feed", "source_files"
    )
    landing_dir = Sandbox(spark).path("landing")
    restore_parquet_files(
        feed_df.drop("row_no"), get_latest_per_path(deliveries_df), landing_dir
    )
    return scan_landing_folder(spark, landing_dir, layout_if_empty=PRODUCT_LAYOUT)


MERGED_SCHEMAS_SQL = (
    "SELECT * FROM product_feed UNION ALL BY NAME SELECT * FROM product_feed_wide"
)


def scan_merged_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batches with the old and new schemas as one source, using schema merging."""
    paths = [
        table_path(data_dir, name) for name in ("product_feed", "product_feed_wide")
    ]
    return scan_parquet(spark, paths, merge_schemas=True)


def schema_contract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's merged Parquet schema with the five-column target schema."""

    def diff_table_schema(name: str) -> list[tuple]:
        actual_schema = scan_parquet(
            spark, table_path(data_dir, name), merge_schemas=True
        ).schema
        return [(name, *diff) for diff in diff_schemas(PRODUCT_LAYOUT, actual_schema)]

    results = run_concurrently(
        spark, *(partial(diff_table_schema, name) for name in PRODUCT_SOURCES)
    )
    diffs = [diff for table_diffs in results for diff in table_diffs]
    return create_local_df(spark, diffs, f"table_name string, {COLUMN_DIFF_DDL}")


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}"
    for name in TABLE_SCHEMAS
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in all nine tables using their Parquet footers."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, df in zip(TABLE_SCHEMAS, read_tables(spark, data_dir, *TABLE_SCHEMAS))
    )


CHUNK_RANGES_SQL = f"""
WITH sizes AS (
    SELECT table_name, n_rows AS total, unnest({PLANNED_CHUNK_SIZES})::BIGINT AS chunk_size
    FROM ({ROW_COUNTS_SQL}) WHERE table_name IN ('product_feed', 'product_feed_text')
), starts AS (SELECT *, unnest(range(0, total, chunk_size)) AS row_start FROM sizes)
SELECT table_name, chunk_size, row_start // chunk_size AS chunk_id, row_start,
       least(row_start + chunk_size, total) AS row_end, row_end - row_start AS n_rows
FROM starts
"""


def chunk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row ranges for chunked loads of two sources at three chunk sizes."""
    table_names = ["product_feed", "product_feed_text"]
    row_counts = run_concurrently(
        spark, *(df.count for df in read_tables(spark, data_dir, *table_names))
    )
    return union_all(
        chunks.plan_chunks(spark, n_rows, chunk_size).selectExpr(
            f"'{name}' AS table_name", f"{chunk_size}L AS chunk_size", "*"
        )
        for name, n_rows in zip(table_names, row_counts)
        for chunk_size in PLANNED_CHUNK_SIZES
    )


_NUMBERED_MASTER_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS FIRST" for name in PRODUCT_SORT_COLUMNS)}) - 1
           AS row_pos,
       count(*) OVER () AS total, *
FROM product_master
"""

MIDDLE_SLICE_SQL = f"""
SELECT row_pos, {PRODUCT_COLUMNS_SQL} FROM ({_NUMBERED_MASTER_SQL})
WHERE row_pos >= total // 2 AND row_pos < total // 2 + least((total + 7) // 8, 1000000)
"""


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, chunk-sized slice starting at the target's midpoint."""
    master_df = read_table(spark, data_dir, "product_master")
    n_rows = master_df.count()
    return ordering.slice_rows(
        master_df, PRODUCT_SORT_COLUMNS, n_rows // 2, chunks.size_for(n_rows, 8)
    )


MASTER_CHUNKS_SQL = f"""
SELECT row_pos, row_pos // 1000 AS chunk_id, {PRODUCT_COLUMNS_SQL} FROM ({_NUMBERED_MASTER_SQL})
"""


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the target's rows deterministically and assign them to 1,000-row chunks."""
    return chunks.assign_chunks(
        read_table(spark, data_dir, "product_master"), PRODUCT_SORT_COLUMNS, 1000
    )


def rebalance_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as 32 evenly sized shards, regardless of skew in the input file sizes."""
    feed_df = read_table(spark, data_dir, "product_feed")
    sharded_df = write_balanced_shards(
        feed_df, Sandbox(spark).path("shares"), N_WRITERS
    )
    return sharded_df.select(*FEED_POSITION_COLUMNS, "share_no", *PRODUCT_COLUMNS)


BISECTED_RANGES_SQL = """
WITH RECURSIVE points AS (
    SELECT epoch_us(create_at) AS t FROM product_feed WHERE create_at IS NOT NULL
), ranges(low, high, n_splits, n_rows, cap) AS (
    SELECT min(t), max(t) + 1, 0, count(*), least((count(*) + 63) // 64, 1000000) FROM points
    UNION ALL
    SELECT if(t < middle, low, middle), if(t < middle, middle, high), n_splits + 1, count(*), cap
    FROM (SELECT *, low + (high - low) // 2 AS middle FROM ranges
          WHERE n_rows > cap AND high - low > 1)
    JOIN points ON t >= low AND t < high
    GROUP BY ALL
)
SELECT make_timestamp(low) AS range_start, make_timestamp(high) AS range_end, n_splits, n_rows
FROM ranges WHERE n_rows > 0 AND (n_rows <= cap OR high - low = 1)
"""


def split_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into time ranges small enough to load or validate individually."""
    feed_df = read_table(spark, data_dir, "product_feed")
    return split_oversized_ranges(
        feed_df, "create_at", n_ranges=64, max_rows=chunks.MAX_CHUNK_ROWS
    )
