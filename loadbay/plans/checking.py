"""Reconciliation and data profiling plans for the feed and the target."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import union_all
from loadbay.operators import profiles, reconcile, sketches
from loadbay.operators.joins import join_lookup
from loadbay.plans.sandbox import Sandbox
from loadbay.plans.tables import (
    FEED_POSITION_COLUMNS,
    PRODUCT_COLUMNS_SQL,
    read_products,
    read_table,
    read_tables,
    products_equal_sql,
)
from loadbay.products import PRODUCT_COLUMNS, TEXT_COLUMNS, create_date
from loadbay.storage import ScratchSpace

ROW_OCCURRENCES_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, count(*) FILTER (is_source) AS source_copies,
       count(*) FILTER (NOT is_source) AS target_copies
FROM (SELECT {PRODUCT_COLUMNS_SQL}, true AS is_source FROM product_feed
      UNION ALL SELECT {PRODUCT_COLUMNS_SQL}, false FROM product_master)
GROUP BY ALL
"""


def _read_feed_and_master(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_products(spark, data_dir), read_table(spark, data_dir, "product_master")


DAILY_COUNTS_SQL = f"""
SELECT create_at::DATE AS create_date, sum(source_copies)::BIGINT AS source_rows,
       sum(target_copies)::BIGINT AS target_rows, target_rows - source_rows AS difference,
       CASE sign(difference) WHEN 0 THEN 'equal' WHEN -1 THEN 'short' ELSE 'surplus' END AS verdict
FROM ({ROW_OCCURRENCES_SQL}) GROUP BY create_date
"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed and target row counts by creation date."""
    return reconcile.reconcile_counts(
        *_read_feed_and_master(spark, data_dir), by=[create_date()]
    )


DIFFERING_ROWS_SQL = (
    f"SELECT * FROM ({ROW_OCCURRENCES_SQL}) WHERE source_copies <> target_copies"
)


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product rows whose occurrence counts differ between feed and target."""
    return reconcile.reconcile_rows(*_read_feed_and_master(spark, data_dir))


def reconcile_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates and departments where feed and target differ, without shuffling their rows."""
    source, target = (
        reconcile.compute_fingerprints(df, [create_date(), "department_name"])
        for df in _read_feed_and_master(spark, data_dir)
    )
    return reconcile.compare_fingerprints(source, target)


def _in_corrupted_feed_sql(text_expr: str, time_expr: str) -> str:
    select_exprs = (
        f"{(text_expr if c in TEXT_COLUMNS else time_expr).format(c)} AS {c}"
        for c in PRODUCT_COLUMNS
    )
    feed_sql = f"SELECT {', '.join(select_exprs)} FROM product_feed"
    return f"EXISTS (SELECT 1 FROM ({feed_sql}) damaged WHERE {products_equal_sql('damaged', 'held')})"


_TRIMMED = "trim({}, ' ')"
_CUT = "{0} - to_microseconds(microsecond({0}) % 1000)"

CORRUPTION_VERDICTS_SQL = f"""
SELECT {PRODUCT_COLUMNS_SQL}, target_copies, source_copies,
       CASE WHEN source_copies >= target_copies THEN 'intact'
            WHEN source_copies > 0 THEN 'duplicated'
            WHEN {_in_corrupted_feed_sql("{}", _CUT)} THEN 'times_cut'
            WHEN {_in_corrupted_feed_sql(_TRIMMED, "{}")} THEN 'trimmed'
            WHEN {_in_corrupted_feed_sql(_TRIMMED, _CUT)} THEN 'cut_and_trimmed'
            ELSE 'not_in_source' END AS verdict
FROM ({ROW_OCCURRENCES_SQL}) held WHERE target_copies > 0
"""


def diagnose_load_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each target row as intact, duplicated, truncated, trimmed, or not in the feed."""
    return reconcile.diagnose_corruption(*_read_feed_and_master(spark, data_dir))


def _column_profile_sql(table: str, column: str) -> str:
    text_expr, time_expr = (
        (column, "NULL::TIMESTAMP")
        if column in TEXT_COLUMNS
        else ("NULL::VARCHAR", column)
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct,
           max(length({text_expr})) AS max_chars, sum(strlen({text_expr}))::BIGINT AS total_bytes,
           min({time_expr}) AS min_time, max({time_expr}) AS max_time
    FROM {table}
    """


COLUMN_PROFILES_SQL = " UNION ALL ".join(
    _column_profile_sql(table, name)
    for table in ("product_feed", "product_master")
    for name in PRODUCT_COLUMNS
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five product columns in both the feed and the target."""
    tables = zip(
        ("product_feed", "product_master"), _read_feed_and_master(spark, data_dir)
    )
    return union_all(
        profiles.profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables
    )


_TEXT_HAZARD_PATTERNS = {
    "empty": "^$",
    "padded": r"^[ \t]|[ \t]$",
    "comma": ",",
    "quote": '"',
    "backslash": r"\\",
    "line_break": r"[\r\n]",
    "null_like": r"^(\\N|NULL)$",
    "non_ascii": r"[^\x00-\x7f]",
}

HAZARD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{hazard}' AS hazard, count(*) AS n_rows "
    f"FROM product_feed WHERE {condition}"
    for name in PRODUCT_COLUMNS
    for hazard, condition in (
        [
            (h, f"regexp_matches({name}, '{p}')")
            for h, p in _TEXT_HAZARD_PATTERNS.items()
        ]
        if name in TEXT_COLUMNS
        else [("sub_millisecond", f"microsecond({name}) % 1000 <> 0")]
    )
)


def csv_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed values that a lossy CSV dialect would alter or split."""
    return profiles.profile_csv_hazards(read_products(spark, data_dir))


def _key_profile_sql(key_cols: tuple[str, ...]) -> str:
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_cols)
    return f"""
    SELECT '{",".join(key_cols)}' AS key_columns,
           coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_incomplete,
           count(*) FILTER (complete) AS n_keys,
           count(*) FILTER (complete AND n > 1) AS n_clashing_keys,
           coalesce(max(n) FILTER (complete), 0) AS largest_group
    FROM (SELECT {all_not_null} AS complete, count(*) AS n FROM products GROUP BY {", ".join(key_cols)})
    """


KEY_PROFILES_SQL = (
    f"WITH products AS (SELECT DISTINCT {PRODUCT_COLUMNS_SQL} FROM product_feed)"
    + (
        " UNION ALL ".join(
            _key_profile_sql(cols)
            for n in (1, 2, 3)
            for cols in combinations(PRODUCT_COLUMNS, n)
        )
    )
)


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each combination of up to three product columns as a candidate key."""
    return profiles.profile_keys(read_products(spark, data_dir))


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HLL sketches; estimate distinct sensors, products and rows by day and overall."""
    sketch_cols = {
        "sensors": ["sensor_serial"],
        "products": ["product_name"],
        "distinct_rows": PRODUCT_COLUMNS,
    }
    daily_sketches = sketches.build_hll_sketches(
        read_products(spark, data_dir), [create_date()], sketch_cols
    )
    stored_sketches = (
        Sandbox(spark).table("daily_sketches", holding=daily_sketches).read()
    )
    daily_counts = sketches.estimate_distinct(
        stored_sketches, list(sketch_cols), by=["create_date"]
    )
    overall_counts = sketches.estimate_distinct(stored_sketches, list(sketch_cols))
    return daily_counts.selectExpr("'day' AS scope", "*").unionByName(
        overall_counts.selectExpr("'all' AS scope", "*"), allowMissingColumns=True
    )


def approx_read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ``create_at`` bounds that partition the target into 32 balanced ranges."""
    return sketches.estimate_time_bounds(
        read_table(spark, data_dir, "product_master"), "create_at", 32
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments, sensors and products that each account for at least 1% of the feed."""
    return sketches.find_frequent_values(
        read_table(spark, data_dir, "product_feed"), TEXT_COLUMNS
    )


def approx_new_row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter of the target to identify feed rows that are definitely new."""
    feed, master = read_tables(spark, data_dir, "product_feed", "product_master")
    bloom_filter = sketches.RowBloomFilter.write(
        master, Sandbox(spark).path("row_filter")
    )
    flagged_feed = bloom_filter.mark(feed, PRODUCT_COLUMNS, "maybe_loaded")
    return flagged_feed.select(*FEED_POSITION_COLUMNS, "maybe_loaded")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 100 feed rows per department and look them up in the target."""
    feed, master = read_tables(spark, data_dir, "product_feed", "product_master")
    sample = sketches.sample_per_group(
        feed, "department_name", FEED_POSITION_COLUMNS, size=100
    )
    sample = ScratchSpace(spark).keep(sample)
    # Semi-join against the small sample so the target is scanned but need not be shuffled.
    sample_keys = sample.select(*PRODUCT_COLUMNS).distinct()
    matches = join_lookup(master, sample_keys, PRODUCT_COLUMNS, "left_semi").distinct()
    flagged_sample = join_lookup(
        sample, matches.withColumn("found", F.lit(True)), PRODUCT_COLUMNS
    )
    in_target = F.col("found").isNotNull().alias("in_target")
    return flagged_sample.select(
        *FEED_POSITION_COLUMNS, "department_name", "group_rows", in_target
    )
