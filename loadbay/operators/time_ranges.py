"""Split skewed time ranges and detect gaps in timestamp columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.frames import create_local_df, union_all
from loadbay.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from loadbay.operators.chunks import size_for
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace

RANGES_DDL = (
    "range_start timestamp_ntz, range_end timestamp_ntz, n_splits int, n_rows bigint"
)

_BISECTIONS_PER_SCAN = 10


def split_oversized_ranges(
    df: DataFrame, time_col: str, n_ranges: int, max_rows: int
) -> DataFrame:
    """Bisect a time column's span until no range is oversized, and return the non-empty ranges.

    A range is oversized if it is wider than a microsecond and has more than ``1 / n_ranges`` of
    the non-null rows, or more than ``max_rows``. Ranges include their start and exclude their end.

    Each scan aggregates the oversized ranges into cells that the next ten bisections will not
    split, so six scans narrow a span of decades to single microseconds. The bisection itself
    runs on the per-cell row counts only.
    """
    spark = df.sparkSession
    points = (
        df.select(time_col).dropna().select(epoch_micros(F.col(time_col)).alias("at"))
    )
    n_rows, min_ts, max_ts = points.select(
        F.count("*"), F.min("at"), F.max("at")
    ).first()
    if not n_rows:
        return create_local_df(spark, [], RANGES_DDL)
    row_limit = size_for(n_rows, n_ranges, max_rows)
    root_exprs = [
        f"{min_ts}L AS start",
        f"{max_ts - min_ts + 1}L AS width",
        "0 AS n_splits",
    ]
    if n_rows <= row_limit or min_ts == max_ts:
        ranges = spark.range(1).selectExpr(*root_exprs, f"{n_rows}L AS n_rows")
    else:
        cells = _count_rows_per_cell(points.selectExpr("at", *root_exprs), row_limit)
        ranges = _get_leaf_ranges(cells, row_limit).unionByName(
            _find_hot_timestamps(cells)
        )
    return ranges.select(
        from_epoch_micros(F.col("start")).alias("range_start"),
        from_epoch_micros(F.col("start") + F.col("width")).alias("range_end"),
        "n_splits",
        "n_rows",
    )


def _bisect_range(time_range: Column, n_bisections: Column | int) -> Column:
    """Return the subrange containing ``at`` after ``n_bisections``. Width 1 is never split."""

    def bisect(acc: Column, _: Column) -> Column:
        start = acc["start"]
        width = acc["width"]
        half = F.shiftright(acc["width"], 1)
        in_lower_half = F.col("at") < start + half
        return F.struct(
            F.when(in_lower_half, start).otherwise(start + half).alias("start"),
            F.when(in_lower_half, half).otherwise(width - half).alias("width"),
            (acc["n_splits"] + (half > 0).cast("int")).alias("n_splits"),
        )

    return F.aggregate(F.array_repeat(F.lit(0), n_bisections), time_range, bisect)


def _cell_index() -> Column:
    """Return an index that points in a range share only if a scan's bisections keep them together.

    Rounding shifts a split point by less than a microsecond per bisection from its evenly spaced
    position. Only points within that margin of an evenly spaced boundary need their own cell.
    """
    offset = F.col("at") - F.col("start")
    width = F.col("width")
    # The second term allows for floating-point division error.
    margin = _BISECTIONS_PER_SCAN + width / 2**48
    lower_index, upper_index = (
        F.floor((offset + shift) / width * 2**_BISECTIONS_PER_SCAN)
        for shift in (-margin, margin)
    )
    return F.when(lower_index == upper_index, lower_index).otherwise(-1 - offset)


def _count_rows_per_cell(points: DataFrame, row_limit: int) -> DataFrame:
    """Return the cells from all scans, each with its ``n_rows`` and earliest timestamp, ``at``.

    ``outer`` is the oversized range containing the cell, and ``inner`` is the subrange
    containing it after the scan's bisections.
    """
    scratch = ScratchSpace(points.sparkSession)
    scans = []
    inner_window = Window.partitionBy("inner")
    outer = F.struct("start", "width", "n_splits")
    range_cols = {"outer": outer, "inner": _bisect_range(outer, _BISECTIONS_PER_SCAN)}
    flag_cols = {
        "is_crowded": F.sum("n_rows").over(inner_window) > row_limit,
        "is_instant": F.min("at").over(inner_window)
        == F.max("last").over(inner_window),
    }
    cell_no = _cell_index()
    needs_scan = F.col("is_crowded") & ~F.col("is_instant")
    while True:
        points = points.withColumn("cell_no", cell_no)
        cell_counts = points.groupBy("start", "width", "n_splits", "cell_no").agg(
            F.min("at").alias("at"),
            F.max("at").alias("last"),
            F.count("*").alias("n_rows"),
        )
        flagged_cells = cell_counts.withColumns(range_cols).withColumns(flag_cols)
        cells, n_remaining = scratch.keep_measured(
            flagged_cells, F.count_if(needs_scan)
        )
        scans.append(cells)
        if not n_remaining:
            return union_all(scans)
        oversized = scratch.sized(
            cells.filter(needs_scan).select("start", "cell_no", "inner")
        )
        points = join_lookup(points, oversized, ["start", "cell_no"], "inner").select(
            "at", "inner.*"
        )


def _get_leaf_ranges(cells: DataFrame, row_limit: int) -> DataFrame:
    """Return the ranges from ``outer`` to ``inner`` that need no split but whose parent did."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(_BISECTIONS_PER_SCAN - 1)))
    is_leaf = (F.col("n_rows") <= row_limit) | (F.col("half.width") == 1)
    return (
        cells.withColumn("level", levels)
        .withColumn("parent", _bisect_range(F.col("outer"), F.col("level")))
        .groupBy("parent", _bisect_range(F.col("parent"), 1).alias("half"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("in_parent", F.sum("n_rows").over(Window.partitionBy("parent")))
        .filter(
            (F.col("in_parent") > row_limit) & (F.col("parent.width") > 1) & is_leaf
        )
        .select("half.*", "n_rows")
    )


def _find_hot_timestamps(cells: DataFrame) -> DataFrame:
    """Narrow oversized ranges with a single distinct timestamp to width 1 without rescanning."""
    hot_cells = cells.filter(
        F.col("is_crowded") & F.col("is_instant") & (F.col("inner.width") > 1)
    )
    return hot_cells.withColumn("instant", _bisect_range(F.col("inner"), 63)).select(
        "instant.*", "n_rows"
    )


def find_gaps(df: DataFrame, time_col: Column, longer_than_seconds: int) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_seconds`` for each time gap over the threshold.

    Timestamps are bucketed into slots of ``longer_than_seconds``. No such gap fits inside a slot,
    so only each slot's min and max matter. Slots are compared within blocks of bounded size, and
    then adjacent blocks are compared.
    """
    threshold_micros = longer_than_seconds * MICROS_PER_SECOND
    slots_per_block = 2**19
    time_micros = epoch_micros(time_col)
    slots = (
        df.select(time_micros.alias("at"))
        .groupBy(_floor_div(F.col("at"), threshold_micros).alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .filter(F.col("first").isNotNull())
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("first", "last"))).alias(
        "spans"
    )
    blocks = slots.groupBy(_floor_div(F.col("slot"), slots_per_block)).agg(
        sorted_spans, F.min("first").alias("first"), F.max("last").alias("last")
    )
    next_starts = F.slice("spans", 2, F.size("spans"))["first"].alias("end")
    candidate_gaps = F.arrays_zip(F.col("spans.last").alias("start"), next_starts)
    start, end = F.col("start"), F.col("end")
    return (
        union_all([blocks.select("spans"), blocks.agg(sorted_spans)])
        .select(F.inline(candidate_gaps))
        .filter(end - start > threshold_micros)
        .select(
            from_epoch_micros(start).alias("gap_start"),
            from_epoch_micros(end).alias("gap_end"),
            _floor_div(end - start, MICROS_PER_SECOND).alias("gap_seconds"),
        )
    )


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
