import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from loadbay.frames import create_local_df
from loadbay.operators.time_ranges import find_gaps, split_oversized_ranges
from tests.support import assert_same_rows

MICROSECOND = timedelta(microseconds=1)
START = datetime(2025, 3, 30, 2, 30)


def make_timestamps_df(spark, times):
    return create_local_df(
        spark, [(time,) for time in [*times, None]], "at timestamp_ntz"
    )


def bisect_time_range(times, start, end, max_rows, n_splits=0):
    times_in_range = [time for time in times if start <= time < end]
    if len(times_in_range) <= max_rows or end - start == MICROSECOND:
        return [(start, end, n_splits, len(times_in_range))] if times_in_range else []
    midpoint = start + (end - start) // MICROSECOND // 2 * MICROSECOND
    halves = ((start, midpoint), (midpoint, end))
    return [
        subrange
        for half in halves
        for subrange in bisect_time_range(times_in_range, *half, max_rows, n_splits + 1)
    ]


CASES = {
    "one row": [START],
    "one instant": [START] * 9,
    "neighbouring instants": [START + MICROSECOND * (n % 3) for n in range(30)],
    "every instant of an odd width": [START + MICROSECOND * n for n in range(45_055)],
    "crowded and far off": [
        datetime(1, 1, 1),
        datetime(9999, 12, 31),
        *[START] * 30,
        *(START + MICROSECOND * n**3 for n in range(60)),
    ],
}


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("times", CASES.values(), ids=CASES)
def test_split_ranges_match_reference_bisection(spark, times):
    max_rows = min(-(-len(times) // 8), 5)
    expected = bisect_time_range(times, min(times), max(times) + MICROSECOND, max_rows)
    assert_same_rows(
        split_oversized_ranges(make_timestamps_df(spark, times), "at", 8, 5), expected
    )


def test_gaps_match_sort_based_reference(spark):
    rng = random.Random(5)
    minute_offsets = [rng.randrange(-3000, 3000) for _ in range(150)]
    times = [datetime(1970, 1, 1) + timedelta(minutes=n) for n in minute_offsets]
    times += [
        START,
        START,
        START + timedelta(seconds=3600),
        START + timedelta(seconds=7201),
    ]
    times += [datetime(1, 1, 1), datetime(9999, 1, 1)]
    intervals = [
        (start, end, int((end - start).total_seconds()))
        for start, end in pairwise(sorted(times))
    ]
    gaps_df = find_gaps(make_timestamps_df(spark, times), F.col("at"), 3600)
    assert_same_rows(
        gaps_df, [interval for interval in intervals if interval[2] > 3600]
    )


def test_too_few_timestamps_return_empty_results(spark):
    assert (
        split_oversized_ranges(make_timestamps_df(spark, []), "at", 8, 5).count() == 0
    )
    assert find_gaps(make_timestamps_df(spark, []), F.col("at"), 3600).count() == 0
    assert find_gaps(make_timestamps_df(spark, [START]), F.col("at"), 3600).count() == 0
