"""Tests for Spark physical plans when no input is small enough to broadcast."""

import re

import pytest

from loadbay.operators.ordering import write_sorted_copy
from loadbay.plans import checking, history, landing, scanning
from tests.support import numbers

pytestmark = pytest.mark.usefixtures("like_a_cluster")

REPORTS = [
    checking.reconcile_rows,
    checking.reconcile_fingerprints,
    checking.diagnose_load_damage,
    landing.pending_files,
    landing.file_load_completeness,
    landing.late_row_report,
    history.run_audit_summary,
    history.route_throughput,
    history.chunk_resume_points,
    history.overlapping_runs,
    scanning.assign_chunks,
]


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("plan", REPORTS, ids=[plan.__name__ for plan in REPORTS])
def test_report_plans_avoid_non_scalable_operators(spark, odd_tables, explain, plan):
    forbidden_operators = (
        "Cartesian|NestedLoop|SinglePartition|BroadcastExchange|EvalPython"
    )
    assert not re.findall(forbidden_operators, explain(plan(spark, odd_tables)))


def test_count_plans_prune_unused_columns(spark, odd_tables, explain):
    def get_read_schemas(plan):
        return set(
            re.findall(r"ReadSchema: struct<(.*)>", explain(plan(spark, odd_tables)))
        )

    assert get_read_schemas(scanning.table_row_counts) == {""}
    assert get_read_schemas(checking.reconcile_counts) == {"create_at:timestamp_ntz"}


def test_reconcile_rows_uses_one_shuffle(spark, odd_tables, explain):
    assert explain(checking.reconcile_rows(spark, odd_tables)).count(") Exchange") == 1


def test_chunk_read_prunes_files_and_pushes_down_filters(spark, explain):
    sorted_copy = write_sorted_copy(numbers(spark, 800), ["id"])
    chunk_df = sorted_copy.slice(0, 10)
    assert len(chunk_df.inputFiles()) == 1 < len(sorted_copy.files)
    assert re.search(r"PushedFilters: .*LessThanOrEqual", explain(chunk_df))
