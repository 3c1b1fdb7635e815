"""Tests for loads that reshape rows: normalization, schema evolution, flattening and parsing."""

import pytest

from loadbay import PRODUCT_LAYOUT
from loadbay.errors import SchemaMismatchError
from loadbay.jobs.reshaping import (
    ChildTable,
    SchemaChange,
    LookupTable,
    append_widening,
    load_flattened,
)
from loadbay.jobs.screening import load_text_rows
from loadbay.plans import shaping
from loadbay.plans.tables import PRODUCT_COLUMNS_SQL
from tests.support import (
    assert_same_rows,
    to_multiset,
    numbers,
    read_rows,
    make_table_df,
)


def test_normalized_rows_round_trip_with_one_id_per_value(spark, odd_tables):
    actual_rows = list(
        to_multiset(shaping.normalized_load(spark, odd_tables)).elements()
    )
    master_rows = read_rows(odd_tables, "product_master", f"1, {PRODUCT_COLUMNS_SQL}")
    feed_rows = read_rows(odd_tables, "product_feed", f"2, {PRODUCT_COLUMNS_SQL}")
    assert_same_rows(
        [(row[0], *row[4:]) for row in actual_rows], master_rows + feed_rows
    )
    for id_index, text_index in [(1, 4), (2, 5), (3, 7)]:
        pairs = {(row[id_index], row[text_index]) for row in actual_rows}
        assert (None, None) in pairs
        assert [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2


@pytest.mark.usefixtures("tiny_splits", "like_a_cluster")
def test_surrogate_keys_from_parallel_tasks_are_unique_compact_and_stable(
    spark, sandbox
):
    lookup = LookupTable(sandbox.table("labels"), "label_id", "label")
    lookup.add_unseen(numbers(spark, 3000))
    before = dict(lookup.target.read().collect())
    lookup.add_unseen(numbers(spark, 2000, 5000))
    after = dict(lookup.target.read().collect())
    assert len(lookup.target.read().inputFiles()) > 4
    assert before.items() <= after.items()
    assert len(after) == len(set(after.values())) == 5000
    assert min(after) >= 1 and max(after) < 7500


def test_schema_evolution_reports_changes_and_keeps_existing_files(spark, sandbox):
    table = sandbox.table("t", holding=numbers(spark, 1))
    original_files = set(table.read().inputFiles())
    evolved_df = spark.range(1, 2).selectExpr(
        "true AS checked", "id", "array(1) AS readings"
    )
    assert append_widening(evolved_df, table) == SchemaChange(
        ["checked"], ["label"], ["readings"]
    )
    assert_same_rows(table.read(), [(0, "row 0", None), (1, None, True)])
    assert original_files < set(table.read().inputFiles())
    with pytest.raises(SchemaMismatchError, match="wrong_type"):
        append_widening(evolved_df.selectExpr("string(id) AS id", "1 AS more"), table)
    assert table.layout().names == ["id", "label", "checked"]


def test_flattens_array_of_structs_and_rejects_map(spark, sandbox):
    df = spark.range(1).selectExpr(
        "id", "array(named_struct('tag_bytes', x'0A'), null) AS packs"
    )
    parent = sandbox.table("parent")
    child = ChildTable(sandbox.table("child"), "pack_no", "pack")
    with pytest.raises(SchemaMismatchError, match="pairs"):
        load_flattened(
            df.selectExpr("*", "map(1, 2) AS pairs"), "id", parent, {"packs": child}
        )
    load_flattened(df, "id", parent, {"packs": child}, "error")
    assert child.target.layout().names == ["id", "pack_no", "pack_tag_hex"]
    assert_same_rows(child.target.read(), [(0, 0, "0a"), (0, 1, None)])
    assert_same_rows(parent.read(), [(0, 2)])


def test_unparseable_rows_are_quarantined_with_raw_values(spark, sandbox):
    raw_rows = [
        (1, "S-1", "jam", None, "2025-03-01", "", None),
        (2, "S-2", "", "soon", "", None, "x"),
    ]
    df = make_table_df(spark, "product_feed_text", raw_rows)
    target = sandbox.table("t")
    quarantine = sandbox.table("quarantine")
    with pytest.raises(SchemaMismatchError, match="product_name"):
        load_text_rows(df.drop("product_name"), target, quarantine, PRODUCT_LAYOUT)
    assert not (target.exists() or quarantine.exists())
    load_text_rows(df, target, quarantine, PRODUCT_LAYOUT)
    assert (target.layout(), target.count()) == (PRODUCT_LAYOUT, 1)
    assert_same_rows(quarantine.read(), [(*raw_rows[1], "create_at")])
