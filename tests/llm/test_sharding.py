import numpy as np
import pyarrow.parquet as pq

from loadbay.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.llm.support import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows

KEYS = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)


def reference_jump_hash(key, n_shards):
    next_shard = 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_vectorized_jump_hash_matches_scalar_reference():
    for n_shards in (1, 8, 2**31 - 1):
        expected = [reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()]
        assert jump_hash(KEYS[:500], n_shards).tolist() == expected


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 9)
    assert set(after[before != after]) == {8}
    assert np.allclose(np.bincount(after), len(KEYS) / 9, rtol=0.05)


def test_slots_are_contiguous_and_files_are_in_slot_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "x") for n in range(10, 200)),
        *((500, str(n)) for n in range(100)),
    ]
    docs = documents(spark, rows).withColumnRenamed("tie", "slot").repartition(5)
    sharded_df = assign_shards(docs, "doc_id", 3)
    assert sharded_df.columns == [*docs.drop("slot").columns, "shard", "slot"]
    actual = sorted(sharded_df.select("shard", "slot", "doc_id", "text").collect())
    assert_same_rows([row[2:] for row in actual], rows)

    write_shards(docs, "doc_id", 3, str(tmp_path / "out"))
    for shard in range(3):
        shard_rows = [row for row in actual if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        stored = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [(row["doc_id"], row["text"]) for row in stored] == [
            row[2:] for row in shard_rows
        ]

    resharded = assign_shards(docs, "doc_id", 5).select("doc_id", "shard").collect()
    moved = dict(
        find_rows_to_move(docs, "doc_id", 3, 5).select("doc_id", "shard").collect()
    )
    assert dict(resharded) == {row.doc_id: row.shard for row in actual} | moved


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), "doc_id", 8).isEmpty()
