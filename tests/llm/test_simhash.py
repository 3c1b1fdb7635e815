import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from loadbay.frames import create_local_df
from loadbay.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    fingerprint_to_hex,
    near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, lowered_words, generate_text
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = lowered_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_similar_pairs(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force_search(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 600) for _ in range(8)]
    rows = [
        *EDGE_CASE_DOCS,
        *((n, originals[n % 8] + generate_text(rng, n % 9)) for n in range(10, 90)),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    keyed_fingerprints = {
        doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None
    }
    groups = reference_connected_components(
        keyed_fingerprints, brute_force_similar_pairs(keyed_fingerprints)
    )
    assert len(set(groups.values())) < len(set(keyed_fingerprints.values())) - 10

    docs = documents(spark, rows)
    result_df = near_duplicate_groups(docs).withColumn(
        "fingerprint", fingerprint_to_hex("fingerprint")
    )
    assert_same_rows(
        result_df, [(n, f"{fingerprints[n]:016x}", groups.get(n)) for n, _ in rows]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [r for r in rows if groups.get(r[0]) == r[0]],
    )


@pytest.mark.parametrize(("distance", "max_cell_rows"), [(3, 150), (6, 4096)])
def test_splitting_dense_buckets_preserves_connected_components(
    spark, distance, max_cell_rows
):
    rng = random.Random(4)

    def flip_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [flip_bits(2**64 - 1, rng.randrange(9)) for _ in range(700)]
    values += [rng.getrandbits(64) for _ in range(200)]
    fingerprints = dict(
        enumerate({*values, *(flip_bits(value, distance) for value in values[-300:])})
    )
    signed = np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    nodes_df = create_local_df(
        spark, zip(fingerprints, signed), "node bigint, fingerprint bigint"
    )
    edges = hamming_links(nodes_df, distance, max_cell_rows).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_similar_pairs(fingerprints, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
