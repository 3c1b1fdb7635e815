import random
from collections import defaultdict
from itertools import groupby

import pytest
import xxhash
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.llm.mixing import MixtureLevel, Mixture, count_words
from tests.llm.support import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows

DDL = "doc_id bigint, domain string, source string, size bigint"


def make_levels(source_weights=None):
    domain = MixtureLevel("domain", F.col("domain"), {"web": 3, "spam": 0})
    return [domain, MixtureLevel("source", F.col("source"), source_weights or {})]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (400, [20, 70, 210, 100]),
        (1600, [20, 200, 600, 780]),
        (10**6, [20, 200, 600, 2000]),
    ],
    ids=[
        "siblings make up a shortage",
        "then the parent's siblings",
        "until all have run out",
    ],
)
def test_redistributes_unused_token_budget(spark, total, expected):
    leaves = [("web", "a", 10), ("web", "b", 100), ("web", "c", 300), (None, "c", 1000)]
    excluded = [("spam", "a", 500), ("web", "banned", 500), ("web", None, None)]
    docs = documents(
        spark, [(n, *leaf) for n, leaf in enumerate(leaves + excluded)], DDL
    )
    levels = make_levels({"web/c": 3, "banned": 0})
    mixture = Mixture(docs, levels, F.col("size"), total_tokens=total, max_epochs=2)
    assert_same_rows(
        mixture.budgets().select("domain", "source", "budget"),
        [
            (*leaf[:2], budget)
            for leaf, budget in zip(leaves + excluded, [*expected, 0, 0, 0])
        ],
    )


def rank(seed, epoch, doc_id):
    state = 42
    for value, width in [(seed, 4), (epoch, 8), (doc_id, 8)]:
        if value is not None:
            state = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), state)
    return state >> 1


def test_each_leaf_samples_full_epochs_then_prefix_closest_to_budget(spark):
    rng = random.Random(1)
    leaves = [("web", "hot")] * 900 + [("web", "rare")] * 70 + [(None, None)] * 500
    rows = [(n, *leaf, rng.randrange(1, 50)) for n, leaf in enumerate(leaves)]
    rows += [*rows[:40], (None, "web", "hot", 7), (None, "web", "hot", 9)]
    docs = documents(spark, rows, DDL).repartition(5)
    mixture = Mixture(
        docs, make_levels(), F.col("size"), share=0.3, max_epochs=3, seed=5
    )

    expected, rows_by_leaf = [], defaultdict(list)
    for row in rows:
        rows_by_leaf[row[1:3]].append(row)
    for domain, source, _, n_tokens, budget in mixture.budgets().collect():
        leaf_rows, (n_epochs, remaining) = rows_by_leaf[domain, source], divmod(
            budget, n_tokens
        )
        expected += [(*row, epoch) for row in leaf_rows for epoch in range(n_epochs)]
        leaf_rows.sort(key=lambda row: rank(5, n_epochs, row[0]))
        for tied_rows in (
            list(group) for _, group in groupby(leaf_rows, lambda row: row[0])
        ):
            size = sum(row[3] for row in tied_rows)
            expected += [(*row, n_epochs) for row in tied_rows if size / 2 < remaining]
            remaining -= size
    assert {epoch for *_, epoch in expected} == {0, 1, 2}
    assert_same_rows(mixture.picks(), expected)
    sampled_df = mixture.documents()
    assert sampled_df.columns == docs.columns
    assert_same_rows(sampled_df.select(docs.columns[:4]), [row[:4] for row in expected])


def test_handles_edge_case_corpora_and_rejects_negative_weights(spark):
    def build_mixture(rows):
        levels = [MixtureLevel("all", F.lit("x"))]
        return Mixture(
            documents(spark, rows), levels, count_words("text"), share=2, max_epochs=2
        )

    assert_same_rows(
        build_mixture(EDGE_CASE_DOCS).documents().select("doc_id", "text"),
        EDGE_CASE_DOCS * 2,
    )
    assert build_mixture([]).picks().isEmpty()
    with pytest.raises(SetupError):
        Mixture(documents(spark, [], DDL), make_levels({"a": -1}), F.col("size"))
