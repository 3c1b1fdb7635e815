"""Decontamination tests. The benchmark items and their edited copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.frames import create_local_df
from loadbay.llm.cgk import best_match
from loadbay.llm.decontamination import (
    ItemIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_same_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for word in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (word != target_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["other"], ["added", words[i]]])
    return " ".join(words)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=5),
    st.lists(st.integers(0, 2), max_size=8),
)
@settings(deadline=None)
def test_best_match_returns_span_with_minimum_edit_distance(passage, text):
    distance, start, end = best_match(np.array(passage), np.array(text))
    spans = [text[i:j] for j in range(len(text) + 1) for i in range(j + 1)]
    assert distance == min(edit_distance(passage, span) for span in spans)
    assert distance == edit_distance(passage, text[start:end])


def test_search_meets_target_recall_at_max_allowed_edits():
    rng = random.Random(6)
    items = [
        generate_text(rng, rng.choice([10, 15, 30, 45, 60, 100])) for _ in range(300)
    ]
    texts = [
        f"{generate_text(rng, n % 7)} {apply_random_edits(rng, item, len(item.split()) // 5)} {generate_text(rng, n % 3)}"
        for n, item in enumerate(items)
    ]
    index = ItemIndex(
        pa.table({"item_id": range(300), "text": items}), MatchTolerance()
    )
    matches = pa.table(
        index.search(pa.record_batch({"doc_id": range(300), "text": texts}))
    )
    assert len(set(matches["doc_id"].to_pylist())) >= 0.99 * len(items)
    for doc_id, item_id, start, n_words, distance in zip(*matches.to_pydict().values()):
        span = texts[doc_id].split()[start : start + n_words]
        assert (
            doc_id == item_id
            and edit_distance(items[item_id].split(), span) == distance
        )


def test_detects_leaks_at_any_position_and_ignores_near_misses(spark):
    rng = random.Random(7)
    short = "Quux"
    medium = generate_text(rng, 40)
    long = generate_text(rng, 300)
    items = [
        (1, short),
        (2, medium),
        (3, medium),
        (4, long),
        (5, None),
        (6, "?!"),
        (None, "one"),
    ]
    words = medium.split()
    contaminated = {
        10: (f"{LONG_TEXT} {medium}", [2]),
        11: (",\n".join(words).upper() + " quux.", [1, 2]),
        12: (apply_random_edits(rng, long, 20), [4]),
    }
    clean = [
        (20, " ".join(words[:20])),
        (21, " ".join(words[20:])),
        (22, " ".join(words[20:] + words[:20])),
        (23, " ".join("other" if i % 4 == 1 else word for i, word in enumerate(words))),
        (24, "w1 " * 3000),
        *EDGE_CASE_DOCS,
    ]
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in contaminated.items()] + clean
    )
    assert_same_rows(
        flag_contaminated(docs, benchmark(spark, items)).drop("distance"),
        [(n, True, item_ids) for n, (_, item_ids) in contaminated.items()]
        + [(n, False, []) for n, _ in clean],
    )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean)
    exact_df = find_leaks(docs, benchmark(spark, items), block_bytes=100).filter(
        "distance = 0"
    )
    assert_same_rows(
        exact_df, [(10, 2, 250_000, 40, 0), (11, 2, 0, 40, 0), (11, 1, 40, 1, 0)]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(
        documents(spark, EDGE_CASE_DOCS[:5]), benchmark(spark, [])
    ).isEmpty()
    assert find_leaks(
        documents(spark, EDGE_CASE_DOCS[:5]), benchmark(spark, [(1, "")])
    ).isEmpty()
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
