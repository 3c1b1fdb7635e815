import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.automaton import Smoothing, sort_hashes
from loadbay.llm.language_model import score_texts
from tests.llm.support import EDGE_CASE_DOCS, documents, lowered_words, generate_text


class ReferenceModel:
    """Smoothed n-gram model computed without an automaton. None marks a document boundary."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.grams = Counter()
        self.histories = Counter()
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.grams[history[start:], token] += 1
                self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.grams if not history]

    def events(self, text):
        tokens = [None, *lowered_words(text), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.smoothing.order + 1) : i]), tokens[i]

    def chance(self, history, token):
        history_count = self.histories[history]
        count = self.grams[history, token]
        if not history:
            return (count + 1) / (history_count + len(self.vocabulary) + 1)
        weight = (
            self.smoothing.trust
            * history_count
            / (history_count + self.smoothing.prior_count)
        )
        return weight * count / max(1, history_count) + (1 - weight) * self.chance(
            history[1:], token
        )

    def describe(self, text):
        events = list(self.events(text))
        n_known = sum(self.grams[(), token] > 0 for _, token in events)
        unigram_score = math.fsum(
            math.log10(self.chance((), token)) for _, token in events
        )
        score = math.fsum(math.log10(self.chance(*event)) for event in events)
        return len(events), n_known, self.histories[()], unigram_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    smoothing = Smoothing(order, 0.8, 2.0)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(400), 40)) for doc_id in range(10, 70)
    ]
    rows += (
        [*EDGE_CASE_DOCS, (70, "w1 " * 70_000)] if order == 3 else EDGE_CASE_DOCS[:-1]
    )
    held_out = {doc_id for doc_id, _ in rows if doc_id and doc_id % 3 == 0}
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out], smoothing
    )
    size_options = {"block_bytes": 9000, "tokens_per_shard": 30_000}
    scores = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 == 0, smoothing, **size_options
    )
    scores, texts = scores.collect(), dict(rows)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert row.held_out == (row.doc_id in held_out)
        assert row[2:7] == pytest.approx(model.describe(texts[row.doc_id]), rel=1e-9)


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_text(random.Random(n), n, 9) for n in range(30)], Smoothing()
    )
    for history, _ in model.events("w1 w2 unseen w1"):
        probabilities = [
            model.chance(history, token) for token in [*model.vocabulary, "unseen"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(
        documents(spark, EDGE_CASE_DOCS[:5]), F.lit(True), Smoothing(2)
    )
    assert untrained_df.select("n_known", "score").collect() == [(0, 0.0)] * 5
    assert score_texts(documents(spark, []), F.lit(False), Smoothing(1)).isEmpty()


def test_sort_hashes_distinguishes_low_bit_differences():
    order, run_starts = sort_hashes(np.array([2**63, 5, 4, 5, 2**63, 1], np.uint64))
    assert (order.tolist(), run_starts.tolist()) == ([5, 2, 1, 3, 0, 4], [0, 1, 2, 4])
