"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic texts, but there are no confirmed negatives. Given the class prior (the
fraction of toxic texts in the corpus), the loss on negatives can still be estimated as the loss on
unlabelled texts minus the contribution of the positives among them. Overfitting drives this
estimate below zero, so the non-negative PU risk estimator is used (Kiryo, Niu, du Plessis and
Sugiyama, 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.llm.selection import sample_ids, exclude_ids
from loadbay.llm.tasks import map_texts, small_batches, select_texts
from loadbay.llm.words import Words, sliding_uint64_view, run_sums
from loadbay.operators.distribute import coalesce_by_size, repartition_for_write
from loadbay.storage import ScratchSpace

THRESHOLD = 0.3
MAX_TOXIC_EXAMPLES = 10_000
MAX_UNLABELLED_EXAMPLES = 50_000
N_FEATURES = 4096

# Word prefixes of these byte lengths are additional features, shared by inflected forms.
_STEM_BYTES = (4, 5, 6, 7, 8)
# A feature that occurs once per this many words reaches half of its maximum value.
_HALF_SATURATION_WORDS = 100
_MIN_FEATURE_SCORE = 4.0
_N_STEPS = 400
_LEARNING_RATE = 0.2
_SPARSITY = 0.05
_EXAMPLE_SCHEMA = "doc_id long, toxic boolean, unlabelled boolean, columns array<int>, values array<float>"


class Entries(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with a row per text and a column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)

    def multiplier(self, n_rows: int) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function for repeated matrix-vector products; sort once and reuse one buffer."""
        order = np.argsort(self.rows, kind="stable")
        bounds = np.searchsorted(self.rows[order], np.arange(n_rows + 1))
        columns = self.columns[order].astype(np.intp)
        values = self.values[order]
        buffer = np.empty(len(order))

        def matvec(weights: np.ndarray) -> np.ndarray:
            # mode="clip" avoids the temporary buffer that np.take uses in its default mode.
            np.take(weights, columns, out=buffer, mode="clip")
            return run_sums(np.multiply(buffer, values, out=buffer), bounds)

        return matvec

    def transposed(self) -> "Entries":
        return Entries(self.columns, self.rows, self.values)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the term frequencies of selected words and word stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        The score depends only on the full text. Each input row produces one output row, including
        duplicates and rows with a null id. Null or empty texts get the minimum possible score.
        """

        def score_batch(batch: pa.RecordBatch) -> dict:
            matrix = _vectorize_texts(batch["text"], self.features)
            logits = self.bias + matrix.times(self.weights, len(batch))
            return {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}

        scores = map_texts(
            select_texts(docs), score_batch, "doc_id bigint, score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Drop rows whose id belongs to a text predicted to be toxic, preserving all columns."""
        with small_batches(docs.sparkSession):
            return exclude_ids(
                docs, self.score(docs, threshold).where(F.col("predicted") == 1)
            )


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    max_unlabelled: int = MAX_UNLABELLED_EXAMPLES,
    n_features: int = N_FEATURES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model with the documents in ``toxic_ids`` as positives and all as unlabelled data.

    ``prior`` is the fraction of toxic texts in the corpus. Training uses seeded samples of at most
    ``max_toxic`` and ``max_unlabelled`` full texts. Spark counts features and selects the top
    ``n_features``; only the resulting sparse feature vectors are collected to the driver.

    Null ids and ids missing from ``docs`` are ignored. Rows sharing a ``doc_id`` are deduplicated
    to the text that sorts first. Without a toxic example, the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise SetupError("the prior must be within 0 and 1")
    matched_ids = toxic_ids.select("doc_id").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    toxic = sample_ids(matched_ids, max_toxic, seed).withColumn("toxic", F.lit(True))
    unlabelled = sample_ids(docs, max_unlabelled, seed).withColumn(
        "unlabelled", F.lit(True)
    )
    labels = toxic.join(unlabelled, "doc_id", "full").fillna(False)
    sampled = select_texts(docs).join(F.broadcast(labels), "doc_id")
    if (
        not coalesce_by_size(docs.groupBy("doc_id").count())
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        sampled = coalesce_by_size(
            sampled.groupBy(*labels.columns).agg(F.min("text").alias("text"))
        )
    examples, n_toxic, n_unlabelled = ScratchSpace(docs.sparkSession).keep_measured(
        sampled, F.count_if("toxic"), F.count_if("unlabelled")
    )
    if not n_toxic or not n_unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)

    examples = repartition_for_write(examples)
    with small_batches(docs.sparkSession):
        features = _select_features(examples, n_toxic, n_unlabelled, n_features)

    def vectorize_batch(batch: pa.RecordBatch) -> dict:
        matrix = _vectorize_texts(batch["text"], features)
        offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        return {
            **{name: batch[name] for name in ("doc_id", "toxic", "unlabelled")},
            "columns": pa.ListArray.from_arrays(
                offsets, matrix.columns.astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                offsets, matrix.values.astype(np.float32)
            ),
        }

    with small_batches(docs.sparkSession):
        vectors = (
            map_texts(examples, vectorize_batch, _EXAMPLE_SCHEMA)
            .toArrow()
            .sort_by("doc_id")
        )
    columns, values = (vectors[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = columns.value_parent_indices(), columns.flatten(), values.flatten()
    labels = vectors["toxic"].to_numpy(), vectors["unlabelled"].to_numpy()
    matrix = Entries(*map(np.asarray, coo_arrays))
    weights, bias = fit_non_negative_pu(matrix, len(features), *labels, prior)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def fit_non_negative_pu(
    matrix: Entries,
    n_features: int,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic model from positive and unlabelled row masks; return its weights and bias.

    Adam minimises ``prior * P+ + max(0, U- - prior * P-)``, where ``P+`` is the mean loss of the
    positive rows against a positive label, and so on. While the negative risk estimate is below
    zero, steps perform gradient ascent on it instead. The loss is the squared error of the score:
    it is bounded, as this estimator requires, and yields probability estimates. Weights have an L1
    penalty and are constrained to be non-negative, since every feature was selected as an
    indicator of toxicity.
    """
    pos_weights = prior * positive / positive.sum()
    unlabelled_weights = unlabelled / unlabelled.sum()
    neg_weights = unlabelled_weights - pos_weights
    l1_penalty = _SPARSITY * prior / positive.sum()
    parameters, moment1, moment2 = np.zeros((3, n_features + 1))
    weights, bias = parameters[:-1], parameters[-1:]
    bias += np.log((prior + 1e-6) / (1 - prior + 1e-6))
    matvec = matrix.multiplier(len(positive))
    rmatvec = matrix.transposed().multiplier(n_features)
    for step in range(1, _N_STEPS + 1):
        scores = _sigmoid(bias + matvec(weights))
        # Avoid a dot product, which would leave BLAS threads spinning on every core between steps.
        if np.sum(neg_weights * scores**2) >= 0:
            logit_grads = neg_weights * scores - pos_weights * (1 - scores)
        else:
            logit_grads = -neg_weights * scores
        logit_grads *= 2 * scores * (1 - scores)
        gradient = np.append(rmatvec(logit_grads) + l1_penalty, logit_grads.sum())
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.001 * (gradient**2 - moment2)
        scale = np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12
        parameters -= (
            _LEARNING_RATE * (1 - step / _N_STEPS) * moment1 / (1 - 0.9**step) / scale
        )
        np.maximum(weights, 0, out=weights)
    return weights, bias.item()


def _select_features(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, n_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic texts."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        doc_indices, feature_ids = _extract_features(Words.folded(batch["text"]))
        codes, features = pd.factorize(feature_ids)
        rows, columns, _ = _count_pairs(doc_indices, codes)
        counts = {
            f"in_{label}": np.bincount(
                columns[np.asarray(batch[label])[rows]], None, len(features)
            )
            for label in ("toxic", "unlabelled")
        }
        return {"feature": features.view(np.int64), **counts}

    counts = (
        map_texts(
            examples,
            count_doc_frequencies,
            "feature bigint, in_toxic bigint, in_unlabelled bigint",
            2**22,
        )
        .groupBy("feature")
        .agg(
            F.sum("in_toxic").alias("seen"),
            F.sum("in_unlabelled").alias("in_unlabelled"),
        )
    )
    observed = F.col("seen")
    expected = n_toxic * (F.col("in_unlabelled") + 1) / (n_unlabelled + 1)
    # The log-likelihood ratio of a Poisson count.
    llr = F.when(
        observed > expected, observed * F.log(observed / expected) - observed + expected
    )
    ranked = counts.where(llr >= _MIN_FEATURE_SCORE).orderBy(llr.desc(), "feature")
    return np.array([row.feature for row in ranked.take(n_features)], np.int64).view(
        np.uint64
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and 64-bit feature id of every feature occurrence."""
    lengths = words.ends - words.starts
    prefixes = sliding_uint64_view(words.data)[words.starts]
    doc_indices = [words.owners]
    feature_ids = [words.hashes()]
    for n_bytes in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths > n_bytes)
        doc_indices.append(doc_indices[0][word_indices])
        feature_ids.append(prefixes[word_indices] & np.uint64(256**n_bytes - 1))
    return np.concatenate(doc_indices), np.concatenate(feature_ids)


def _vectorize_texts(texts: pa.Array, features: np.ndarray) -> Entries:
    """Build a sparse matrix of length-normalized term frequencies that saturate towards 1."""
    words = Words.folded(texts)
    doc_indices, feature_ids = _extract_features(words)
    columns = pd.Index(features).get_indexer(feature_ids)
    rows, columns, counts = _count_pairs(
        doc_indices[columns >= 0], columns[columns >= 0]
    )
    return Entries(
        rows, columns, counts / (counts + words.counts[rows] / _HALF_SATURATION_WORDS)
    )


def _count_pairs(rows: np.ndarray, columns: np.ndarray) -> Entries:
    pairs, counts = np.unique(rows << 32 | columns, return_counts=True)
    return Entries(pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
