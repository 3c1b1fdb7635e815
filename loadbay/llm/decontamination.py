"""Detect exact and fuzzy matches of benchmark items in training documents.

Every item-sized window of every document goes through three stages:

1. A bigram count filter prunes the window if no item of that size can be within tolerance. It has
   no false negatives and avoids the cost of embedding nearly all windows.
2. CGK walks with bit sampling generate the window's keys. Items that share a key are candidates.
3. Each candidate is verified by its exact edit distance to the text around the window.

Only the benchmark is broadcast, in blocks of bounded size. Documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.frames import create_local_df, union_all
from loadbay.llm.cgk import allowed_edits, best_match, calibrate_walks
from loadbay.llm.selection import exclude_ids
from loadbay.llm.tasks import map_texts, small_batches, select_texts
from loadbay.llm.words import Words, extend_hash, concat_ranges
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import write_sorted_copy
from loadbay.storage import ScratchSpace

BLOCK_BYTES = 8 * 2**20
MAX_PASSAGE_WORDS = 128

_WINDOWS_PER_PASS = 1024
_LEAK_COLUMNS = ["item_id", "first_word", "n_words", "distance"]
_LEAK_SCHEMA = ", ".join(f"{name} bigint" for name in ["doc_id", *_LEAK_COLUMNS])


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings: a span may differ by up to ``edit_share`` word edits per item word.

    Case, punctuation and whitespace are ignored. Exact copies are always found, and copies at the
    edit limit with probability at least ``recall``. Reported matches never exceed the limit.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise SetupError(
                "edit_share must be within 0 and 0.5, and recall between 0 and 1"
            )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per occurrence of a benchmark item (``item_id``, ``text``) in a document.

    The columns are ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and the edit ``distance``.
    Back-to-back copies of an item count as one occurrence. Items longer than 128 words are split
    into equal-length passages, at least one of which is within tolerance whenever the whole item
    is.

    Items with a null ID or no words are ignored, and items are deduplicated by text, keeping the
    lowest ID. Null and empty documents never match. Duplicate document rows are each reported.
    Other columns are not read. The corpus is scanned once per ``block_bytes`` of benchmark text.
    """
    spark = docs_df.sparkSession
    scratch = ScratchSpace(spark)
    result_dfs = [create_local_df(spark, [], _LEAK_SCHEMA)]
    for items in _iter_item_blocks(benchmark_df, block_bytes):
        index = spark.sparkContext.broadcast(ItemIndex(items, tolerance))
        leaks_df = map_texts(
            select_texts(docs_df),
            lambda texts: index.value.search(texts),
            _LEAK_SCHEMA,
            2**21,
        )
        with small_batches(spark):
            result_dfs.append(scratch.keep(leaks_df))
        index.destroy()
    return union_all(result_dfs)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and minimum
    edit ``distance``. Rows with the same ID, including null, get the same result.
    """
    leaks_by_doc = find_leaks(docs_df, benchmark_df, tolerance).groupBy("doc_id")
    leak_summary_df = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    return join_lookup(docs_df.select("doc_id"), leak_summary_df, ["doc_id"]).select(
        "doc_id",
        F.col("distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop every row that has the ID of a contaminated document, preserving all columns."""
    return exclude_ids(docs_df, find_leaks(docs_df, benchmark_df, tolerance))


def _iter_item_blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in blocks of at most ``block_bytes`` plus one item."""
    items_df = benchmark_df.select(F.col("item_id").cast("bigint"), "text").dropna()
    distinct_df = items_df.groupBy("text").agg(F.min("item_id").alias("item_id"))
    sized_df = distinct_df.withColumn("size", F.octet_length("text"))
    cumulative_df = write_sorted_copy(sized_df, []).running_totals(["size"])
    blocks_df = cumulative_df.withColumn(
        "block", F.expr(f"size_so_far div {block_bytes}")
    )
    for (block,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(F.col("block") == block).select(
            "item_id", "text"
        ).toArrow()


class ItemIndex:
    """Search index of the passages in one block of items, with keys and bigrams by passage size."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = Words.folded(items["text"].combine_chunks())
        n_passages = -(-words.counts // MAX_PASSAGE_WORDS)
        item_idx = np.repeat(np.arange(len(items)), n_passages)
        passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
        self.starts, self.ends = (
            words.bounds[item_idx]
            + words.counts[item_idx] * boundary // n_passages[item_idx]
            for boundary in (passage_idx, passage_idx + 1)
        )
        self.words = words.hashes()
        self.item_ids = items["item_id"].to_numpy()[item_idx]
        self.edit_share = tolerance.edit_share

        # A slot has bit ``size % 64`` set if a bigram from a passage of that size hashes to it.
        self.pair_slots = np.zeros(
            2 ** max(16, len(self.words).bit_length() + 1), np.uint64
        )
        slots = self._slots(self.words)
        sizes = self.ends - self.starts
        cumulative_changes = np.cumsum(np.diff(self.words, prepend=self.words[:1]) != 0)
        self.by_size = {}
        for size in np.unique(sizes).tolist():
            passages = np.flatnonzero(sizes == size)
            starts = self.starts[passages]
            self.pair_slots[
                slots[concat_ranges(starts, sizes[passages] - 1)]
            ] |= _size_bit(size)
            walks = calibrate_walks(
                size, tolerance.edit_share, tolerance.recall, tolerance.seed
            )
            keys = walks.keys(self.words, starts, starts + size).ravel()
            sort_idx = np.argsort(keys)
            min_changes = np.min(
                cumulative_changes[starts + size - 1] - cumulative_changes[starts]
            )
            self.by_size[size] = (
                walks,
                keys[sort_idx],
                passages[sort_idx % len(passages)],
                min_changes,
            )

    def search(self, texts: pa.RecordBatch) -> dict:
        words = Words.folded(texts["text"])
        hashes, leaks = words.hashes(), []
        for passage, doc, first_start, last_start in self._candidates(
            hashes, words.bounds
        ):
            passage_words = self.words[self.starts[passage] : self.ends[passage]]
            # Widen the range, since a window can collide with an item it only partly overlaps.
            search_start = max(words.bounds[doc], first_start - len(passage_words))
            search_end = min(words.bounds[doc + 1], last_start + 2 * len(passage_words))
            distance, start, end = best_match(
                passage_words, hashes[search_start:search_end]
            )
            if distance <= allowed_edits(len(passage_words), self.edit_share):
                first_word = search_start + start - words.bounds[doc]
                leaks.append(
                    (doc, self.item_ids[passage], first_word, end - start, distance)
                )
        doc_idx, *columns = np.unique(
            np.array(leaks, np.int64).reshape(-1, 5), axis=0
        ).T
        return {
            "doc_id": texts["doc_id"].take(doc_idx),
            **dict(zip(_LEAK_COLUMNS, columns)),
        }

    def _candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield (passage, document, first start, last start) for each run of colliding windows."""
        size_masks = self.pair_slots[self._slots(hashes)]
        known_positions = np.flatnonzero(size_masks > 0)
        size_masks = size_masks[known_positions]
        for size, (walks, keys, passages, min_changes) in self.by_size.items():
            bigram_positions = known_positions[(size_masks & _size_bit(size)) > 0]
            candidate_starts = self._possible_starts(
                hashes, bigram_positions, size, min_changes
            )
            hits = []
            for offset in range(0, len(candidate_starts), _WINDOWS_PER_PASS):
                starts = candidate_starts[offset : offset + _WINDOWS_PER_PASS]
                ends = np.minimum(
                    starts + size, bounds[np.searchsorted(bounds, starts, "right")]
                )
                query_keys = walks.keys(hashes, starts, ends).ravel()
                match_offsets = np.searchsorted(keys, query_keys)
                n_matches = np.searchsorted(keys, query_keys, "right") - match_offsets
                window_starts = np.repeat(np.resize(starts, len(query_keys)), n_matches)
                hits.append(
                    np.unique(
                        passages[concat_ranges(match_offsets, n_matches)] << 32
                        | window_starts
                    )
                )
            if hits:
                yield from _runs(np.sort(np.concatenate(hits)), bounds, size)

    def _possible_starts(
        self,
        hashes: np.ndarray,
        bigram_positions: np.ndarray,
        size: int,
        min_changes: int,
    ) -> np.ndarray:
        """Return the starts of windows with enough indexed bigrams; an edit breaks at most two.

        The same bound applies to bigrams of two different words, of which every passage has at
        least ``min_changes``. This prunes text that just repeats one common word.
        """
        max_broken = 2 * allowed_edits(size, self.edit_share)
        min_bigrams = size - 1 - max_broken
        if min_bigrams <= 0:
            return np.arange(len(hashes))
        last_pos = bigram_positions[min_bigrams - 1 :]
        first_pos = bigram_positions[: len(last_pos)]
        prev_pos = np.append(-1, bigram_positions)[: len(last_pos)]
        min_starts = np.maximum(last_pos - (size - 2), prev_pos + 1)
        valid_idx = np.flatnonzero(min_starts <= first_pos)
        starts = concat_ranges(
            min_starts[valid_idx], first_pos[valid_idx] - min_starts[valid_idx] + 1
        )
        change_positions = bigram_positions[
            hashes[bigram_positions] != hashes[bigram_positions + 1]
        ]
        n_changes = np.searchsorted(
            change_positions, starts + size - 1
        ) - np.searchsorted(change_positions, starts)
        return starts[n_changes >= min_changes - max_broken]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return extend_hash(hashes[:-1], hashes[1:]).view(np.int64) & (
            len(self.pair_slots) - 1
        )


def _size_bit(size: int) -> np.uint64:
    return np.uint64(1 << size % 64)


def _runs(hits: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple]:
    """Merge a passage's sorted hits on overlapping windows so each run is verified only once."""
    passages, starts = hits >> 32, hits & 0xFFFFFFFF
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    is_run_start = (np.diff(hits, prepend=-size - 1) > size) | (
        np.diff(doc_idx, prepend=-1) != 0
    )
    return zip(
        passages[is_run_start],
        doc_idx[is_run_start],
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)],
    )
