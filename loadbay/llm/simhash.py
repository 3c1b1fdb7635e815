"""Near-duplicate detection with SimHash, using the Hamming distance between 64-bit fingerprints.

Matching pairs are found with a pivot index, which stores each fingerprint's distance to a set of
reference fingerprints (pivots). By the triangle inequality, the difference between two
fingerprints' distances to any pivot is a lower bound on their Hamming distance. Candidate pairs are
pruned by the largest such bound, and the remaining pairs are verified exactly.

An index must fit in one task, so fingerprints are first partitioned into overlapping cells such
that every matching pair shares at least one cell. No step introduces false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import SetupError
from loadbay.frames import union_all
from loadbay.llm.selection import exclude_ids
from loadbay.llm.tasks import map_texts, small_batches, select_texts
from loadbay.llm.words import Words, extend_hash, hash_spans, concat_ranges, run_sums
from loadbay.operators.distribute import coalesce_by_size
from loadbay.operators.graphs import connected_components, spanning_stars
from loadbay.operators.joins import join_lookup
from loadbay.sizing import MAX_SHUFFLE_TASKS, ceil_div, n_cores
from loadbay.storage import ScratchSpace
from loadbay.tasks import Batches, map_batches, distribute_package

N_PIVOTS = 32
MAX_CELL_ROWS = 4096

_ROWS_PER_TABLE = 200_000
_PIVOTS = np.random.default_rng(0).integers(2**64, size=N_PIVOTS, dtype=np.uint64)
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and its SimHash ``fingerprint`` as a signed 64-bit integer.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces;
    a shorter text forms one shingle. A fingerprint bit is set if it is set in the XXH64 hash of
    more than half of the shingles. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise SetupError("a shingle has at least one word")

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"], lower=True)
        width = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(width > 0, words.counts - width + 1, 0)
        first_word = concat_ranges(words.bounds[:-1], n_shingles)
        last_word = first_word + np.repeat(width - 1, n_shingles)
        hashes = hash_spans(words.data, words.starts[first_word], words.ends[last_word])
        return {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_bits(hashes, n_shingles),
        }

    return map_texts(
        select_texts(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Each input row, including duplicates, produces one output row. Texts without words are matched
    like any others. A row with a null id adds no edges: it is assigned to the component containing
    its exact fingerprint, or gets a null ``component_id`` if there is none. An id that is the
    minimum for two fingerprints merges their components. Fingerprints are deduplicated before the
    search, so exact duplicates do not enlarge it. Other columns are not read, and empty input
    produces empty output.
    """
    scratch = ScratchSpace(docs.sparkSession)
    with small_batches(docs.sparkSession):
        fingerprints = scratch.keep(compute_fingerprints(docs, shingle_words))
    min_ids = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    nodes = scratch.keep(coalesce_by_size(min_ids))
    labelled = nodes.join(
        connected_components(hamming_links(nodes, max_distance)), "node", "left"
    )
    component_id = F.coalesce("group_id", "node").alias("component_id")
    return join_lookup(
        fingerprints, labelled.select("fingerprint", component_id), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all its columns.

    Filtering is by id: rows sharing an id are kept or dropped together, and null ids are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def hamming_links(
    nodes: DataFrame, max_distance: int, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return ``node`` pairs with the same connected components as the full set of matching pairs.

    ``nodes`` has one row per distinct ``fingerprint``; all rows start in a single cell, which is
    treated as oversized. A cell with more than ``max_cell_rows`` is split: its varying bits are
    divided into ``max_distance + 1`` sets, and each row is assigned to one new cell per set, keyed
    by its bits in that set. A matching pair differs in at most ``max_distance`` bits, so it agrees
    on at least one set. Splitting repeats until no cell is oversized, which handles both large
    corpora and skew from dense clusters of near duplicates.
    """
    if not 0 <= max_distance < 64 or max_cell_rows < 2**max_distance:
        raise SetupError("max_distance must be within 0 and log2(max_cell_rows)")
    scratch = ScratchSpace(nodes.sparkSession)
    split = partial(_split_cells, n_sets=max_distance + 1)
    pending = nodes.selectExpr("node", "fingerprint", "0L AS cell", "-1L AS varying")
    completed = []
    n_rows = 0
    while True:
        assigned = map_batches(
            pending, split, "node bigint, fingerprint bigint, cell bigint"
        )
        rows, n_assigned = scratch.keep_measured(assigned, F.count("*"))
        n_rows += n_assigned
        varying = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        cell_stats = coalesce_by_size(
            rows.groupBy("cell").agg(F.count("*").alias("size"), varying)
        )
        oversized_cells, n_oversized = scratch.keep_measured(
            cell_stats.filter(F.col("size") > max_cell_rows).drop("size"), F.count("*")
        )
        if not n_oversized:
            return _search_cells(union_all([*completed, rows]), n_rows, max_distance)
        joined = join_lookup(rows, oversized_cells, ["cell"])
        completed.append(joined.filter(F.col("varying").isNull()).drop("varying"))
        pending = joined.dropna()


def fingerprint_to_hex(col_name: str) -> Column:
    return F.lower(F.lpad(F.hex(col_name), 16, "0"))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of ``counts[i]`` hashes.

    Each addition updates eight packed one-byte counters, so hashes are summed in chunks of at most
    255 to avoid overflow.
    """
    bounds = np.concatenate([[0], np.cumsum(counts)])
    offsets = np.union1d(bounds, np.arange(0, len(hashes), 255))
    bit_counts = [
        np.add.reduceat((hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, offsets[:-1]).view(
            np.uint8
        )
        for bit in range(8)
    ]
    votes = run_sums(
        np.column_stack(bit_counts).reshape(-1, 64), np.searchsorted(offsets, bounds)
    )
    return np.packbits(2 * votes > counts[:, None], bitorder="little").view("<i8")


def _split_cells(batches: Batches, n_sets: int) -> Batches:
    for batch in batches:
        fingerprints, cells, varying = (
            batch[name].to_numpy().view(np.uint64)
            for name in ("fingerprint", "cell", "varying")
        )
        masks = np.zeros((n_sets, len(fingerprints)), np.uint64)
        for i in range(64):
            lowest_bit = varying & -varying
            masks[i % n_sets] |= lowest_bit
            varying = varying ^ lowest_bit
        for mask in masks:
            cell = extend_hash(extend_hash(cells, mask), fingerprints & mask).view(
                np.int64
            )
            yield batch.select(["node", "fingerprint"]).append_column(
                "cell", pa.array(cell)
            )


def _search_cells(df: DataFrame, n_rows: int, max_distance: int) -> DataFrame:
    """Hash-partition rows by cell and search each group of cells with one pivot index."""
    distribute_package(df.sparkSession)
    n_tables = max(ceil_div(n_rows, _ROWS_PER_TABLE), n_cores(df.sparkSession))

    def find_edges(group: pa.Table) -> pa.Table:
        columns = (group[name].to_numpy() for name in ("node", "fingerprint", "cell"))
        return pa.table(_pivot_links(*columns, max_distance), names=["high", "low"])

    return (
        df.withColumn("table", F.pmod(F.xxhash64("cell"), F.lit(n_tables)).cast("int"))
        .repartitionById(min(n_tables, MAX_SHUFFLE_TASKS), "table")
        .groupBy("table")
        .applyInArrow(find_edges, "high bigint, low bigint")
    )


def _pivot_links(
    nodes: np.ndarray, fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Find matching pairs within each cell and reduce them to a spanning forest.

    Rows are sorted by cell and distance to the first pivot. Each row is compared with the row
    ``gap`` positions ahead, for increasing gaps, until that distance alone prunes the rest of its
    cell. The result has fewer edges than there are fingerprints.
    """
    bits = fingerprints.view(np.uint64)
    distances = np.stack([np.bitwise_count(bits ^ pivot) for pivot in _PIVOTS]).view(
        np.int8
    )
    order = np.lexsort((distances[0], cells))
    nodes, bits, cells, distances = (
        nodes[order],
        bits[order],
        cells[order],
        distances[:, order],
    )

    high, low, n_edges = [nodes[:0]], [nodes[:0]], 0
    active, gap = np.arange(len(fingerprints)), 0
    while len(active):
        gap += 1
        active = active[active + gap < len(fingerprints)]
        in_range = distances[0, active + gap] - distances[0, active] <= max_distance
        active = matches = active[in_range & (cells[active + gap] == cells[active])]
        for block in np.split(distances, [1, 4, 12])[1:]:
            matches = matches[
                np.abs(block[:, matches] - block[:, matches + gap]).max(axis=0)
                <= max_distance
            ]
        matches = matches[
            np.bitwise_count(bits[matches] ^ bits[matches + gap]) <= max_distance
        ]
        high.append(nodes[matches])
        low.append(nodes[matches + gap])
        n_edges += len(matches)
        if n_edges > len(fingerprints) or not len(active):
            stars = spanning_stars(np.concatenate(high), np.concatenate(low))
            high, low, n_edges = [stars[0]], [stars[1]], 0
    return [high[0], low[0]]
