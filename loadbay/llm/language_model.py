"""Score texts with a distributed, unpruned n-gram model that is never held on a single machine.

1. The texts are stored in blocks of about a million tokens.
2. Each block sends its distinct n-grams and local training counts to the shards that own their
   hashes. Each shard sums the counts and returns the totals to the requesting blocks.
3. Each block uses the totals to build and traverse the reachable part of the backoff automaton.

N-grams are pre-aggregated per block before the shuffle, and shards own equal hash ranges,
so frequent words and duplicate texts do not cause skew.
"""

from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.frames import union_all
from loadbay.llm.automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Smoothing,
    ngram_keys,
    sort_hashes,
)
from loadbay.llm.tasks import slice_value_bytes, map_texts
from loadbay.llm.words import Words, run_sums
from loadbay.operators.distribute import repartition_for_write
from loadbay.sizing import MAX_SHUFFLE_TASKS, ceil_div, n_cores
from loadbay.storage import ScratchSpace, releasing_shuffles
from loadbay.tasks import Batches, map_batches

BLOCK_BYTES = 6 * 2**20
TOKENS_PER_SHARD = 2_000_000

# Response counts are uint16. This sentinel marks an overflow count that is stored separately.
_LARGE_COUNT = 2**16 - 1

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, vocabulary binary, codes binary, "
    "n_tokens bigint, n_train_tokens bigint"
)
_COUNT_REQUEST_SCHEMA = "block bigint, shard int, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block bigint, shard int, counts binary, large_counts binary, n_distinct bigint"
)
_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    *,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    To score one corpus against another, pass their union and hold out the first. Tokens are the
    words (with A-Z lowercased) plus one end token per text, and are identified by 64-bit hashes.

    Returns one row per input row, including duplicates and null IDs: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-one unigrams), ``score`` (the same under the model) and ``perplexity``.
    Null text is treated as empty and has one token. A null ``held_out`` is treated as false.
    Without training data, every score is 0. A text longer than a block produces an oversized block.
    """
    spark = docs_df.sparkSession
    scratch = ScratchSpace(spark)
    texts = docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    blocks_df, n_blocks, n_tokens, n_train_tokens = scratch.keep_measured(
        map_texts(
            repartition_for_write(texts), _encode_block, _BLOCK_SCHEMA, block_bytes
        ).withColumn("block", F.monotonically_increasing_id()),
        F.count("*"),
        *(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_tokens", "n_train_tokens")),
    )
    n_shards = max(ceil_div(n_tokens, tokens_per_shard), n_cores(spark))

    response_dfs = []
    # Run the largest shuffle first, before any stored responses take up space.
    for length in range(smoothing.order, 0, -1):
        requests_df = map_batches(
            blocks_df,
            partial(_build_count_requests, length=length, n_shards=n_shards),
            _COUNT_REQUEST_SCHEMA,
        )
        sharded_df = requests_df.repartitionById(
            min(n_shards, MAX_SHUFFLE_TASKS), "shard"
        )
        with releasing_shuffles(spark):
            counts_df = scratch.keep(
                sharded_df.groupBy("shard").applyInArrow(
                    _aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA
                )
            )
        response_dfs.append(counts_df.withColumn("length", F.lit(length)))
    vocab_size = response_dfs[-1].select(F.sum("n_distinct")).first()[0] or 0

    def score_group(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block_table, responses, n_train_tokens, vocab_size, smoothing
        )

    n_tasks = min(max(n_blocks // 2, n_cores(spark)), MAX_SHUFFLE_TASKS)
    by_block = [
        df.repartition(n_tasks, "block").groupBy("block")
        for df in (blocks_df, union_all(response_dfs))
    ]
    scores_df = (
        by_block[0].cogroup(by_block[1]).applyInArrow(score_group, _SCORES_SCHEMA)
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _encode_block(texts: pa.RecordBatch) -> dict:
    words = Words.split(texts["text"], lower=True)
    encoded = pa.array(
        np.insert(words.hashes(), words.bounds, END_TOKEN)
    ).dictionary_encode()
    # Split the codes into byte planes so the mostly zero high bytes compress to almost nothing.
    byte_planes = encoded.indices.to_numpy().view(np.uint8).reshape(-1, 4).T
    n_tokens = words.counts + 1
    held_out = texts["held_out"].to_numpy(zero_copy_only=False)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(texts)], texts["doc_id"]),
        "held_out": pa.ListArray.from_arrays([0, len(texts)], texts["held_out"]),
        "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
        "codes": [zstandard.compress(byte_planes.tobytes(), 1)],
        "n_tokens": [n_tokens.sum()],
        "n_train_tokens": [n_tokens[~held_out].sum()],
    }


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's tokens and ``END_TOKEN`` positions; the first only marks the block start."""
    byte_planes = np.frombuffer(zstandard.decompress(block["codes"]), np.uint8).reshape(
        4, -1
    )
    tokens = np.frombuffer(block["vocabulary"], np.uint64)[
        byte_planes.T.ravel().view(np.int32)
    ]
    return tokens, np.flatnonzero(tokens == END_TOKEN)


def _build_count_requests(batches: Batches, length: int, n_shards: int) -> Batches:
    """Yield each block's distinct n-grams of one length with training counts, split by shard."""
    rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for (block,) in map(pa.RecordBatch.to_pylist, rows):
        tokens, ends = _decode_block(block)
        is_train = np.repeat(
            [False, *np.logical_not(block["held_out"])], np.diff(ends, prepend=-1)
        )
        positions, hashes = deque(ngram_keys(tokens, length), maxlen=1).pop()
        sort_idx, run_starts = sort_hashes(hashes)
        keys = hashes[sort_idx[run_starts]]
        counts = _sum_counts_by_run(is_train[positions][sort_idx], run_starts).astype(
            np.int32
        )
        shard_ids = (((keys >> 32) * n_shards) >> 32).astype(np.int32)
        offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block["block"]),
                "shard": shard_ids[offsets[:-1]],
                "keys": slice_value_bytes(keys, offsets),
                "counts": slice_value_bytes(counts, offsets),
            }
        )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Return the total count of every n-gram requested from a shard, in request order."""
    keys = _concat_buffers(questions["keys"], np.uint64)
    counts = _concat_buffers(questions["counts"], np.int32)
    sort_idx, run_starts = sort_hashes(keys)
    totals = _sum_counts_by_run(counts[sort_idx], run_starts)
    response_counts = np.empty(len(keys), np.int64)
    response_counts[sort_idx] = np.repeat(totals, np.diff(run_starts, append=len(keys)))
    offsets = np.cumsum(
        [0, *(request_keys.as_buffer().size // 8 for request_keys in questions["keys"])]
    )
    overflow_idx = np.flatnonzero(response_counts >= _LARGE_COUNT)
    n_distinct = np.zeros(len(questions), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": slice_value_bytes(
                np.minimum(response_counts, _LARGE_COUNT).astype(np.uint16), offsets
            ),
            "large_counts": slice_value_bytes(
                response_counts[overflow_idx], np.searchsorted(overflow_idx, offsets)
            ),
            "n_distinct": n_distinct,
        }
    )


def _score_block(
    block_table: pa.Table,
    responses: pa.Table,
    n_train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    (block,) = block_table.to_pylist()
    tokens, ends = _decode_block(block)
    counts = [
        _decode_response_counts(responses, length + 1)
        for length in range(smoothing.order)
    ]
    unigram_total = n_train_tokens + vocab_size + 1
    automaton = BackoffAutomaton(tokens, counts, unigram_total, smoothing)
    token_counts = automaton.token_counts[1:]
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": block["held_out"],
            "n_tokens": np.diff(ends),
            "n_known": run_sums(token_counts > 0, ends),
            "train_tokens": np.full(len(ends) - 1, n_train_tokens),
            "base_score": run_sums(np.log10((token_counts + 1) / unigram_total), ends),
            "score": run_sums(automaton.traverse(tokens)[1:], ends),
        }
    )


def _decode_response_counts(responses: pa.Table, length: int) -> np.ndarray:
    shard_responses = responses.filter(
        responses["length"].to_numpy() == length
    ).sort_by("shard")
    counts = _concat_buffers(shard_responses["counts"], np.uint16).astype(np.int64)
    counts[counts == _LARGE_COUNT] = _concat_buffers(
        shard_responses["large_counts"], np.int64
    )
    return counts


def _sum_counts_by_run(counts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Sum the counts within each run, given the start offset of every run."""
    return np.diff(
        np.cumsum(counts, dtype=np.int64)[np.roll(run_starts, -1) - 1], prepend=0
    )


def _concat_buffers(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)
