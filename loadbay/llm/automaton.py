"""A weighted backoff automaton restricted to the states reachable from one token stream.

A state represents the longest recent context seen in training. An arc consumes one token and is
weighted by its log10 probability. If no arc matches, a failure arc backs off to the context that
is one token shorter and applies the state's backoff weight (Allauzen, Mohri and Roark, 2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from loadbay.errors import SetupError
from loadbay.llm.words import extend_hash

# Sentinel word hash that marks the end of one document and the start of the next.
END_TOKEN = np.uint64(0xE0D0_E0D0_E0D0_E0D1)

_ROOT = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002) of n-grams up to ``order`` tokens long.

    For a context seen ``n`` times, its relative frequencies get the interpolation weight
    ``trust * n / (n + prior_count)`` and the next shorter context gets the remainder. Unigrams
    use add-one smoothing, with one extra count for all out-of-vocabulary words. Weights depend
    only on counts, so the arcs of a high-fanout state never need to be collected in one place.
    """

    order: int = 3
    trust: float = 0.5
    prior_count: float = 10.0

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 <= self.trust <= 1 or self.prior_count <= 0:
            raise SetupError(
                "order and prior_count must be positive, and trust within 0 to 1"
            )

    def own_share(self, context_counts: np.ndarray) -> np.ndarray:
        return self.trust * context_counts / (context_counts + self.prior_count)


def ngram_keys(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of the n-grams of each length from 1 to ``order``.

    ``tokens`` starts with ``END_TOKEN``, which may only be the first or last token of an n-gram.
    """
    keys = extend_hash(np.zeros_like(tokens), tokens)
    is_valid = np.ones(len(tokens), bool)
    yield np.arange(len(tokens)), keys
    for length in range(1, order):
        keys = extend_hash(keys[:-1], tokens[length:])
        is_valid = is_valid[:-1] & (
            (tokens[length - 1 : -1] != END_TOKEN) | (length == 1)
        )
        yield np.flatnonzero(is_valid) + length, keys[is_valid]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``hashes`` and the start offset of each run of equal hashes.

    A direct sort is several times faster than argsort, so the indices are packed into the low
    bits. A second sort fixes the rare cases where hashes differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    sort_idx = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[sort_idx]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_idx = sort_idx[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[sort_idx]
    return sort_idx, np.flatnonzero(
        np.append(len(hashes) > 0, sorted_hashes[1:] != sorted_hashes[:-1])
    )


class BackoffAutomaton:
    """Backoff automaton where index ``i`` identifies both an n-gram's state and its final arc.

    ``counts[n - 1]`` holds the training counts of the stream's distinct n-grams, sorted by hash.
    ``unigram_total`` is the number of training tokens plus the vocabulary size plus one.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counts: Sequence[np.ndarray],
        unigram_total: int,
        smoothing: Smoothing,
    ):
        self.order = smoothing.order
        n_states = 1 + sum(map(np.count_nonzero, counts))
        keys = np.zeros(n_states, np.uint64)
        state_counts = np.zeros(n_states)
        probs = np.ones(n_states)
        self.failure = np.full(n_states, _ROOT, np.int32)
        self.target = np.arange(n_states, dtype=np.int32)

        # For each position, track the state of the longest known n-gram so far that ends there.
        longest_match = np.full(len(tokens), _ROOT, np.int32)
        new_states = slice(0, 1)
        for length, (positions, hashes) in enumerate(ngram_keys(tokens, self.order), 1):
            sort_idx, run_starts = sort_hashes(hashes)
            first_idx = np.empty(len(positions), np.int32)
            ngram_counts = np.zeros(len(positions))
            first_idx[sort_idx] = np.repeat(
                sort_idx[run_starts], np.diff(run_starts, append=len(positions))
            )
            ngram_counts[sort_idx[run_starts]] = counts[length - 1]
            # Number states by first occurrence so traversal reads memory mostly sequentially.
            is_new = ngram_counts > 0
            new_states = slice(new_states.stop, new_states.stop + is_new.sum())
            ends = positions[is_new]
            keys[new_states], state_counts[new_states], self.failure[new_states] = (
                hashes[is_new],
                ngram_counts[is_new],
                longest_match[ends],
            )
            if length == 1:
                probs[new_states], self.token_counts = (
                    state_counts[new_states] + 1
                ) / unigram_total, ngram_counts[first_idx]
            else:
                context_counts = state_counts[longest_match[ends - 1]]
                backoff_probs = probs[self.failure[new_states]]
                relative_freqs = state_counts[new_states] / context_counts
                probs[new_states] = backoff_probs + smoothing.own_share(
                    context_counts
                ) * (relative_freqs - backoff_probs)
            # Highest-order n-grams and those that end a document are never used as a context.
            is_leaf = (length == self.order) | (
                (length > 1) & (tokens[ends] == END_TOKEN)
            )
            self.target[new_states][is_leaf] = self.target[
                self.failure[new_states][is_leaf]
            ]
            states = (
                (np.cumsum(is_new, dtype=np.int32) + new_states.start - 1) * is_new
            )[first_idx]
            longest_match[positions] = np.maximum(longest_match[positions], states)

        self.keys, self.arcs = keys, pd.Index(keys)
        self.weight = np.log10(probs)
        self.failure_weight = np.log10(1 - smoothing.own_share(state_counts))
        # The root cannot back off further, so it consumes the token as out-of-vocabulary.
        self.failure_weight[_ROOT] = -np.log10(unigram_total)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return each token's log10 probability.

        A state depends on at most ``order - 1`` tokens, so starting that many tokens early reaches
        the correct state. This lets the traversal be vectorized across segments of the stream.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT)
        weights = [
            self._advance(states, tokens.take(lane_starts + step, mode="clip"))
            for step in range(1 - self.order, _LANE_TOKENS)
        ]
        return np.column_stack(weights[self.order - 1 :]).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state by its token, in place, and return the total weight of each path."""
        path_weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_idx = self.arcs.get_indexer(
                extend_hash(self.keys[current_states], tokens[pending])
            )
            has_arc = arc_idx >= 0
            path_weights[pending] += np.where(
                has_arc, self.weight[arc_idx], self.failure_weight[current_states]
            )
            states[pending] = np.where(
                has_arc, self.target[arc_idx], self.failure[current_states]
            )
            pending = pending[~has_arc & (current_states != _ROOT)]
        return path_weights
