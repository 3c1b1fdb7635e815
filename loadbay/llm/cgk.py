"""Locality-sensitive hashing of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and that word decides whether
to advance. Two walks misaligned by an edit drift until they realign and then stay aligned, which
maps edit distance to Hamming distance. A key is the hash of the words at a few sampled steps.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from loadbay.errors import SetupError
from loadbay.llm.words import extend_hash

_SAMPLED_STEPS = 3
_TRIALS = 400
_MAX_WALKS = 4096
_SIZES_PER_TRIAL = 16


@dataclass(frozen=True)
class Walks:
    """Independent random walks over windows of ``size`` words, and the steps each one samples."""

    size: int
    coins: np.ndarray
    is_sampled: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, seed: int) -> "Walks":
        """Generate walks averaging two steps per word, sampling one step from each third."""
        rng = np.random.default_rng([seed, size])
        n_steps = 2 * size
        coins = rng.integers(2**64, size=(n_steps, n_walks, 1), dtype=np.uint64) | 1
        sample_points = np.arange(_SAMPLED_STEPS)[:, None] + rng.random(
            (_SAMPLED_STEPS, n_walks)
        )
        is_sampled = np.zeros((n_steps, n_walks), bool)
        is_sampled[
            (sample_points * n_steps / _SAMPLED_STEPS).astype(int), np.arange(n_walks)
        ] = True
        return cls(size, coins, is_sampled)

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a row of keys per walk for the windows ``words[start:end]`` padded to ``size``."""
        word_idx = starts[:, None] + np.arange(self.size + 1)
        # A walk never advances past the zero padding, since 0 times any coin gives a step of 0.
        windows = np.where(
            word_idx < ends[:, None], words.take(word_idx, mode="clip"), 0
        ).ravel()
        n_walks = self.coins.shape[1]
        positions = np.tile(np.arange(len(starts)) * (self.size + 1), (n_walks, 1))
        keys = np.repeat(self.coins[0], len(starts), axis=1)
        for coins, is_sampled in zip(self.coins, self.is_sampled):
            current_words = windows.take(positions)
            keys[is_sampled] = extend_hash(keys[is_sampled], current_words[is_sampled])
            positions += ((current_words * coins) >> 63).view(np.int64)
        return keys


def allowed_edits(size: int, edit_share: float) -> int:
    return int(size * edit_share + 1e-9)


def calibrate_walks(size: int, edit_share: float, recall: float, seed: int) -> Walks:
    """Return enough walks for a copy at the edit limit to collide with probability ``recall``.

    The count is estimated by simulation because the theoretical bounds are far too loose. Longer
    windows need more walks, so rounding the size up to a multiple of 16 words is conservative.
    """
    trial_size = -(-size // _SIZES_PER_TRIAL) * _SIZES_PER_TRIAL
    is_exact = not allowed_edits(size, edit_share)
    n_walks = 1 if is_exact else _estimate_walk_count(trial_size, edit_share, recall)
    return Walks.draw(size, n_walks, seed)


@cache
def _estimate_walk_count(size: int, edit_share: float, recall: float) -> int:
    rng = np.random.default_rng(size)
    originals = rng.integers(2**64, size=(_TRIALS, size), dtype=np.uint64)
    n_edits = allowed_edits(size, edit_share)
    edited = np.array(
        [_apply_random_edits(row.tolist(), n_edits, rng) for row in originals],
        np.uint64,
    )
    starts = np.arange(_TRIALS) * size
    has_collision = np.zeros(_TRIALS, bool)
    for n_walks in range(8, _MAX_WALKS, 8):
        walks = Walks.draw(size, 8, n_walks)
        original_keys, edited_keys = (
            walks.keys(w.ravel(), starts, starts + size) for w in (originals, edited)
        )
        has_collision |= (original_keys == edited_keys).any(axis=0)
        if has_collision.mean() >= recall:
            return n_walks
    raise SetupError(
        f"a recall of {recall} is out of reach with an edit share of {edit_share}"
    )


def _apply_random_edits(
    words: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions; return a window of the same size."""
    size = len(words)
    random_words = rng.integers(2**64, size=2 * n_edits, dtype=np.uint64).tolist()
    for edit_type in rng.integers(3, size=n_edits):
        position = rng.integers(len(words))
        words[position : position + (edit_type != 1)] = [random_words.pop()] * int(
            edit_type != 2
        )
    return (words + random_words)[:size]


def best_match(passage: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``text`` closest to ``passage``.

    Each cell of the dynamic programming table is encoded as ``distance * edit_cost + start``.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for is_mismatch in passage[:, None] != text:
        next_row = row + edit_cost
        np.minimum(next_row[1:], row[:-1] + is_mismatch * edit_cost, out=next_row[1:])
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(np.argmin(row))
    distance, start = divmod(int(row[end]), edit_cost)
    return distance, start, end
