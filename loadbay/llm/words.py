"""Tokenize batches of text into byte spans, avoiding a Python object per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time to bound memory use and improve CPU cache locality.
SLICE_BYTES = 2**20

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
)
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

# The five primes of the XXH64 specification, and the seed that Spark's xxhash64 uses.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SEED = 42
_SPANS_PER_PASS = 16_384


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, each at most ``max_bytes`` plus one text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    if len(ends):
        offsets = np.linspace(0, ends[-1], ends[-1] // max_bytes + 2)
        for start, stop in pairwise(
            np.unique(np.searchsorted(ends, offsets, "right")).tolist()
        ):
            yield slice(start, stop)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``w`` is ``data[starts[w]:ends[w]]``.

    The words of text ``t`` start at index ``bounds[t]``; a null text has no words. Words are
    separated by a single space, so consecutive words also form a contiguous span of ``data``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, *, lower: bool = False) -> Words:
        """Split on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
        return cls._cut(
            texts, _WHITESPACE_TO_SPACE.lower() if lower else _WHITESPACE_TO_SPACE
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Split into Unicode alphanumeric tokens after NFKC normalization and case folding."""
        normed = [
            unicodedata.normalize("NFKC", text or "").casefold()
            for text in texts.to_pylist()
        ]
        cleaned = pc.replace_substring_regex(
            pa.array(normed, pa.string()), _WIDE_PUNCTUATION, " "
        )
        return cls._cut(cleaned, _PUNCTUATION_TO_SPACE)

    @classmethod
    def _cut(cls, texts: pa.Array, translation: bytes) -> Words:
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(translation), np.uint8
        )
        in_word = data != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        lengths = edges[1::2] - edges[::2]
        bounds = (
            np.searchsorted(edges, np.cumsum([0, *(len(text) + 1 for text in encoded)]))
            // 2
        )
        ends = np.cumsum(lengths + 1) - 1
        return cls(
            data[1:][in_word[1:] | in_word[:-1]].tobytes(), ends - lengths, ends, bounds
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each ``i``. Segments must cover all values."""
    sums = np.zeros(
        (len(bounds) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def extend_hash(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence with one word appended. The empty sequence hashes to 0."""
    return _avalanche(prefix_hashes * _P1 + word_hashes)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each span's unsigned XXH64, several times faster than one library call per span."""
    hashes = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    view = sliding_uint64_view(data)
    for chunk_start in range(0, len(starts), _SPANS_PER_PASS):
        chunk = slice(chunk_start, chunk_start + _SPANS_PER_PASS)
        hashes[chunk] = _hash_short_spans(view, starts[chunk], lengths[chunk])
    long_idx = np.flatnonzero(lengths >= 32)
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    digests = (xxhash.xxh64_intdigest(data[start:end], _SEED) for start, end in spans)
    hashes[long_idx] = np.fromiter(digests, np.uint64)
    return hashes


def _hash_short_spans(
    view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    state = lengths.astype(np.uint64) + _P5 + _SEED
    for offset in (0, 8, 16):
        idx = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(view[starts[idx] + offset] * _P2, 31) * _P1
        state[idx] = _rotate_left(state[idx] ^ lane, 27) * _P1 + _P4
    tail = view[starts + (lengths & -8)]
    idx = np.flatnonzero((lengths & 4) > 0)
    state[idx] = (
        _rotate_left(state[idx] ^ ((tail[idx] & 0xFFFFFFFF) * _P1), 23) * _P2 + _P3
    )
    tail[idx] >>= 32
    for i in range(3):
        idx = np.flatnonzero((lengths & 3) > i)
        state[idx] = (
            _rotate_left(state[idx] ^ (((tail[idx] >> 8 * i) & 0xFF) * _P5), 11) * _P1
        )
    return _avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _avalanche(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value, in place."""
    for chunk_start in range(0, len(values), _SPANS_PER_PASS):
        chunk = values[chunk_start : chunk_start + _SPANS_PER_PASS]
        chunk ^= chunk >> 33
        chunk *= _P2
        chunk ^= chunk >> 29
        chunk *= _P3
        chunk ^= chunk >> 32
    return values
