"""Elias-Fano encoding: stores n sorted integers up to u in about ``2 + log2(u / n)`` bits each."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_SAMPLE_INTERVAL = 256

# Header fields: value count, bit width of the low parts, and size of the high parts in bytes.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence, with the low ``width`` bits of each value packed into ``lows``.

    Value ``i`` sets bit ``i + (value >> width)`` of ``highs``, so its high part is recovered by
    selecting the ``i``-th set bit. ``samples`` stores the position of every 256th set bit as a
    32-bit integer, so a lookup only scans from one sample to the next.
    """

    n_values: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing, possibly empty sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        set_positions = (values >> width).astype(np.int64) + np.arange(len(values))
        highs = np.zeros((max_value >> width) + len(values), bool)
        highs[set_positions] = True
        return cls(
            len(values),
            width,
            np.packbits(bits.reshape(-1, 64)[:, :width], bitorder="little"),
            np.packbits(highs, bitorder="little"),
            set_positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    def select(self, offset: int, count: int = 1) -> np.ndarray:
        """Return ``count`` values starting at index ``offset``, without decoding any others."""
        if not 0 <= offset < offset + count <= self.n_values:
            raise IndexError(f"values {offset} to {offset + count} of {self.n_values}")
        start_sample, n_skipped = divmod(offset, _SAMPLE_INTERVAL)
        stop_sample = (offset + count - 1) // _SAMPLE_INTERVAL + 1
        start = int(self.samples[start_sample])
        stop = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_positions = (
            start
            + np.flatnonzero(_bits(self.highs, start, stop))[
                n_skipped : n_skipped + count
            ]
        )
        high_parts = (set_positions - np.arange(offset, offset + count)).astype(
            np.uint64
        )
        low_bits = _bits(self.lows, offset * self.width, (offset + count) * self.width)
        bit_weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (high_parts << self.width) | (
            low_bits.reshape(count, self.width) @ bit_weights
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.n_values, self.width, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        n_values, width, high_bytes = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read(-(-n_values * width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(
            stream.read(4 * -(-n_values // _SAMPLE_INTERVAL)), "<u4"
        )
        return cls(n_values, width, lows, highs, samples)


def _bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    unpacked = np.unpackbits(packed[start // 8 : (stop + 7) // 8], bitorder="little")
    return unpacked[start % 8 :][: stop - start]
