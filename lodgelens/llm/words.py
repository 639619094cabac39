"""Vectorized word splitting and hashing on the UTF-8 bytes of a text batch, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lodgelens.llm.tasks import lengths_to_offsets, ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts on ASCII whitespace. ``lower`` lowercases A-Z only."""
        data, offsets = text_bytes(texts)
        if lower:
            data = data + (in_ascii_range(data, "A", "Z").view(np.uint8) << 5)
        return cls.marked(
            data, offsets, (data != ord(" ")) & ~in_ascii_range(data, "\t", "\r")
        )

    @classmethod
    def marked(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build words from the contiguous runs of bytes selected by ``word_mask``."""
        starts, ends = runs(word_mask)
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        hashes = self._absorb(
            lengths.astype(np.uint64) * _HASH_MULTIPLIER, self.starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = self._absorb(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def stem_hashes(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words longer than ``prefix_length``, which is at most 8 bytes."""
        word_indices = np.flatnonzero(self.ends - self.starts > prefix_length)
        return word_indices, self._absorb(
            ~_HASH_MULTIPLIER, self.starts[word_indices], prefix_length
        )

    def run_starts(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's first word index and the per-text n-gram offsets. N-grams never span texts."""
        counts = np.maximum(self.counts - ngram_size + 1, 0)
        return ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def _absorb(
        self, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return splitmix64(
            hashes ^ (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts, padded with eight more newlines, and the text offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(
        b"\n".join([*encoded, b"\n" * 8]), np.uint8
    ), lengths_to_offsets(lengths + 1)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` words by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_size += step
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place with the SplitMix64 finalizer."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
