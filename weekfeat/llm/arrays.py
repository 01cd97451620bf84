"""Vectorized numpy utilities for text batches: code points, span hashes and sparse counts of hashed features."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix64(hashes * np.uint64(_ODD_MULTIPLIER) + next_hashes)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that does not cross a text boundary."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = combine_hashes(ngram_hashes, hashes[offset : offset + n_ngrams])
    in_same_text = text_indices[:n_ngrams] == text_indices[ngram_size - 1 :]
    return ngram_hashes[in_same_text], text_indices[:n_ngrams][in_same_text]


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


@dataclass(frozen=True)
class Spans:
    """Ordered character spans. ``owners`` holds the index of the text that contains each span."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class CodePointBatch:
    """A batch of texts as one flat array of code points, with each text padded by a space on both sides."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        padded = [f" {text} " for text in decode_texts(texts)]
        self.n_texts = len(padded)
        self.offsets = lengths_to_offsets([len(text) for text in padded])
        self.codes = np.frombuffer(
            "".join(padded).encode("utf-32-le"), dtype="<u4"
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map every character through ``func``, calling it only once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype=dtype)
        lookup_table[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup_table[self.codes]

    def runs(self, predicate: Callable[[str], bool]) -> Spans:
        """Return the maximal spans of characters that satisfy ``predicate``, which must be false for a space."""
        mask = self.map(predicate, bool)
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        return Spans(starts, ends, self.owners(starts))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text at each position. ``positions`` must be sorted in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(positions, self.offsets))
        )

    def span_hasher(
        self, normalize: Callable[[str], int]
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps start and end offsets to 64-bit hashes of the normalized spans.

        Uses a polynomial rolling hash, so prefix sums give any span's hash in constant time.
        """

        def compute_powers(base: int) -> np.ndarray:
            return np.cumprod(np.broadcast_to(np.uint64(base), len(self.codes)))

        prefix_sums = np.cumsum(
            self.map(lambda character: normalize(character) + 1, np.uint64)
            * compute_powers(_ODD_MULTIPLIER)
        )
        inverse_powers = compute_powers(pow(_ODD_MULTIPLIER, -1, 1 << 64))
        return lambda starts, ends: mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
        )


def lower_case(character: str) -> int:
    """Return the lowercase code point. Multi-character results are truncated to one to preserve offsets."""
    return ord(character.lower()[0])


@dataclass(frozen=True)
class SparseRowMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row and column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, rows: np.ndarray, columns: np.ndarray, column_bits: int
    ) -> SparseRowMatrix:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        dtype = np.uint32 if n_rows << column_bits <= 1 << 32 else np.uint64
        packed_keys = np.sort(rows.astype(dtype) << column_bits | columns.astype(dtype))
        run_starts = np.flatnonzero(mark_run_starts(packed_keys))
        distinct_keys = packed_keys[run_starts].astype(np.intp)
        counts = np.diff(run_starts, append=len(packed_keys)).astype(float)
        return cls(
            n_rows,
            distinct_keys >> column_bits,
            distinct_keys & ((1 << column_bits) - 1),
            counts,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], minlength=self.n_rows
        ).astype(float)

    def row_slices(self) -> list[slice]:
        """Return the slice of entries for each row."""
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        return [
            slice(start, end)
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
