"""Byte-level BPE tokenization with a vocabulary loaded from a tiktoken rank file."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOOK_AHEAD = r"\s+(?!\S)|"
# Exclude the four separator characters that Python treats as whitespace but Unicode does not.
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, serialized with the job. The end-of-text id is the highest rank plus one."""

    ranks: bytes
    end_of_text: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load the rank file at ``path``, defaulting to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_bytes()
        return cls(ranks, max(map(int, ranks.split()[1::2])) + 1)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian type that holds every token id."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a tiktoken encoding with end-of-text as its only special token."""
        fields = self.ranks.split()
        ranks = dict(
            zip(
                map(base64.b64decode, fields[0::2]), map(int, fields[1::2]), strict=True
            )
        )
        special_tokens = {END_OF_TEXT: self.end_of_text}
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


class Encoder:
    """An encoder that produces the same ids as ``Vocabulary.encoding`` without the regex lookahead.

    The lookahead needs a backtracking regex engine, which is slow and overflows its stack on very long whitespace
    runs. Its only effect is to leave a run's last character for the next match, so texts are pre-split there instead.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = vocabulary.encoding(SPLIT_PATTERN.replace(_LOOK_AHEAD, ""))
        self._end = np.array([vocabulary.end_of_text], vocabulary.dtype)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` and append the end-of-text id. A literal end-of-text marker is encoded as ordinary text."""
        split_points = [
            run.end() - 1
            for run in _WHITESPACE_RUN.finditer(text)
            if run.end() < len(text)
        ]
        chunks = (
            text[start:end]
            for start, end in zip(
                [0, *split_points], [*split_points, len(text)], strict=True
            )
        )
        ids = (
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        )
        return np.concatenate([*ids, self._end], dtype=self._end.dtype)
