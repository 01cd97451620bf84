"""Sets of word shingles and their MinHash signatures. A shingle is represented by a 64-bit hash."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekfeat.llm.arrays import (
    CodePointBatch,
    combine_hashes,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
)
from weekfeat.llm.documents import WHITE_SPACE
from weekfeat.llm.execution import Batches, map_batches


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct hashes of each text's ``width``-word shingles, in ascending order.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width`` words yields
    a single shingle. Null texts and texts without words yield none.
    """
    characters = CodePointBatch(texts)
    words = characters.runs(lambda character: character not in WHITE_SPACE)
    hashes = characters.span_hasher(_ascii_lower_case)(words.starts, words.ends)
    ngrams, text_indices = hash_ngrams(hashes, words.owners, width)
    boundaries = np.arange(1, len(texts) + 1)
    sets = [
        np.sort(text_ngrams)
        for text_ngrams in np.split(ngrams, np.searchsorted(text_indices, boundaries))[
            :-1
        ]
    ]
    for i, word_hashes in enumerate(
        np.split(hashes, np.searchsorted(words.owners, boundaries))[:-1]
    ):
        if 0 < len(word_hashes) < width:
            sets[i] = hash_ngrams(
                word_hashes, np.zeros(len(word_hashes)), len(word_hashes)
            )[0]
    sets = [shingles[mark_run_starts(shingles)] for shingles in sets]
    offsets = lengths_to_offsets([len(shingles) for shingles in sets]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([hashes[:0], *sets]).view(np.int64)
    )


def with_signatures(df: DataFrame, width: int, n_hashes: int, seed: int) -> DataFrame:
    """Replace the ``text`` column of ``df`` with signature columns for its shingle set.

    ``n_shingles`` is the set size, ``fingerprint`` a 128-bit digest of the set, and ``tokens`` its MinHash value for
    each of ``n_hashes`` hash functions. ``sketch`` holds the lowest byte of each MinHash value, and ``bits`` packs
    the lowest bit of the first 64 values, cycling through them if there are fewer.
    """
    multipliers = (
        combine_hashes(np.arange(1, n_hashes + 1, dtype=np.uint64), seed).astype(
            np.uint32
        )
        | 1
    )

    def compute_signatures(batches: Batches) -> Batches:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            offsets, shingles = sets.offsets.to_numpy(), sets.values.to_numpy()
            sizes, hashes32 = np.diff(offsets).astype(np.int64), shingles.astype(
                np.uint32
            )
            minhashes = np.zeros((len(batch), n_hashes), dtype=np.uint32)
            starts = offsets[:-1][sizes > 0]
            minhashes[sizes > 0] = np.column_stack(
                [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers]
            )
            digests = [
                hashlib.blake2b(part, digest_size=16).digest()
                for part in np.split(shingles, offsets[1:])[:-1]
            ]
            minhash_offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_hashes
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.column_names
                        if name != "text"
                    },
                    "n_shingles": sizes,
                    "fingerprint": pa.array(digests, pa.binary()),
                    "tokens": pa.ListArray.from_arrays(
                        minhash_offsets, minhashes.ravel().view(np.int32)
                    ),
                    "sketch": pa.array(
                        [row.tobytes() for row in minhashes.astype(np.uint8)],
                        pa.binary(),
                    ),
                    "bits": np.packbits(
                        (minhashes[:, np.arange(64) % n_hashes] & 1).ravel()
                    ).view(np.int64),
                }
            )

    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in df.dtypes if name != "text"
    ]
    signature_fields = "n_shingles long, fingerprint binary, tokens array<int>, sketch binary, bits long"
    return map_batches(
        df, compute_signatures, ", ".join([*passthrough_fields, signature_fields])
    )


def _ascii_lower_case(character: str) -> int:
    return ord(character.lower() if character.isascii() else character)
