"""Tests for token shards: the permutation, the file layout, and decoding back to text."""

import random
from itertools import islice
from pathlib import Path

import numpy as np
import pytest

from tests.helpers import assert_same_rows, list_data_files, to_tuples
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from weekfeat.llm.documents import salt_texts
from weekfeat.llm.feistel import permute
from weekfeat.llm.token_shards import (
    iterate_sequences,
    read_index,
    read_shards,
    write_shards,
)
from weekfeat.llm.tokenizer import END_OF_TEXT, Encoder, Vocabulary

SMALL_SHARD_OPTIONS = {
    "key": "first run",
    "sequence_length": 32,
    "sequences_per_shard": 300,
}
ROWS = [
    *(
        (key, generate_text(key, key % 50 + 1, ("north", "south", "east")[key % 3]))
        for key in range(100)
    ),
    *enumerate(
        [*TEXTS_WITHOUT_WORDS, "<|endoftext|> \0\n😀", generate_text("long", 20_000)],
        start=100,
    ),
    *[(200, "said thrice")] * 3,
    (None, "no id"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shards"))
    return folder, write_shards(
        with_conflicting_columns(documents(spark, ROWS)),
        folder,
        vocabulary,
        **SMALL_SHARD_OPTIONS,
    )


def shard_bytes(folder):
    return {
        path.parent.name: path.read_bytes()
        for path in list_data_files(Path(folder, "shards"))
    }


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permute_shuffles_deterministically_by_key():
    indices = np.arange(10_000)
    slots = permute(indices, len(indices), "one")
    assert (
        abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
        and abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05
    )
    assert (slots == permute(indices, len(indices), "other")).sum() < 10
    assert list(permute(indices[77:80], len(indices), "one")) == list(slots[77:80])
    assert permute(np.array([2**62]), 2**62 + 1, "one")[0] <= 2**62


def test_encoder_matches_encoding_with_full_split_pattern(vocabulary):
    rng = random.Random(0)
    fragments = [*"   \n\t\x1f\x85\xa0\u2003\u3000a1.é«語😀", "'s", "the", END_OF_TEXT]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)
    ]
    encoding = vocabulary.encoding()
    actual = [ids.tolist() for ids in map(Encoder(vocabulary).encode, texts)]
    assert actual == [
        [*encoding.encode_ordinary(text), vocabulary.end_of_text] for text in texts
    ]


def test_encodes_long_runs_of_one_character_class(vocabulary):
    texts = ["\n" * 1_100_000 + "x", "ab" * 20_000]
    encoded = [ids[:-1] for ids in map(Encoder(vocabulary).encode, texts)]
    assert [vocabulary.encoding().decode(ids.tolist()) for ids in encoded] == texts


def test_shards_decode_to_original_texts(written, vocabulary):
    folder, layout = written
    sequences_by_slot = np.stack(list(iterate_sequences(folder)))
    token_stream = sequences_by_slot[
        permute(np.arange(layout.n_sequences), layout.n_sequences, layout.key)
    ].ravel()
    assert set(token_stream[layout.n_tokens - 1 :]) == {vocabulary.end_of_text}
    end_offsets = np.flatnonzero(
        token_stream[: layout.n_tokens] == vocabulary.end_of_text
    )
    encoding = vocabulary.encoding()
    texts = [
        encoding.decode(ids[:-1].tolist())
        for ids in np.split(token_stream, end_offsets + 1)[:-1]
    ]
    assert sorted(texts) == sorted(text for _, text in ROWS if text)


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(spark, written):
    folder, layout = written
    files = shard_bytes(folder)
    assert (
        len(files)
        == len(list_data_files(Path(folder, "shards")))
        == layout.n_shards
        > 3
    )
    assert {len(files[f"shard={shard}"]) for shard in range(layout.n_shards - 1)} == {
        300 * 33 * 2
    }
    sequences = [ids.tobytes() for ids in iterate_sequences(folder)]
    for slot in (1, 299, 300, layout.n_sequences):
        assert [
            ids.tobytes() for ids in islice(iterate_sequences(folder, slot), 3)
        ] == sequences[slot : slot + 3]
    assert sorted(
        to_tuples(read_shards(spark, folder).select("slot", "tokens"))
    ) == list(enumerate(sequences))


def test_index_locates_document_tokens(spark, written, vocabulary):
    sequences = list(iterate_sequences(written[0]))
    index_rows = (
        read_index(spark, written[0])
        .filter("doc_id = 104")
        .orderBy("first_token")
        .collect()
    )
    ids = np.concatenate(
        [
            sequences[row.slot][row.position : row.position + row.n_tokens]
            for row in index_rows
        ]
    )
    assert vocabulary.encoding().decode(ids[:-1].tolist()) == dict(ROWS)[104]


def test_shard_bytes_are_independent_of_partitioning_and_pass_count(
    spark, written, vocabulary, tmp_path
):
    write_shards(
        documents(spark, ROWS[::-1]).repartition(3),
        str(tmp_path),
        vocabulary,
        **SMALL_SHARD_OPTIONS,
        n_passes=1,
    )
    assert shard_bytes(tmp_path) == shard_bytes(written[0])


def test_salting_splits_hot_keys_without_dropping_rows(spark):
    rows = [*[(1, "hot")] * 7, (1, "other"), *[(None, None)] * 6, *[(2, "hot")] * 3]
    salt_counts_df = (
        salt_texts(with_conflicting_columns(documents(spark, rows)), 3)
        .groupBy("doc_id", "text", "salt")
        .count()
    )
    hot_key_counts = [
        (1, "hot", None, 3),
        (1, "hot", 3, 3),
        (1, "hot", 6, 1),
        (None, None, None, 3),
        (None, None, 3, 3),
    ]
    assert_same_rows(
        salt_counts_df, [*hot_key_counts, (1, "other", None, 1), (2, "hot", None, 3)]
    )


def test_writes_every_duplicate_in_skewed_input(spark, vocabulary, tmp_path):
    write_shards(
        documents(spark, [*[(7, "hot")] * 3_000, (8, "cold")]),
        str(tmp_path),
        vocabulary,
        **SMALL_SHARD_OPTIONS,
    )
    doc_starts_df = read_index(spark, str(tmp_path)).filter("first_token = 0")
    assert_same_rows(doc_starts_df.groupBy("doc_id").count(), [(7, 3_000), (8, 1)])


def test_write_raises_if_output_exists(spark, written, vocabulary):
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, ROWS), written[0], vocabulary)


def test_large_vocabulary_uses_four_byte_token_ids(spark, vocabulary, tmp_path):
    write_shards(
        documents(spark, [(1, "a")]),
        str(tmp_path),
        Vocabulary(vocabulary.ranks, 70_000),
        sequence_length=3,
    )
    assert [list(ids) for ids in iterate_sequences(str(tmp_path))] == [
        [64, 70_000, 70_000]
    ]


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path), vocabulary).n_shards == 0
    assert (
        list(iterate_sequences(str(tmp_path)))
        == read_shards(spark, str(tmp_path)).collect()
        == []
    )
