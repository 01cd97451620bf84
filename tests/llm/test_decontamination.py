"""Test spaced-seed overlap detection against a brute-force sliding-window search of all alignments."""

import random
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, read_table_rows, to_tuples
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from weekfeat.llm.decontamination import (
    SpacedSeeds,
    measure_contamination,
    drop_contaminated,
    find_overlaps,
)
from weekfeat.llm.queries import benchmark_contamination

BENCHMARK_WORDS = [f"item{i}" for i in range(30)]


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_detects_overlap_with_at_most_two_substitutions_per_window(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"x y {replace_words(BENCHMARK_WORDS[5:18], positions)} z")
            for doc_id, positions in enumerate(cases)
        ],
    )
    actual = measure_contamination(
        docs, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    ).select("doc_id", "contaminated")
    assert_same_rows(
        actual,
        [(doc_id, len(positions) <= 2) for doc_id, positions in enumerate(cases)],
    )


def test_multi_pass_overlaps_match_brute_force(spark):
    rng = random.Random(0)
    items, texts = (
        [rng.choices("aab", k=length) for _ in range(count)]
        for count, length in ((4, 16), (25, 30))
    )
    expected = []
    for (item_id, item), (doc_id, text) in (
        (a, b) for a in enumerate(items) for b in enumerate(texts)
    ):
        for offset in range(-len(item), len(text)):
            matches = [
                i
                for i, word in enumerate(text)
                if 0 <= i - offset < len(item) and word == item[i - offset]
            ]
            windows = [
                span
                for span in zip(matches, matches[10:], strict=False)
                if span[1] - span[0] < 13
            ]
            if windows:
                expected.append((doc_id, item_id, windows[0][0], windows[-1][1]))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert len(expected) > 10
    assert_same_rows(
        find_overlaps(docs, benchmark_df, seeds_per_pass=30).drop("doc_key"), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = " ".join(BENCHMARK_WORDS)
    short_item = "who wrote the café of seven words"
    benchmark_df = benchmark(
        spark,
        [
            (2, passage),
            (1, passage),
            (1, passage),
            (None, short_item),
            (3, None),
            (4, "ka tu"),
        ],
    )
    cases = [
        (1, ",\n".join(BENCHMARK_WORDS).upper(), (True, 2, 30, 1)),
        (1, "ka tu " * 20, (False, 0, 0, None)),
        (
            None,
            f"{generate_text(1, 200_000)} {' '.join(BENCHMARK_WORDS[:15])}",
            (True, 2, 15, 1),
        ),
        *[(2, "Who wrote the CAFÉ of seven words?", (True, 1, 7, None))] * 2,
        *((3, text, (False, 0, 0, None)) for text in TEXTS_WITHOUT_WORDS),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        measure_contamination(docs, with_conflicting_columns(benchmark_df)),
        [(doc_id, *expected) for doc_id, _, expected in cases],
    )
    clean_rows = [
        row for row, case in zip(to_tuples(docs), cases, strict=True) if not case[2][0]
    ]
    assert_same_rows(drop_contaminated(docs, benchmark_df), clean_rows)


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, " ".join(BENCHMARK_WORDS))])
    benchmark_df = benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    assert measure_contamination(documents(spark, []), benchmark_df).collect() == []
    assert_same_rows(drop_contaminated(docs, benchmark(spark, [])), docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("11111111",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(row["text"].lower().split())
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].lower().split())
        for row in read_table_rows(sample_dir, "documents")
    }
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 0.01 * len(texts)
    )
