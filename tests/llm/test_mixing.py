"""Test source mixing: per-source targets, scheduling and block layout."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    settings,
    read_table_rows,
    to_tuples,
)
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from weekfeat.llm.mixing import (
    golden_ratio_stride,
    mix_sources,
    weights_by_name,
    cyclic_weights,
)
from weekfeat.llm.queries import source_mix

BLOCK_SIZE = 8
N_DOCUMENTS = {"Z": 2, "a": 150, "b": 40, "é": 30, "😀": 60, None: 25}


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    uncapped_weights = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


@pytest.fixture(scope="module")
def docs(spark):
    sources = [name for name, count in N_DOCUMENTS.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 37), source)
        for doc_id, source in enumerate(sources)
    ]
    blank_rows = [
        (1000 + i, text, "blank") for i, text in enumerate(TEXTS_WITHOUT_WORDS)
    ]
    edge_case_rows = [
        rows[5],
        (None, generate_text(0), "a"),
        (2000, generate_text(0, 3_000), "a"),
    ]
    return with_conflicting_columns(
        documents(spark, rows + blank_rows + edge_case_rows, "source string")
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cyclic_weights((5, 2, 1)), block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def usage(mix):
    return {row.doc_id: row for row in mix.usage().collect()}


def test_each_source_meets_its_capped_target(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage.values():
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_reference_targets(sizes)
    assert (
        len(usage) == sum(N_DOCUMENTS.values()) + 4 and targets["Z"] == 3 * sizes["Z"]
    )
    for row in usage.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        full_epochs = int(row.target // max(row.source_size, 1))
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size


def test_blocks_have_equal_size_and_schedule_prefixes_match_weights(mix, usage):
    slots = defaultdict(list)
    word_coverage = Counter()
    for span in mix.spans.collect():
        slots[span.slot].append(span)
        assert span.first_word + span.words <= usage[span.doc_id].size
        word_coverage.update(
            (span.doc_id, span.epoch, span.first_word + offset)
            for offset in range(span.words)
        )
    assert sorted(slots) == list(range(len(slots))) and set(word_coverage.values()) == {
        1
    }
    assert sum(
        sum(span.words for span in spans) != BLOCK_SIZE for spans in slots.values()
    ) <= len(N_DOCUMENTS)
    schedule = [
        source
        for slot in sorted(slots)
        for source in {usage[span.doc_id].source for span in slots[slot]}
    ]
    assert len(schedule) == len(slots)
    running_counts = Counter()
    total_counts = Counter(schedule)
    for count, source in enumerate(schedule, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - count * total / len(slots)) < 4
            for name, total in total_counts.items()
        )


def test_document_repeat_counts_match_rounded_usage(docs, mix, usage):
    mixed_docs = mix.documents()
    rows = to_tuples(mixed_docs)
    assert mixed_docs.dtypes == docs.dtypes and set(rows) < set(to_tuples(docs))
    expected = Counter(
        {
            doc_id: (2 * row.taken + row.size) // (2 * row.size)
            for doc_id, row in usage.items()
            if row.size
        }
    )
    assert Counter(row[0] for row in rows) == expected


def test_mix_is_deterministic_and_depends_on_seed(docs, mix):
    weights = cyclic_weights((5, 2, 1))
    spans = to_tuples(mix.spans)
    assert_same_rows(
        mix_sources(docs.repartition(7), weights, block_words=BLOCK_SIZE).spans, spans
    )
    assert set(
        to_tuples(mix_sources(docs, weights, block_words=BLOCK_SIZE, seed=1).spans)
    ) != set(spans)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = documents(
        spark,
        [(1, "a b", "x"), (2, "c", None), (3, "d " * 200_000, "y")],
        "source string",
    )
    usage = mix_sources(docs, weights_by_name({"x": 1, None: 3}), max_epochs=2).usage()
    assert_same_rows(
        usage.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 2.0, 2), (3, 0.0, 0)],
    )


def test_ranks_and_caps_thousands_of_sources_across_partitions(spark):
    sizes = {f"host{i}": 1 + i % 7 + 900 * (i % 97 == 0) for i in range(3_000)} | {
        None: 5
    }
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        sources = mix_sources(
            documents(spark, rows, "source string"), cyclic_weights((5, 2, 1))
        ).sources.collect()
    assert {row.source: row.target for row in sources} == pytest.approx(
        compute_reference_targets(sizes)
    )
    points = sorted(
        point
        for row in sources
        for point in range(row.end_point - row.n_blocks, row.end_point)
    )
    assert points == list(range(len(points))) and len(points) >= len(sizes)


def test_empty_table_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, [], "source string"), cyclic_weights([1]))
        .usage()
        .collect()
        == []
    )


@pytest.mark.parametrize("n_slots", [1, 2, 6, 144, 30_030])
def test_golden_ratio_stride_covers_every_slot(n_slots):
    stride = golden_ratio_stride(n_slots)
    assert len({slot * stride % n_slots for slot in range(n_slots)}) == n_slots


def test_mixes_sample_corpus_without_python_udfs_or_cross_joins(spark, sample_dir):
    usage = source_mix(spark, sample_dir)
    assert not any(
        node in get_executed_plan(usage)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
    sizes = [
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(usage.select("doc_id", "size"), sizes)
