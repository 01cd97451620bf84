"""Test the corpus pipeline end to end, checking that each stage's output propagates downstream."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    TEXTS_WITHOUT_WORDS,
    generate_text,
    with_conflicting_columns,
    words,
)
from weekfeat.llm.execution import stored
from weekfeat.llm.token_shards import iterate_sequences
from weekfeat.llm.tokenizer import END_OF_TEXT, Vocabulary
from weekfeat.sources.tables import read_table

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_tables(directory, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    question = generate_text("question", 25)
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(90)}
    low_quality = {
        doc_id: "!! ".join(words(doc_id, 50)).upper() for doc_id in range(100, 130)
    }
    duplicates = {200: clean[1], 201: clean[2] + " Really."}
    contaminated = {300: f"{generate_text(300)} {question}"}
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | dict(enumerate(TEXTS_WITHOUT_WORDS, start=400))
    )
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    label_rows = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality]
    input_dir = write_tables(
        tmp_path,
        documents=[*rows, rows[0]],
        labels=label_rows,
        benchmark=[(1, question)],
    )

    input_docs = docs = with_conflicting_columns(
        read_table(spark, input_dir, "documents")
    )
    stage_id_counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir), name)
        assert docs.dtypes == input_docs.dtypes
        stage_id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert stage_id_counts[:3] == [
        Counter([0, *clean, *duplicates, *contaminated]),
        Counter([*clean, *contaminated]),
        Counter([*clean]),
    ]
    source_counts = Counter(doc_id % 3 for doc_id in stage_id_counts[3].elements())
    assert stage_id_counts[3].keys() < clean.keys() and [
        source_counts[source] for source in range(3)
    ] == [56, 23, 11]

    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    assert sorted(row.slot for row in sequences) == list(range(len(sequences)))
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == stage_id_counts[
        3
    ].keys()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path,
        documents=[(doc_id, f"text {doc_id}", None, "a") for doc_id in range(3)],
    )
    output_dir = str(tmp_path / "corpus")
    predicates = ["doc_id > 0", "raise_error('stopped') IS NULL", "doc_id > 1"]

    def stub_stage(spark, docs, sf_dir):
        return docs.filter(predicates.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", stub_stage), ("second", stub_stage), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(["--tables", input_dir, "--output", output_dir])
    for _ in range(2):
        corpus_pipeline.main(["--tables", input_dir, "--output", output_dir])
    (token_ids,) = iterate_sequences(f"{output_dir}/sequences")
    assert (
        Vocabulary.load().encoding().decode(token_ids.tolist()).replace(END_OF_TEXT, "")
        == "text 2"
    )
    with pytest.raises(ValueError, match="holds the corpus of"):
        corpus_pipeline.main(["--tables", f"{input_dir}/other", "--output", output_dir])


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
