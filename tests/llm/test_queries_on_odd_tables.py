"""Test that every corpus query handles empty tables, nulls and input columns that collide with its output columns."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import by_name
from tests.llm.corpus import generate_text, with_conflicting_columns
from weekfeat.llm import queries

TEXTS = [
    None,
    "",
    " ",
    "1",
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]
DOCUMENTS = [(doc_id, text, None, None) for doc_id, text in enumerate(TEXTS)]
TABLES = {
    "documents": ("doc_id long, text string, lang string, source string", DOCUMENTS),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(0, 1, 1), (1, 0, 0), (4, None, None), (None, 1, 1)],
    ),
    "pages": ("page_id long, url string", [(None, None), (1, ""), (1, "://")]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, []), (1, [3e38]), (2, [0.5]), (50, None)],
    ),
    "benchmark": ("item_id long, text string", [(None, None), (1, "")]),
}
RESULT_COLUMN_NAMES = "held_out predicted lang_pred host path rule verdict kept component_id target taken rank query_id".split()

EXPECTED_ROW_COUNTS = [
    (queries.url_verdicts, 3),
    (queries.near_duplicate_groups, 7),
    (queries.quality_scores, 7),
    (queries.backoff_scores, 7),
    (queries.toxic_spans, 7),
    (queries.source_mix, 7),
    (queries.training_sequences, None),
    (queries.predicted_languages, 7),
    (queries.nearest_embeddings, 1),
    (queries.benchmark_contamination, 7),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        df = with_conflicting_columns(spark.createDataFrame(rows, schema)).coalesce(1)
        df.withColumns(
            dict.fromkeys(RESULT_COLUMN_NAMES, F.lit("extra"))
        ).write.parquet(f"{root}/odd/{name}.parquet")
        df.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


@pytest.mark.parametrize(("query", "n_rows"), EXPECTED_ROW_COUNTS, ids=by_name)
def test_edge_case_and_empty_tables_produce_same_schema(spark, folder, query, n_rows):
    edge_case_df, empty_df = (
        query(spark, str(folder / name)) for name in ("odd", "empty")
    )
    rows = edge_case_df.collect()
    assert edge_case_df.dtypes == empty_df.dtypes and empty_df.collect() == []
    assert (
        rows
        and n_rows in (None, len(rows))
        and not any("extra" in tuple(row) for row in rows)
    )
