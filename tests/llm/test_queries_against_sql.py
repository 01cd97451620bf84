"""Test that each corpus query expressible in SQL returns the same schema and rows as its reference statement."""

import pytest

from tests.helpers import assert_matches_sql, by_name
from weekfeat.llm import queries, sql

QUERY_SQL_PAIRS = [
    (queries.url_verdicts, sql.URL_VERDICTS),
    (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
    (queries.backoff_scores, sql.BACKOFF_SCORES),
    (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_PAIRS, ids=by_name)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)
