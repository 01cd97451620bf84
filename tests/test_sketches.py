"""Check that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.helpers import assert_schema, run_duckdb_query, to_tuples
from tests.rows import monday
from weekfeat.analytics import queries as analytics
from weekfeat.analytics.sketches import (
    QUANTILES,
    find_heavy_hitters,
    estimate_reach_between,
    write_reach_sketches,
)
from weekfeat.sources.sql import FLAT_SOURCES_CTE
from weekfeat.sources.tables import read_activity


def index_by_key(table, key_length):
    rows = to_tuples(table)
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(data_dir, sql, key_length):
    return index_by_key(
        run_duckdb_query(data_dir, f"WITH {FLAT_SOURCES_CTE} {sql}"), key_length
    )


def is_close(estimate, count):
    return abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_approx_weekly_reach(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT dataset, week_start, value_prop, count(*), count(DISTINCT user_id),
                  (SELECT count(DISTINCT e.user_id) FROM keyed e
                   WHERE e.dataset = k.dataset AND e.value_prop = k.value_prop
                     AND e.week_start BETWEEN k.week_start - 21 AND k.week_start - 7)
           FROM keyed k GROUP BY 1, 2, 3""",
        key_length=3,
    )
    result = analytics.approx_weekly_reach(spark, data_dir)
    assert_schema(
        result,
        "dataset string, week_start date, value_prop string, row_count bigint, users bigint, earlier_users bigint",
    )
    estimates = index_by_key(result, 3)
    assert estimates.keys() == expected.keys()
    for key, (row_count, *user_counts) in expected.items():
        assert estimates[key][0] == row_count
        assert all(map(is_close, estimates[key][1:], user_counts)), key


def test_stored_sketches_estimate_reach_over_week_range(spark, sample_dir, tmp_path):
    for predicate in (f"day < '{monday(1)}'", f"day >= '{monday(0)}'"):
        write_reach_sketches(
            read_activity(spark, sample_dir).filter(predicate), f"{tmp_path}/summaries"
        )
    estimates = index_by_key(
        estimate_reach_between(
            spark.read.parquet(f"{tmp_path}/summaries"), monday(-2), monday(4)
        ),
        2,
    )
    week_filter = f"week_start BETWEEN '{monday(-2)}' AND '{monday(4)}'"
    expected = query_exact_results(
        sample_dir,
        f"SELECT dataset, value_prop, count(DISTINCT user_id) FROM keyed WHERE {week_filter} GROUP BY ALL",
        2,
    )
    assert estimates.keys() == expected.keys()
    assert all(is_close(*estimates[key], *expected[key]) for key in expected)


def test_approx_spend_quantiles(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT week_start, value_prop, list(total ORDER BY total) FROM flat_pays
           WHERE day IS NOT NULL AND value_prop IS NOT NULL AND isfinite(total) GROUP BY ALL""",
        key_length=2,
    )
    result = analytics.approx_spend_quantiles(spark, data_dir)
    assert_schema(
        result,
        "week_start date, value_prop string, payments bigint, p01 double, p50 double, p90 double, p99 double",
    )
    estimates = index_by_key(result, 2)
    assert estimates.keys() == expected.keys()
    for key, (totals,) in expected.items():
        payment_count, *quantiles = estimates[key]
        assert payment_count == len(totals) and quantiles == sorted(quantiles)
        tolerance = 0.002 * payment_count + 1
        for probability, estimate in zip(QUANTILES.values(), quantiles, strict=True):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * payment_count
                <= max_rank + tolerance
            )


def test_approx_heavy_users(spark, data_dir):
    exact_counts = query_exact_results(
        data_dir,
        """SELECT dataset, user_id, count(*), (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT
           FROM facts WHERE user_id IS NOT NULL GROUP BY 1, 2""",
        key_length=2,
    )
    result = analytics.approx_heavy_users(spark, data_dir)
    assert_schema(
        result,
        "dataset string, user_id bigint, estimated_rows bigint, dataset_rows bigint",
    )
    estimates = index_by_key(result, 2)
    assert {
        key
        for key, (row_count, total) in exact_counts.items()
        if row_count >= 0.005 * total
    } <= estimates.keys()
    for key, (estimate, dataset_rows) in estimates.items():
        row_count, total = exact_counts[key]
        assert (
            dataset_rows == total
            and row_count >= 0.004 * total
            and abs(estimate - row_count) <= 0.001 * total
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_col = F.expr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS user_id"
    )
    df = spark.range(1_000_000, numPartitions=16).select(
        F.lit("prints").alias("dataset"), user_id_col
    )
    (heavy_hitter,) = find_heavy_hitters(df).collect()
    assert (
        heavy_hitter.user_id == -1 and abs(heavy_hitter.estimated_rows - 5000) <= 1000
    )
