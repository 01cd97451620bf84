"""Test point-in-time payment features for correctness and bounded cost across regular, frequent-payer and hot keys."""

import math
import random
import re
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
)
from tests.odd_tables import write_tables
from tests.rows import DEFAULT_LANDED_AT, make_activity, event, monday, make_payment
from weekfeat.features import point_in_time
from weekfeat.features.point_in_time import compute_features_as_of_payment
from weekfeat.features.queries import payment_point_in_time_features
from weekfeat.features.sql import KNOWN_BEFORE_PAYMENT
from weekfeat.operators import spread
from weekfeat.session import materialize

HOT_USER, OFTEN_PAYING_USER = 0, 1


@pytest.fixture(scope="module")
def mixed_dir(tmp_path_factory):
    """Write skewed synthetic activity: many regular users, one with a third of the events, and one frequent payer."""
    rng = random.Random(3)

    def generate_rows(num_regular, num_hot, num_frequent_payer):
        users = [rng.randrange(2, 2_000) for _ in range(num_regular)]
        for user in (
            users + [HOT_USER] * num_hot + [OFTEN_PAYING_USER] * num_frequent_payer
        ):
            day = monday(0, rng.randrange(60))
            yield day, {
                "user": user,
                "landed": datetime.combine(day, time())
                + timedelta(rng.choice([0, 0, 1, 30])),
            }

    tables = {
        "prints": [
            event(day, **kwargs) for day, kwargs in generate_rows(20_000, 10_000, 100)
        ],
        "taps": [
            event(day, **kwargs) for day, kwargs in generate_rows(4_000, 2_000, 20)
        ],
        "pays": [
            make_payment(day, **kwargs) for day, kwargs in generate_rows(4_000, 20, 300)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), tables)


@pytest.fixture(params=["ordinary", "often paying", "hot"])
def any_kind_of_pair(request, monkeypatch):
    """Force all (user_id, value_prop) keys through the regular, frequent-payer and hot-key code paths in turn."""
    is_hot = request.param == "hot"
    monkeypatch.setattr(
        spread.PartitionPlan,
        "of",
        lambda df, keys: spread.PartitionPlan(keys, 3, F.lit(is_hot)),
    )
    max_payments = 0 if request.param == "often paying" else 10**6
    monkeypatch.setattr(
        point_in_time, "MOST_JOINED_PAYMENTS", max_payments, raising=False
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the job's materialized intermediate DataFrames, keyed by purpose."""

    def materialize_and_capture(df, purpose):
        tables[purpose] = materialize(df, purpose)
        return tables[purpose]

    tables = {}
    monkeypatch.setattr(point_in_time, "materialize", materialize_and_capture)
    return tables


def test_only_high_volume_keys_are_materialized_and_aggregated_by_day(
    spark, mixed_dir, stored, monkeypatch
):
    monkeypatch.setattr(spread, "task_count", lambda df, cores: 5)
    assert_matches_sql(
        payment_point_in_time_features(spark, mixed_dir),
        mixed_dir,
        KNOWN_BEFORE_PAYMENT,
    )
    assert_same_rows(
        stored["payment-days"].select("user_id").distinct(),
        [(HOT_USER,), (OFTEN_PAYING_USER,)],
    )


def test_hot_key_events_are_distributed_across_tasks_without_broadcast(
    spark, mixed_dir, stored
):
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_coalescePartitions_enabled="false",
    ):
        payment_point_in_time_features(spark, mixed_dir)
    rows_per_task = (
        stored["busy-events"]
        .select(F.input_file_name().alias("file"))
        .toPandas()["file"]
        .value_counts()
    )
    assert rows_per_task.max() < rows_per_task.sum() / 3


def test_regular_keys_are_joined_and_aggregated_in_one_stage_sized_by_row_count(
    spark, mixed_dir, monkeypatch
):
    monkeypatch.setattr(spread, "task_count", lambda df, cores: 5)
    with settings(spark, autoBroadcastJoinThreshold=-1):
        plan = get_executed_plan(payment_point_in_time_features(spark, mixed_dir))
    post_join_plan = plan[: plan.index("SortMergeJoin [user_id")]
    assert "Aggregate" in post_join_plan and "Exchange" not in post_join_plan
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(user_id\S+ value_prop\S+ 5\), REPARTITION_BY_NUM",
                plan,
            )
        )
        == 2
    )
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("any_kind_of_pair")
def test_features_match_sql_on_edge_case_tables(spark, odd_dir):
    assert_matches_sql(
        payment_point_in_time_features(spark, odd_dir), odd_dir, KNOWN_BEFORE_PAYMENT
    )


@pytest.mark.usefixtures("any_kind_of_pair")
def test_handles_duplicates_nulls_and_window_boundaries(spark):
    pay_date = monday(3)
    window_start = monday(0)
    earlier_ts = DEFAULT_LANDED_AT - timedelta(microseconds=1)
    too_early, too_late = monday(0, -1), monday(3, 1)
    prints = [
        event(day, landed=earlier_ts)
        for day in (too_early, window_start, window_start, pay_date, too_late, None)
    ]
    prints += [
        event(pay_date),
        event(pay_date, None, landed=earlier_ts),
        event(pay_date, category=None, landed=earlier_ts),
    ]
    taps = [event(window_start, landed=earlier_ts), event(pay_date)] * 2
    matched = [
        make_payment(pay_date, total) for total in (1.5, 1.5, None, math.nan, 0.0, -0.0)
    ]
    unmatched = [
        make_payment(None),
        make_payment(pay_date, user=None),
        make_payment(pay_date, category=None),
        make_payment(pay_date, user=2),
    ] * 2
    unmatched += [
        make_payment(pay_date, landed=earlier_ts),
        make_payment(pay_date, landed=None),
    ]
    actual = compute_features_as_of_payment(
        make_activity(spark, prints, taps, matched + unmatched)
    ).collect()
    assert_same_rows(
        actual,
        [(*row, 3, 2, pay_date, window_start) for row in matched]
        + [(*row, 0, 0, None, None) for row in unmatched],
    )
    assert sorted(math.copysign(1, row.total) for row in actual if row.total == 0) == [
        -1,
        1,
    ]


@pytest.mark.usefixtures("any_kind_of_pair")
def test_event_with_null_landed_at_is_counted_with_earliest_same_day_event(spark):
    prints = [
        event(monday(0), landed=DEFAULT_LANDED_AT - timedelta(hours=1)),
        *(event(monday(n), landed=None) for n in (0, 1)),
    ]
    features_df = compute_features_as_of_payment(
        make_activity(spark, prints=prints, pays=[make_payment(monday(2))])
    )
    assert_same_rows(features_df, [(*make_payment(monday(2)), 2, 0, monday(0), None)])
