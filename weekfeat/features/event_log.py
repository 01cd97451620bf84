"""Build the feature table from a single event log instead of three separate sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekfeat.features.table import feature_table
from weekfeat.functions import json_text, tokens
from weekfeat.functions.cells import cell
from weekfeat.operators.activity import with_measures

# Maps each source to its event type.
EVENT_TYPES = {"prints": "view", "taps": "click", "pays": "purchase"}


def with_slot_and_category(
    events: DataFrame, num_slots: int = 4, num_categories: int = 5
) -> DataFrame:
    """Derive ``position`` from ``event_id``, and ``value_prop`` from the integer ``k`` in the ``props`` JSON."""
    category_code = tokens.convert(cell("k"), "int") % num_categories
    return json_text.split(events, F.col("props")).withColumns(
        {
            "position": F.col("event_id") % num_slots,
            "value_prop": F.concat(F.lit("vp_"), category_code.cast("string")),
        }
    )


def event_log_to_activity(
    events: DataFrame,
    event_types: Mapping[str, str] = EVENT_TYPES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert a log of ``event_type``, ``ts``, ``position``, ``value_prop``, ``user_id`` and ``value`` to activity rows.

    Events with unmapped types are dropped. ``value`` is the total for payments and is ignored for other events.
    """
    event_type = F.col("event_type")
    dataset = F.coalesce(
        *[
            F.when(event_type == mapped_type, name)
            for name, mapped_type in event_types.items()
        ]
    )
    flat_events = events.filter(event_type.isin(*event_types.values())).select(
        dataset.alias("dataset"),
        *carry,
        F.to_date("ts").alias("day"),
        "position",
        "value_prop",
        "user_id",
        F.when(dataset == "pays", F.col("value")).alias("total"),
    )
    return with_measures(flat_events)


def build_event_log_features(
    events: DataFrame,
    event_types: Mapping[str, str] = EVENT_TYPES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table from an event log, with each print's ``carry`` columns first."""
    return feature_table(event_log_to_activity(events, event_types, carry), carry=carry)
