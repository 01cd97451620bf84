"""Convert delivery folders into the Parquet tables that downstream jobs read."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from weekfeat.history.store import to_history_rows
from weekfeat.operators.joins import lookup_join
from weekfeat.plans.load import validate_and_load
from weekfeat.sources.exports import write_tables
from weekfeat.sources.files import Deliveries
from weekfeat.sources.tables import LANDED_HOUR_EXPR, LANDED_HOUR_COLUMN, LINE_TABLES
from weekfeat.specs import SPECS


def archive_deliveries(
    source_deliveries: Deliveries, data_dir: str, report_dir: str, strict: bool = True
) -> None:
    """Write the output of ``read_deliveries`` as new tables in ``data_dir``.

    The ``deliveries`` and raw line tables contain every delivery, and ``report_history`` contains their reports.
    The typed source tables contain only the records of accepted deliveries, each with its delivery's landing time.
    Raw line tables are partitioned by landing hour.
    """
    deliveries = _with_stable_ids(source_deliveries)
    load_result = validate_and_load(deliveries, report_dir, strict=strict)
    accepted = lookup_join(
        deliveries.ids, load_result.accepted, ["delivery_id"], "left_semi"
    )
    tables = {
        "deliveries": deliveries.ids,
        "report_history": to_history_rows(load_result.reports),
    }
    for spec in SPECS:
        records = lookup_join(load_result.nested[spec.name], accepted, ["delivery_id"])
        tables[spec.name] = records.select(*spec.column_names, "landed_at")
    write_tables({f"{name}.parquet": df for name, df in tables.items()}, data_dir)
    hours = deliveries.ids.selectExpr(
        "delivery_id", f"{LANDED_HOUR_EXPR} AS {LANDED_HOUR_COLUMN}"
    )
    lines = {
        LINE_TABLES[name]: lookup_join(df, hours, ["delivery_id"])
        for name, df in deliveries.lines.items()
    }
    write_tables(
        {f"{name}.parquet": df for name, df in lines.items()},
        data_dir,
        split_by=[LANDED_HOUR_COLUMN],
    )


def _with_stable_ids(deliveries: Deliveries) -> Deliveries:
    """Replace delivery and feed IDs with hashes of their paths, which are stable across runs."""
    ids = deliveries.ids.withColumns(
        {"feed_id": F.xxhash64("feed_id"), "folder": F.col("delivery_id")}
    )
    hashed = replace(deliveries, listed=ids).renumbered(F.xxhash64("delivery_id"))
    id_counts = hashed.ids.groupBy("delivery_id").agg(
        F.expr("count(*) AS folders"), F.max("folder")
    )
    collision = id_counts.filter("folders > 1").first()
    if collision is not None:
        raise ValueError(
            f"the path {collision[-1]} has the same hash as that of another delivery; rename it"
        )
    return hashed
