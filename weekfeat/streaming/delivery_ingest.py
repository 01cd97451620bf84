"""Validate and load each delivery as it lands."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.history.store import ReportHistory
from weekfeat.operators.activity import as_activity
from weekfeat.plans.load import validate_and_load
from weekfeat.session import run_concurrently, materialize, unique_name
from weekfeat.sources.files import Deliveries
from weekfeat.sources.tables import LANDED_HOUR_EXPR, LINE_TABLES, read_lines_for_hours
from weekfeat.specs import SPECS
from weekfeat.streaming.job import StreamJob


class DeliveryIngest(StreamJob):
    """Streams the inbox table ``deliveries``, where each row signals that a delivery's lines are fully written.

    Accepted records are written to ``records`` (one table per dataset), reports to ``history`` and rejected
    deliveries to ``rejections``. Line tables are read from the inbox unless ``lines_dir`` is set. If they are
    partitioned by landing hour, as written by ``archive_deliveries``, each batch reads only the partitions it needs.
    """

    follows = ("deliveries",)

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        location: str,
        lines_dir: str | None = None,
    ) -> None:
        super().__init__(spark, inbox, location)
        self._lines_dir = lines_dir
        self.records = {spec.name: self.growing_table(spec.name) for spec in SPECS}
        self.rejections = self.growing_table("rejections")
        self.history = ReportHistory(spark, f"{self.location}/report-history")

    def prepare(self, streams: Mapping[str, DataFrame]) -> DataFrame:
        return streams["deliveries"]

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = materialize(batch_df, "landed-deliveries")
        bounds_df = deliveries_df.selectExpr(
            "min(delivery_id)", "max(delivery_id)", f"collect_set({LANDED_HOUR_EXPR})"
        )
        min_id, max_id, hours = bounds_df.collect()[0]
        # If IDs increase over time, the range filter also enables data skipping for files outside hourly partitions.
        in_id_range = F.col("delivery_id").between(F.lit(min_id), F.lit(max_id))
        lines = {
            name: df.filter(in_id_range) for name, df in self._lines(hours).items()
        }
        report_dir = f"{self.location}/reports/{unique_name(batch_id)}"
        load_result = validate_and_load(
            Deliveries(deliveries_df, lines).restricted_to(deliveries_df), report_dir
        )
        writes = [
            *[
                partial(table.append, batch_id, load_result.records[name])
                for name, table in self.records.items()
            ],
            partial(self.rejections.append, batch_id, load_result.gate.rejections()),
            partial(self.history.record, batch_id, load_result.reports),
        ]
        run_concurrently(self.spark, lambda write: write(), writes)

    def loaded_by_day(self) -> DataFrame:
        """Return the loaded record, delivery and user counts and the total spend per dataset and day."""
        activity_df = as_activity(
            {name: table.read() for name, table in self.records.items()},
            ["delivery_id"],
        )
        return activity_df.groupBy("dataset", "day").agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(DISTINCT delivery_id) AS delivery_count"),
            F.expr("count(DISTINCT user_id) AS users"),
            money.to_sum_type(F.sum("spend")).alias("spend"),
        )

    def _lines(self, hours: list[str]) -> Mapping[str, DataFrame]:
        """Read the line tables for ``hours``. When reading from the inbox, missing tables are created empty."""
        if self._lines_dir is None:
            for table in LINE_TABLES.values():
                self.inbox_of(table)
        return read_lines_for_hours(self.spark, self._lines_dir or self.inbox, hours)
