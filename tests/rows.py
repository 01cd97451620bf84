"""Helpers for building small test tables. All data is synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from tests.odd_tables import TABLE_SCHEMAS
from weekfeat.sources.files import Deliveries
from weekfeat.sources.tables import SCHEMAS, sources_to_activity

FIRST_MONDAY = date(2024, 12, 2)
DEFAULT_LANDED_AT = datetime(2025, 3, 1)
PAYS_HEADER = "pay_date,total,user_id,value_prop"


def monday(week: int, plus_days: int = 0) -> date:
    """Return the Monday of the zero-based ``week``, offset by ``plus_days``. Week 4 spans New Year."""
    return FIRST_MONDAY + timedelta(weeks=week, days=plus_days)


def event(day, user=1, category="loans", position=0, landed=DEFAULT_LANDED_AT) -> tuple:
    return day, (position, category), user, landed


def make_payment(
    day, total=10.0, user=1, category="loans", landed=DEFAULT_LANDED_AT
) -> tuple:
    return day, total, user, category, landed


def make_arrow_table(name: str, rows) -> pa.Table:
    columns = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def table(spark, name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def sources(spark, prints=(), taps=(), pays=()) -> dict[str, DataFrame]:
    return {
        name: table(spark, name, rows)
        for name, rows in {"prints": prints, "taps": taps, "pays": pays}.items()
    }


def make_activity(spark, prints=(), taps=(), pays=()) -> DataFrame:
    return sources_to_activity(sources(spark, prints, taps, pays))


def make_event_line(day="2024-12-02", user=1, category="loans", **extra_fields) -> str:
    record = {
        "day": str(day),
        "event_data": {"position": 0, "value_prop": category},
        "user_id": user,
        **extra_fields,
    }
    return json.dumps(record, ensure_ascii=False)


def lines(spark, *files) -> DataFrame:
    """Build a DataFrame of raw lines, using each file's zero-based index as its ``delivery_id``."""
    rows = [
        (delivery_id, line_no, line)
        for delivery_id, file in enumerate(files)
        for line_no, line in enumerate(file or ())
    ]
    return table(spark, "print_lines", rows)


def delivery(**overrides) -> dict[str, list[str] | None]:
    """Return a valid delivery's lines by dataset, with ``overrides`` applied. Pass ``None`` to omit a file."""
    defaults = {
        "pays": [PAYS_HEADER, "2024-12-02,2.5,1,loans"],
        "taps": [make_event_line()],
        "prints": [make_event_line()],
    }
    return defaults | overrides


def deliveries(spark, *delivery_files) -> Deliveries:
    return Deliveries.of_lines(
        {
            name: lines(spark, *[files[name] for files in delivery_files])
            for name in delivery()
        }
    )


def write_delivery(folder: Path, **overrides) -> str:
    """Write the files of a ``delivery`` to ``folder`` and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in delivery(**overrides).items():
        if content is not None:
            path = folder / (f"{name}.csv" if name == "pays" else f"{name}.json")
            path.write_bytes(
                content
                if isinstance(content, bytes)
                else "\n".join([*content, ""]).encode()
            )
    return str(folder)
