"""Infer the date format of each CSV file and parse its dates, since formats vary by sender."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.cells import cell
from weekfeat.operators.joins import lookup_join
from weekfeat.session import materialize
from weekfeat.sources.lines import IS_RECORD, split_lines
from weekfeat.specs import PAYS, DatasetSpec

# In order of preference: year first, then day first, then month first.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyy.MM.dd",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
    "MM-dd-yyyy",
    "MM/dd/yyyy",
)


def read_dates(
    lines: DataFrame, spec: DatasetSpec = PAYS, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return one row per data line, with the raw date and the date parsed using the file's ``date_format``.

    The format that parses the most values in a file is selected, so a bad first line can't skew inference.
    It is null if no format parses any value. On a tie, the earliest in ``formats`` is used and the file is
    marked ``ambiguous``. ``valid`` is false for values that the selected format can't parse.
    """
    raw_dates = (
        split_lines(lines, spec)
        .filter(IS_RECORD)
        .select(
            "delivery_id",
            "line_no",
            F.nullif(cell(spec.date_column), F.lit("")).alias("date_text"),
        )
    )
    candidates = [_parse(F.col("date_text"), date_format) for date_format in formats]
    inferred_formats = (
        raw_dates.groupBy("delivery_id")
        .agg(F.array(*map(F.count, candidates)).alias("votes"))
        .filter("array_max(votes) > 0")
        .selectExpr(
            "delivery_id",
            "CAST(array_position(votes, array_max(votes)) - 1 AS INT) AS choice",
            "size(filter(votes, count -> count = array_max(votes))) > 1 AS ambiguous",
        )
    )
    format_index = F.col("choice")
    parsed_date = F.coalesce(
        *[
            F.when(format_index == index, candidate)
            for index, candidate in enumerate(candidates)
        ]
    )
    return (
        lookup_join(
            raw_dates, materialize(inferred_formats, "date-formats"), ["delivery_id"]
        )
        .select(
            *raw_dates.columns,
            F.get(F.lit(list(formats)), format_index).alias("date_format"),
            F.expr("ambiguous IS TRUE AS ambiguous"),
            parsed_date.alias(spec.date_column),
        )
        .withColumn("valid", F.isnull("date_text") | F.isnotnull(spec.date_column))
    )


def _parse(text: Column, date_format: str) -> Column:
    """Parse ``text`` as a date, pre-filtering with a regex because parse failures are slow."""
    pattern = re.sub(
        "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format))
