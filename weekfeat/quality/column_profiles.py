"""Profile column values as a basis for validation rules.

Every value is encoded as either an order-preserving integer or a string, so all columns of all tables share one
scan and one aggregation by value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions import money
from weekfeat.functions.columns import quoted
from weekfeat.operators.joins import union_by_name

# Integer encoders and decoders by data type. Doubles are treated as monetary amounts.
_TO_NUMBER = {
    "bigint": F.col,
    "date": F.unix_date,
    "double": lambda name: money.amount(name) * 100,
}
_FROM_NUMBER = {
    "bigint": lambda number: number,
    "date": lambda number: F.date_from_unix_date(number.cast("int")),
    "double": lambda number: number * F.expr("0.01BD"),
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts, top value frequency, and min and max for each column of each table."""
    columns = [
        (dataset, *column) for dataset, df in tables.items() for column in df.dtypes
    ]
    datasets, names, types = (
        F.get(F.lit(list(labels)), F.col("place"))
        for labels in zip(*columns, strict=True)
    )

    def unpivot(dataset: str) -> DataFrame:
        encoded = [
            _encode_value(index, *column)
            for index, (source, *column) in enumerate(columns)
            if source == dataset
        ]
        return tables[dataset].select(F.inline(F.array(*encoded)))

    counts = (
        union_by_name(map(unpivot, tables))
        .groupBy("place", "number", "text")
        .agg(F.expr("count(*) AS copies"))
    )
    # Add a zero count for every column so that empty tables are profiled too.
    zero_counts = counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS copies"
    )
    return (
        union_by_name([counts, zero_counts])
        .withColumn("filled", F.expr("number IS NOT NULL OR text IS NOT NULL"))
        .groupBy("place")
        .agg(
            datasets.alias("dataset"),
            names.alias("column_name"),
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(filled, 0, copies)) AS null_count"),
            F.expr("count_if(filled) AS distinct_count"),
            F.expr("max(IF(filled, copies, 0)) AS top_count"),
            _format_value(F.min("number"), F.min("text"), types).alias("min_text"),
            _format_value(F.max("number"), F.max("text"), types).alias("max_text"),
        )
        .drop("place")
    )


def _encode_value(index: int, name: str, column_type: str) -> Column:
    if column_type in _TO_NUMBER:
        number = _TO_NUMBER[column_type](quoted(name))
        text = F.lit(None)
    else:
        number, text = F.lit(None), F.col(quoted(name))
    return F.struct(
        F.lit(index).alias("place"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )


def _format_value(number: Column, text: Column, column_type: Column) -> Column:
    decoded = [
        F.when(column_type == name, decode(number).cast("string"))
        for name, decode in _FROM_NUMBER.items()
    ]
    return F.coalesce(*decoded, text)
