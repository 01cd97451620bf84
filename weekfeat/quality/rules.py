"""Declarative data quality rules for typed rows: not-null, range and set membership checks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekfeat.functions.columns import explode_settings, matching_labels, quoted
from weekfeat.operators.joins import union_by_name
from weekfeat.quality.settings import collect_settings
from weekfeat.sources.exports import write_tables
from weekfeat.specs import SPECS, DatasetSpec

# Column types supported by each rule type.
_COLUMN_TYPES_BY_RULE = {
    "not_null": ("int", "float", "bool", "date", "datetime", "string"),
    "range": ("int", "float"),
    "in_set": ("string",),
}
_INT_LIMIT = 2**63


@dataclass(frozen=True)
class Rule:
    """A validation rule for a flat column. Bounds are inclusive; ``None`` or NaN means unbounded."""

    rule_id: int
    dataset: str
    column_name: str
    column_type: str
    rule_type: str
    min_value: float | None = None
    max_value: float | None = None
    allowed: Sequence[str | None] | None = None

    def is_broken(self) -> Column:
        """Return a predicate matching rows that violate the rule. Nulls violate only ``not_null``."""
        value = F.col(quoted(self.column_name))
        if self.rule_type == "not_null":
            return value.isNull()
        if self.rule_type == "in_set":
            return value.isNotNull() & ~value.isin(
                [item for item in self.allowed or () if item is not None]
            )
        lower = _bound_or_default(self.min_value, -math.inf)
        upper = _bound_or_default(self.max_value, math.inf)
        if self.column_type == "float":
            return F.isnan(value) | ~value.between(lower, upper)
        if lower >= _INT_LIMIT or upper < -_INT_LIMIT:
            return value.isNotNull()
        # Use integer bounds, because large integers lose precision when compared with a double.
        return ~value.between(
            math.ceil(max(lower, -_INT_LIMIT)), math.floor(min(upper, _INT_LIMIT - 1))
        )


@dataclass(frozen=True)
class RoutedRows:
    """Valid and quarantined rows for each source. Quarantined rows include the ``rule_ids`` they violate."""

    clean: Mapping[str, DataFrame]
    quarantine: Mapping[str, DataFrame]


def collect_applicable_rules(
    rules_df: DataFrame, specs: Sequence[DatasetSpec] = SPECS
) -> list[Rule]:
    """Collect the rules in a settings table that target a declared flat column of a supported type."""
    column_types = {
        (spec.name, field.name): field.type
        for spec in specs
        for field in spec.unnested_fields
    }
    rules = []
    for row in collect_settings(rules_df, specs):
        column_type = column_types.get((row.dataset, row.column_name))
        if column_type in _COLUMN_TYPES_BY_RULE.get(row.rule_type, ()):
            rules.append(Rule(**row.asDict(), column_type=column_type))
    return rules


def count_violations(
    sources: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """Count rows (``checked``) and violations (``broken``) per rule, scanning each flat source once."""

    def count_for_dataset(name: str, df: DataFrame) -> DataFrame:
        dataset_rules = _rules_for_dataset(rules, name)
        rule_metadata = [
            {
                "place": index,
                "rule_id": rule.rule_id,
                "column_name": rule.column_name,
                "rule_type": rule.rule_type,
            }
            for index, rule in enumerate(dataset_rules)
        ]
        counts = F.array(
            *[F.count_if(rule.is_broken()) for rule in dataset_rules]
        ).cast("array<bigint>")
        return df.agg(
            F.lit(name).alias("dataset"),
            F.expr("count(*) AS checked"),
            counts.alias("counts"),
        ).select(
            "*",
            explode_settings(
                rule_metadata,
                "place int, rule_id bigint, column_name string, rule_type string",
            ),
        )

    return union_by_name(
        count_for_dataset(name, df) for name, df in sources.items()
    ).selectExpr(
        "rule_id",
        "dataset",
        "column_name",
        "rule_type",
        "checked",
        "counts[place] AS broken",
        "counts[place] = 0 AS ok",
    )


def route_rows(
    sources: Mapping[str, DataFrame], rules: Sequence[Rule], location: str
) -> RoutedRows:
    """Write each row of each flat source to ``<dataset>/outcome=clean`` or ``outcome=quarantined``."""

    def apply_rules(name: str) -> DataFrame:
        violated = matching_labels(
            {
                rule.rule_id: rule.is_broken()
                for rule in _rules_for_dataset(rules, name)
            },
            "bigint",
        )
        outcome = F.expr("IF(size(rule_ids) = 0, 'clean', 'quarantined')")
        return (
            sources[name]
            .withColumn("rule_ids", violated)
            .withColumn("outcome", outcome)
        )

    tables = write_tables(
        {name: apply_rules(name) for name in sources}, location, split_by=["outcome"]
    )
    return RoutedRows(
        clean={
            name: df.filter("outcome = 'clean'").drop("outcome", "rule_ids")
            for name, df in tables.items()
        },
        quarantine={
            name: df.filter("outcome = 'quarantined'").drop("outcome")
            for name, df in tables.items()
        },
    )


def _rules_for_dataset(rules: Sequence[Rule], dataset: str) -> list[Rule]:
    return sorted(
        (rule for rule in rules if rule.dataset == dataset),
        key=lambda rule: rule.rule_id,
    )


def _bound_or_default(bound: float | None, default: float) -> float:
    return default if bound is None or math.isnan(bound) else bound
