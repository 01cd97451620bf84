"""Declared schemas of the three sources.

An app shows product categories (``value_prop``) in a carousel. A *print* is an impression, a *tap* is a
click and a *pay* is a payment. Each source arrives as a file whose columns are declared here.
"""

from __future__ import annotations

from dataclasses import dataclass

TABULAR = "tabular"
EVENTS = "events"

# Maps each validated type to the Spark type used to read it.
SPARK_TYPES = {
    "int": "bigint",
    "float": "double",
    "bool": "boolean",
    "date": "date",
    "datetime": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A column or nested struct field in a declared schema.

    Values are validated for the types int, float, bool, date and datetime. Any other type, such as string,
    struct or list, accepts any value.
    """

    name: str
    type: str | None
    description: str = ""
    fields: tuple[Field, ...] = ()

    @property
    def ddl(self) -> str:
        """The field name and Spark type as a DDL string."""
        nested_ddl = ", ".join(field.ddl for field in self.fields)
        return f"`{self.name}` " + (
            f"struct<{nested_ddl}>"
            if nested_ddl
            else SPARK_TYPES.get(self.type, "string")
        )


@dataclass(frozen=True)
class DatasetSpec:
    """The expected file format and schema of a dataset.

    ``kind`` is ``TABULAR`` for CSV with a header, or ``EVENTS`` for newline-delimited JSON. Events are
    flattened to ``flat_columns`` after reading. ``spec_id`` identifies a registered variant of the dataset.
    """

    name: str
    kind: str
    file_name: str
    columns: tuple[Field, ...]
    date_column: str = "day"
    flat_columns: tuple[str, ...] = ()
    allow_new_columns: bool = True
    spec_id: int | None = None

    def __post_init__(self) -> None:
        if self.kind not in (TABULAR, EVENTS):
            raise ValueError(
                f"unknown source kind {self.kind!r} for dataset {self.name!r}"
            )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def unnested_fields(self) -> list[Field]:
        """The columns, with each struct replaced by its fields."""
        return [
            field for column in self.columns for field in column.fields or (column,)
        ]

    def reads_like(self, other: DatasetSpec) -> bool:
        """Return whether both datasets share a format and schema, and are therefore parsed identically."""
        return (self.kind, self.columns, self.flat_columns) == (
            other.kind,
            other.columns,
            other.flat_columns,
        )


_USER_FIELD = Field("user_id", "int", "The user")
_CATEGORY_FIELD = Field("value_prop", "string", "The product category")

PAYS = DatasetSpec(
    name="pays",
    kind=TABULAR,
    file_name="pays.csv",
    columns=(
        Field("pay_date", "date", "Day of the payment"),
        Field("total", "float", "Amount paid, with cents; negative for a refund"),
        _USER_FIELD,
        _CATEGORY_FIELD,
    ),
    date_column="pay_date",
)


def _event_spec(name: str) -> DatasetSpec:
    position_field = Field("position", "int", "Slot in the carousel")
    return DatasetSpec(
        name=name,
        kind=EVENTS,
        file_name=f"{name}.json",
        columns=(
            Field("day", "date", "Day of the event"),
            Field(
                "event_data",
                "struct",
                "What was shown, and where",
                (position_field, _CATEGORY_FIELD),
            ),
            _USER_FIELD,
        ),
        flat_columns=("day", "position", "value_prop", "user_id"),
    )


TAPS = _event_spec("taps")
PRINTS = _event_spec("prints")

# The files in a delivery are validated in this order.
SPECS = (PAYS, TAPS, PRINTS)
EVENT_SPECS = (TAPS, PRINTS)
DATASETS = tuple(spec.name for spec in SPECS)
