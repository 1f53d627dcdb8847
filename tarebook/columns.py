"""The feed schema shared by all tenants: source columns and their output names and types."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

# Columns used by business logic: four identified by output name, the group number by source name.
EVENT_ID_OUTPUT = "TapahtumaId"
DATE_OUTPUT = "Pvm"
TIME_OUTPUT = "Kello"
WEIGHT_OUTPUT = "Paino"
GROUP_NUMBER_SOURCE = "PARConcern"

# Optional columns the weighing system may send with the base columns: vehicle, bin count and distance.
OPTIONAL_SOURCES = ("TAPAuto", "TAPAstiat", "TAPMatka")
# Map column in raw records that holds all other fields, keyed by source name.
ADDITIONAL_FIELDS = "further_fields"

# Business key of a weighing event in clean rows and in the history table.
EVENT_ID = EVENT_ID_OUTPUT.lower()
EVENT_KEY = ["tenant", EVENT_ID]

DECIMAL_DIGITS = 16
MAX_DECIMALS = 15


class FieldType(Enum):
    """The type that a raw string field is parsed as."""

    TEXT = "text"
    DATE = "date"
    TIME = "time"
    INTEGER = "integer"
    NUMBER = "number"


def _normalize_column_name(name: str) -> str:
    return re.sub(r"\W", "_", name.lower())


@dataclass(frozen=True)
class FeedColumn:
    """Definition of a single column in the feed schema."""

    source_name: str
    output_name: str
    dtype: str = "string"
    max_length: int | None = None
    decimals: int | None = None
    nullable: bool = True

    def __post_init__(self) -> None:
        if self.decimals is not None and not 0 <= self.decimals <= MAX_DECIMALS:
            raise ValueError(
                f"{self.source_name}: decimals must be from 0 to {MAX_DECIMALS}"
            )

    @property
    def raw(self) -> str:
        """The column's name in raw records."""
        return _normalize_column_name(self.source_name)

    @property
    def stored(self) -> str:
        """The column's name in clean rows and in the history table."""
        return _normalize_column_name(self.output_name)

    @property
    def kind(self) -> FieldType:
        if self.dtype.startswith("float"):
            return FieldType.NUMBER
        if self.dtype.startswith("int"):
            return FieldType.INTEGER
        return {DATE_OUTPUT: FieldType.DATE, TIME_OUTPUT: FieldType.TIME}.get(
            self.output_name, FieldType.TEXT
        )

    @property
    def sql_type(self) -> str:
        if self.kind is FieldType.NUMBER:
            return (
                "double"
                if self.decimals is None
                else f"decimal({DECIMAL_DIGITS},{self.decimals})"
            )
        return {FieldType.INTEGER: "bigint", FieldType.DATE: "date"}.get(
            self.kind, "string"
        )


@dataclass(frozen=True)
class ColumnList:
    """The ordered base columns. This is schema metadata, so it doesn't grow with the data.

    If ``keeps_further`` is set, raw records also retain all other source fields in a single map column.
    """

    base: tuple[FeedColumn, ...]
    keeps_further: bool = False

    def __post_init__(self) -> None:
        if not self.base:
            raise ValueError("The base column list is empty")
        for names in (self.stored_names, [column.raw for column in self]):
            duplicates = sorted(
                name for name, count in Counter(names).items() if count > 1
            )
            if duplicates:
                raise ValueError(
                    f"The base column list repeats: {', '.join(duplicates)}"
                )

    @classmethod
    def from_table(cls, base_columns_df: DataFrame) -> ColumnList:
        """Load the schema from a table with one row per column, ordered by ``ordinal``."""
        rows = sorted(base_columns_df.collect(), key=lambda row: row.ordinal)
        return cls(
            tuple(
                FeedColumn(
                    row.source_name,
                    row.output_name,
                    row.dtype,
                    row.max_length,
                    row.decimals,
                )
                for row in rows
            )
        )

    @classmethod
    def from_document(cls, json_text: str | bytes) -> ColumnList:
        """Parse JSON of the form ``{"base_columns": {source: {name, dtype, length?, decimals?, nullable?}}}``."""
        entries = (
            json.loads(json_text).get("base_columns", {}) if json_text.strip() else {}
        )
        return cls(
            tuple(
                FeedColumn(
                    source_name,
                    entry["name"],
                    entry["dtype"],
                    entry.get("length"),
                    entry.get("decimals"),
                    entry.get("nullable", True),
                )
                for source_name, entry in entries.items()
            )
        )

    def __iter__(self) -> Iterator[FeedColumn]:
        return iter(self.base)

    @property
    def source_names(self) -> list[str]:
        return [column.source_name for column in self]

    @property
    def stored_names(self) -> list[str]:
        return [column.stored for column in self]

    @property
    def raw_names(self) -> dict[str, str]:
        """Mapping from source name to raw column name, for source fields with a dedicated column."""
        names = {source: _normalize_column_name(source) for source in self.source_names}
        for position, source in enumerate(OPTIONAL_SOURCES):
            is_name_available = _normalize_column_name(source) not in names.values()
            names.setdefault(
                source,
                (
                    _normalize_column_name(source)
                    if is_name_available
                    else f"source_{position}"
                ),
            )
        return names

    @property
    def event_id(self) -> FeedColumn:
        """The column that holds the business key."""
        return self._with_output(EVENT_ID_OUTPUT)

    @property
    def weight(self) -> FeedColumn:
        return self._with_output(WEIGHT_OUTPUT)

    def _with_output(self, output_name: str) -> FeedColumn:
        for column in self:
            if column.output_name == output_name:
                return column
        raise ValueError(f"The base column list lacks the column {output_name}")

    def widened(self, additional_columns: Iterable[FeedColumn]) -> ColumnList:
        """Return a copy with the given columns appended, skipping source names already in the schema."""
        new_columns = [
            column
            for column in additional_columns
            if column.source_name not in self.source_names
        ]
        return replace(self, base=(*self.base, *new_columns))
