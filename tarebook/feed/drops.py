"""File drops from the weighing system, split into fields but otherwise unprocessed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, col, desc_nulls_last, lit

from tarebook.columns import GROUP_NUMBER_SOURCE
from tarebook.functions import fields

RAW_EVENT_ID = "tapweightguid"
RAW_GROUP_NO = GROUP_NUMBER_SOURCE.lower()
WEIGHT_DECIMALS = 3

# The first row after the header is a lead-in row, often just dashes. It never contains data.
LEAD_IN_ROWS = 1

# Drops are ordered by modification time. On a tie, the greater id counts as newer.
DROP_ORDER = ["modified_at", "drop_id"]


def latest_drop_order() -> list[Column]:
    """Return a newest-first sort order. Rows without a drop predate all drops and sort last."""
    return [desc_nulls_last(name) for name in DROP_ORDER]


def in_body() -> Column:
    return col("row_no") > LEAD_IN_ROWS


def raw_weight() -> Column:
    """Parse a record's weight in tonnes, for jobs that read the feed before validation."""
    return fields.decimal(col("tappaino"), WEIGHT_DECIMALS)


def raw_date() -> Column:
    return fields.date(col("tappvm"))


def raw_group_no() -> Column:
    return fields.integer(col(RAW_GROUP_NO))


@dataclass(frozen=True)
class Drops:
    """A batch of file drops, possibly spanning multiple tenants.

    ``files`` has one row per drop: ``drop_id``, ``tenant``, ``modified_at``, ``header_names`` and,
    if read from files that may have failed to parse, ``defect``. ``rows`` has one row per record:
    ``drop_id``, a 1-based ``row_no``, and a string column per source column.
    """

    files: DataFrame
    rows: DataFrame

    @property
    def body(self) -> DataFrame:
        """The data rows, i.e. all records except lead-in rows."""
        return self.rows.filter(in_body())

    def body_with_origin(self, *cols: Column | str) -> DataFrame:
        """Select columns from the data rows and join each drop's ``tenant`` and ``modified_at``."""
        metadata_df = self.files.select("drop_id", "tenant", "modified_at")
        return self.body.select("drop_id", "row_no", *cols).join(metadata_df, "drop_id")

    def with_lead_in(self, num_rows: int) -> Drops:
        """Return a copy with ``row_no`` offset for files that have ``num_rows`` lead-in rows (possibly zero)."""
        return replace(
            self,
            rows=self.rows.withColumn(
                "row_no", col("row_no") + (LEAD_IN_ROWS - num_rows)
            ),
        )

    def tolerating_absent(self, *source_names: str) -> Drops:
        """Return a copy where the given columns, if absent, are read as null instead of reported as missing."""
        header = array_union("header_names", lit(list(source_names)))
        return replace(self, files=self.files.withColumn("header_names", header))
