"""Bitmasks of the records retained by key cleaning: one bit per record, one mask per *page* of 64.

The mask table has 64 times fewer rows than a list of retained records. Joining on drop and page
avoids skew, even with a very large drop or a heavily duplicated event id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    getbit,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
)

from tarebook.feed.drops import Drops
from tarebook.functions import fields
from tarebook.functions.sums import total
from tarebook.operators.joins import duplicate_key_bloom_filter

_PAGE_BITS = 6
_PAGE_RECORDS = 1 << _PAGE_BITS


def build_keep_masks(drops: Drops, event_id_col: str) -> DataFrame:
    """Build a ``kept_mask`` per ``drop_id`` and ``page_no``, marking records whose id is present and unique.

    The mask is null if there are none. ``repeated_rows`` counts a duplicate id's records on its first page.
    Only ids with a duplicate hash are shuffled and compared; the rest are pre-aggregated by page in the scan.
    Validation uses the masks twice in one plan. Spark would infer a not-null filter for only one branch,
    so adding it explicitly keeps both identical and lets them reuse one scan and shuffle.
    """
    keyed_df = drops.body.filter(
        isnotnull("drop_id") & fields.is_present(col(event_id_col))
    )
    bits, copies = col("bits"), col("copies")
    return (
        keyed_df.withColumn(
            "suspect_id",
            when(
                duplicate_key_bloom_filter(keyed_df, ["drop_id", event_id_col]),
                col(event_id_col),
            ),
        )
        .groupBy("drop_id", "suspect_id", when(isnull("suspect_id"), _page_no()))
        .agg(
            count("suspect_id").alias("copies"),
            F.min("row_no").alias("row_no"),
            bit_or(_record_bit()).alias("bits"),
        )
        .groupBy("drop_id", _page_no().alias("page_no"))
        .agg(
            bit_or(when(copies <= 1, bits)).alias("kept_mask"),
            total(copies, copies > 1).alias("repeated_rows"),
        )
    )


def build_masks_from_records(records_df: DataFrame, *metadata_cols: str) -> DataFrame:
    """Build a ``kept_mask`` per page marking exactly these records, retaining the given drop-level columns."""
    grouped_by_page = records_df.groupBy(
        "drop_id", _page_no().alias("page_no"), *metadata_cols
    )
    return grouped_by_page.agg(bit_or(_record_bit()).alias("kept_mask"))


def join_pages(
    records_df: DataFrame, pages_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each record to its page on ``drop_id`` and ``page_no``."""
    return records_df.withColumn("page_no", _page_no()).join(
        pages_df, ["drop_id", "page_no"], how
    )


def is_kept() -> Column:
    return getbit("kept_mask", _page_offset()).eqNullSafe(1)


def count_kept_on_page() -> Column:
    return bit_count("kept_mask")


def count_kept_after_record() -> Column:
    """Count the retained records after the current one on its page, assuming it is itself retained."""
    return (
        bit_count(call_function("shiftrightunsigned", col("kept_mask"), _page_offset()))
        - 1
    )


def _page_no() -> Column:
    return shiftright("row_no", _PAGE_BITS)


def _record_bit() -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), _page_offset())


def _page_offset() -> Column:
    return pmod("row_no", lit(_PAGE_RECORDS)).cast("int")
