"""Rejection reasons for drops, aggregated to one row per distinct validation error."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_except, col, count, explode, lit

from tarebook.columns import GROUP_NUMBER_SOURCE
from tarebook.feed.drops import Drops
from tarebook.feed.faults import find_invalid_values, foreign_groups
from tarebook.feed.verdicts import ValidatedDrops, is_accepted
from tarebook.operators.joins import composite_bloom_filter
from tarebook.storage.scratch import materialize

# Verdicts caused by column-level or record-level errors. Other verdicts need no further detail.
_ITEMISED_VERDICTS = ("missing_column", "foreign_group", "bad_value")


def list_rejection_reasons(validated: ValidatedDrops) -> DataFrame:
    """List each rejected drop's ``verdict`` with every distinct ``reason``, ``source_name`` and ``offending_value``.

    All errors are listed, not just the one that determined the verdict, so the sender can fix them in
    one pass. Record-level errors include the number of affected ``records`` and the ``first_row_no``.
    """
    registry = validated.registry
    header = col("header_names")
    rejected_df = validated.verdicts.filter(~is_accepted()).select("drop_id", "verdict")
    files_df = materialize(
        validated.drops.files.select("drop_id", "tenant", "header_names").join(
            rejected_df, "drop_id"
        )
    )
    itemised_df = files_df.filter(col("verdict").isin(*_ITEMISED_VERDICTS))
    itemised_ids_df = itemised_df.select(
        col("drop_id").cast(validated.drops.rows.schema["drop_id"].dataType)
    )
    records_df = validated.drops.rows.filter(
        composite_bloom_filter(itemised_ids_df, ["drop_id"])
    )

    file_errors_df = files_df.filter(
        ~col("verdict").isin(*_ITEMISED_VERDICTS)
    ).selectExpr("drop_id", "verdict AS reason")
    missing_source_name = explode(
        array_except(lit(registry.columns.source_names), header)
    ).alias("source_name")
    missing_columns_df = itemised_df.select(
        "drop_id", lit("missing_column").alias("reason"), missing_source_name
    )
    drops_with_group_col = Drops(
        itemised_df.filter(array_contains(header, GROUP_NUMBER_SOURCE)), records_df
    )
    unauthorized_df = foreign_groups(drops_with_group_col, registry.tenants).select(
        "drop_id",
        lit("foreign_group").alias("reason"),
        lit(GROUP_NUMBER_SOURCE).alias("source_name"),
        col("group_no").cast("string").alias("offending_value"),
        "records",
        "first_row_no",
    )
    invalid_values_df = (
        find_invalid_values(Drops(itemised_df, records_df), registry)
        .groupBy(
            "drop_id",
            "reason",
            "source_name",
            col("raw_value").alias("offending_value"),
        )
        .agg(count("*").alias("records"), F.min("row_no").alias("first_row_no"))
    )
    reasons_df = reduce(
        lambda acc, df: acc.unionByName(df, True),
        [unauthorized_df, invalid_values_df, missing_columns_df, file_errors_df],
    )
    return files_df.select("drop_id", "verdict").join(reasons_df, "drop_id")
