"""Parse numeric, date and time fields of raw records and add quality flags, regardless of drop verdict."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from tarebook.columns import FeedColumn
from tarebook.feed.drops import WEIGHT_DECIMALS, in_body, raw_date
from tarebook.functions import fields

# The feed's numeric fields: quantity, price, treatment fee, weight, total charge, the two recovery
# rates, distance and bin count.
AMOUNTS = (
    FeedColumn("TAPMaara", "Maara", "float", decimals=2),
    FeedColumn("TAPHinta", "Hinta", "float", decimals=2),
    FeedColumn("TAPKasit", "Jkmaksu", "float", decimals=2),
    FeedColumn("TAPPaino", "Paino", "float", decimals=WEIGHT_DECIMALS),
    FeedColumn("TAPYht", "Yhteensa", "float", decimals=2),
    FeedColumn("TAPKierPros", "Materiaalihyotyaste", "float", decimals=2),
    FeedColumn("TAPHyoPros", "Energiahyotyaste", "float", decimals=2),
    FeedColumn("TAPMatka", "Matka", "float"),
    FeedColumn("TAPAstiat", "Astiat", "int"),
)


def read_amounts(records_df: DataFrame) -> DataFrame:
    """Parse each data row's numeric fields and count how many are missing or unparseable."""
    parsed_cols = [
        fields.read(col(column.raw), column).alias(column.stored) for column in AMOUNTS
    ]
    missing_count = reduce(
        add, (fields.is_missing(col(column.raw)).cast("int") for column in AMOUNTS)
    )
    null_count = reduce(add, (isnull(column.stored).cast("int") for column in AMOUNTS))
    return (
        records_df.filter(in_body())
        .select(
            "drop_id", "row_no", *parsed_cols, missing_count.alias("missing_fields")
        )
        .withColumn("unreadable_fields", null_count - col("missing_fields"))
    )


def read_event_times(records_df: DataFrame) -> DataFrame:
    """Parse each data row's date and time, flagging each as ``ok``, ``missing`` or ``unreadable``."""

    def get_parse_status(col_name: str, is_missing: Column) -> Column:
        return (
            when(isnotnull(col_name), "ok")
            .when(is_missing, "missing")
            .otherwise("unreadable")
        )

    parsed_df = records_df.filter(in_body()).withColumns(
        {"pvm": raw_date(), "kello": fields.time(col("tapklo"))}
    )
    return parsed_df.select(
        "drop_id",
        "row_no",
        "pvm",
        "kello",
        get_parse_status("pvm", fields.is_missing(col("tappvm"))).alias("date_state"),
        get_parse_status("kello", fields.is_missing_time(col("tapklo"))).alias(
            "time_state"
        ),
    )
