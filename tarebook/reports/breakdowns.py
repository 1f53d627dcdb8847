"""Tonnes and charges by waste chapter, collection site, receiving site and payer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    left,
    lit,
    min_by,
    struct,
    trunc,
    when,
    year,
)

from tarebook.columns import EVENT_ID
from tarebook.functions import waste
from tarebook.functions.sums import percent, total, total_as_double
from tarebook.history.versions import get_latest_versions
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key, top_n_per_key
from tarebook.storage.scratch import materialize

TOP_SITES = 5


def chapter_composition(history: DataFrame) -> DataFrame:
    """Aggregate each tenant's waste by waste catalogue chapter (the first two digits of the waste code)."""
    code = col("code")
    code_totals = history.groupBy("tenant", waste.waste_code().alias("code")).agg(
        count("*").alias("weighings"),
        total("paino").alias("tonnes"),
        total("paino", waste.is_hazardous()).alias("hazardous_tonnes"),
    )
    chapter = coalesce(left(code, lit(2)), lit("unknown"))
    chapter_totals = code_totals.groupBy("tenant", chapter.alias("chapter")).agg(
        F.sum("weighings").alias("weighings"),
        count(code).alias("codes"),
        total("tonnes").alias("exact_tonnes"),
        total_as_double("hazardous_tonnes").alias("hazardous_tonnes"),
        min_by(code, struct(-col("tonnes"), code)).alias("top_code"),
    )
    # A tenant has at most 101 chapters, so each window partition is small.
    tonnes = col("exact_tonnes")
    share = percent(tonnes, F.sum(tonnes).over(Window.partitionBy("tenant")))
    return chapter_totals.select(
        "tenant",
        "chapter",
        "weighings",
        "codes",
        tonnes.cast("double").alias("tonnes"),
        "hazardous_tonnes",
        share.alias("share_pct"),
        "top_code",
    )


def most_hazardous_sites(history: DataFrame, top_n: int = TOP_SITES) -> DataFrame:
    """Return the top collection sites by hazardous tonnage per tenant and year, with their share of the total."""
    keys = ["tenant", "report_year"]
    site_totals = materialize(
        history.filter(waste.is_hazardous())
        .dropna(subset=["pvm", "paino", "tyhjennyskohde"])
        .groupBy("tenant", year("pvm").alias("report_year"), "tyhjennyskohde")
        .agg(count("*").alias("weighings"), F.sum("paino").alias("tonnes"))
        .filter("tonnes > 0")
    )
    yearly_totals = site_totals.groupBy(*keys).agg(F.sum("tonnes").alias("all_tonnes"))
    top_sites = top_n_per_key(
        site_totals, keys, [desc("tonnes"), "tyhjennyskohde"], top_n, "site_rank"
    )
    return top_sites.join(yearly_totals, keys).select(
        *keys,
        "site_rank",
        "tyhjennyskohde",
        "weighings",
        col("tonnes").cast("double"),
        percent(col("tonnes"), col("all_tonnes")).alias("share_pct"),
    )


def receiving_flows(history: DataFrame) -> DataFrame:
    """Aggregate waste by receiving site, treatment method and year, across tenants.

    Weighings stored by multiple tenants are deduplicated, keeping the record of the tenant whose name sorts first.
    """
    keys = ["vopkoodi", "kasittelytapa", "report_year"]
    tonnages = {
        "tonnes": total("paino"),
        "hazardous_tonnes": total("paino", waste.is_hazardous()),
        "disposal_tonnes": total("paino", waste.in_disposal_group()),
    }
    subtotals = materialize(
        first_per_key(history, [EVENT_ID], ["tenant"])
        .withColumn("report_year", year("pvm"))
        .groupBy(*keys, "tenant", col("vastaanottopaikka").alias("site_name"))
        .agg(
            count("*").alias("weighings"),
            *(tonnes.alias(name) for name, tonnes in tonnages.items()),
        )
    )
    flows = subtotals.groupBy(*keys).agg(
        F.sum("weighings").alias("weighings"),
        count_distinct("tenant").alias("tenant_count"),
        *(total_as_double(name).alias(name) for name in tonnages),
    )
    name_counts = (
        subtotals.dropna(subset="site_name")
        .groupBy(*keys, "site_name")
        .agg(F.sum("weighings").alias("uses"))
    )
    site_names = first_per_key(name_counts, keys, [desc("uses"), "site_name"])
    return join_null_safe(flows, site_names, keys, "left").select(
        *keys, "site_name", "weighings", "tenant_count", *tonnages
    )


def quarterly_charges(clean_rows: DataFrame) -> DataFrame:
    """Aggregate each payer's charges by quarter, using the latest version of every delivered event.

    Service rows have zero weight and are never stored in the history, so this reads cleaned rows instead.
    """
    charge, tonnes = total("yhteensa"), total("paino")
    quarter = trunc("pvm", "quarter").alias("quarter_start")
    return (
        get_latest_versions(clean_rows)
        .groupBy("tenant", "maksaja", quarter)
        .agg(
            count("*").alias("events"),
            count_if(isnull("yhteensa")).alias("unpriced_events"),
            charge.cast("double").alias("total_charge"),
            total_as_double("yhteensa", col("paino") == 0).alias("service_charge"),
            total_as_double("yhteensa", col("yhteensa") < 0).alias("credits"),
            total_as_double("jkmaksu").alias("treatment_fees"),
            tonnes.cast("double").alias("tonnes"),
            when(tonnes > 0, charge.cast("double") / tonnes.cast("double")).alias(
                "charge_per_tonne"
            ),
        )
    )
