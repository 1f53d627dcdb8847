"""Classification rules and formulas for the ESRS E5-5 waste metrics.

Every metric is summed from three *masses* of a weighing (its weight and the parts recovered as
material and as energy), selected by its treatment *route*. Masses can therefore be pre-aggregated
by route, retracted when a weighing is corrected, and converted to metrics at the end.

Masses are exact decimals in hundredths of a tonne, the unit of tonnes multiplied by a percentage.
Dividing by 100 before summing would exceed Spark's 38-digit precision and lose a decimal place.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    lit,
    regexp_substr,
    replace,
    trim,
    upper,
    when,
)

from tarebook.functions.reuse import built_once
from tarebook.functions.sums import rounded_ratio

# Product groups that go to final disposal: asbestos, landfill waste and mineral wool.
DISPOSAL_GROUPS = ["AS", "KAA", "VI"]

DISPOSAL_ROUTES = ["landfilled", "otherwise_disposed", "unassigned"]
REPORT_INPUTS = [
    "pvm",
    "tuoteryhma",
    "ewckoodi",
    "paino",
    "materiaalihyotyaste",
    "energiahyotyaste",
]

_HUNDREDTH = Decimal("0.01")


def is_hazardous() -> Column:
    """Check for an asterisk in the waste code, which marks hazardous waste. Null codes are non-hazardous."""
    return coalesce(col("ewckoodi").contains("*"), lit(False))


def in_disposal_group() -> Column:
    return coalesce(col("tuoteryhma").isin(DISPOSAL_GROUPS), lit(False))


def waste_code() -> Column:
    """Strip spaces and asterisks from the waste code. Return null unless exactly six digits remain."""
    digits = replace(replace("ewckoodi", lit(" ")), lit("*"))
    return regexp_substr(digits, lit(r"\A\d{6}\z"))


def normalized_product_group() -> Column:
    """Trim and uppercase the product group."""
    return upper(trim("tuoteryhma"))


def route() -> Column:
    """Classify a weighing's treatment route by its product group and the sum of its two recovery rates."""
    recovery_rate = col("materiaalihyotyaste") + col("energiahyotyaste")
    return (
        when(
            ~in_disposal_group(),
            when(recovery_rate.isNull(), "unrated").otherwise("recovered"),
        )
        .when(recovery_rate.isin(0, 100), "landfilled")
        .when(recovery_rate.between(0, 100), "otherwise_disposed")
        .otherwise("unassigned")
    )


def masses() -> dict[str, Column]:
    """Return the total, material recovery and energy recovery masses of a weighing."""
    weight = col("paino")
    return {
        "mass": (weight * 100).cast("decimal(33,5)"),
        "material_mass": weight * col("materiaalihyotyaste"),
        "energy_mass": weight * col("energiahyotyaste"),
    }


def on_routes(*routes: str) -> Column:
    return col("route").isin(*routes)


def metric_contributions() -> dict[str, Column]:
    """Return the mass that a ``route`` contributes to each metric, or null where it doesn't contribute.

    The breakdowns cover all routes, so they may not add up to the totals: energy recovered from a
    disposal group is double-counted as non-recycled.
    """
    mass = col("mass")
    material = col("material_mass")
    energy = col("energy_mass")
    return {
        "recovery": when(on_routes("recovered"), material + energy),
        "disposal": when(on_routes(*DISPOSAL_ROUTES), mass),
        "recycling": material,
        "other_recovery": energy,
        "landfilling": when(on_routes("landfilled"), mass),
        "other_disposal": when(on_routes("otherwise_disposed"), mass),
    }


def exact_tonnes(mass: Column) -> Column:
    return (mass.cast("decimal(35,5)") * lit(_HUNDREDTH)).cast("double")


def rounded_tonnes(mass: Column | str) -> Column:
    """Convert a mass to tonnes, rounded half to even to three decimal places."""
    return (bround(mass, 1) * lit(_HUNDREDTH)).cast("double")


@built_once
def _report_metrics() -> dict[str, Column]:
    non_recycled = col("other_recovery") + col("landfilling") + col("other_disposal")
    total_generated = col("recovery") + col("disposal")
    return {
        "recovery": rounded_tonnes("recovery"),
        "disposal": rounded_tonnes("disposal"),
        "preparation_for_reuse": lit(0.0),
        "recycling": rounded_tonnes("recycling"),
        "other_recovery": rounded_tonnes("other_recovery"),
        "incineration": lit(0.0),
        "landfilling": rounded_tonnes("landfilling"),
        "other_disposal": rounded_tonnes("other_disposal"),
        "non_recycled": rounded_tonnes(non_recycled),
        "non_recycled_pct": rounded_ratio(non_recycled * 100, total_generated).cast(
            "double"
        ),
    }


def figures(*names: str) -> list[Column]:
    """Compute the named report metrics (all ten by default) from aggregated contributions.

    The feed doesn't identify reuse or incineration, so those two metrics are always 0.
    """
    return [_report_metrics()[name].alias(name) for name in names or _report_metrics()]
