"""Changes to the waste metrics caused by loading drops: restated years and a snapshot after each drop."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from tarebook.columns import EVENT_KEY
from tarebook.feed.drops import DROP_ORDER
from tarebook.feed.verdicts import ValidatedDrops
from tarebook.functions import waste
from tarebook.functions.sums import total
from tarebook.history.versions import union_versions, get_latest_versions
from tarebook.operators.windows import Lead, RunningSum, with_window_measures
from tarebook.reports.figures import (
    explode_hazard_classes,
    aggregate_route_masses,
    yearly_figures,
)
from tarebook.storage.scratch import materialize

RESTATED_FIGURES = ("recovery", "disposal", "non_recycled")


def restated_years(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored years whose rounded metrics the incoming rows would change, with before and after values."""
    keys = ["tenant", "report_year", "hazardous"]

    def compute_metrics(weighings: DataFrame, suffix: str) -> DataFrame:
        yearly_metrics = yearly_figures(weighings.filter(isnotnull("pvm")))
        return yearly_metrics.select(
            *keys, *(col(name).alias(f"{name}_{suffix}") for name in RESTATED_FIGURES)
        )

    before = compute_metrics(history, "before")
    after = compute_metrics(
        get_latest_versions(union_versions(history, incoming, waste.REPORT_INPUTS)),
        "after",
    )
    return (
        before.join(after, keys, "left")
        .fillna(0.0, after.columns[len(keys) :])
        .filter(
            " OR ".join(f"{name}_before != {name}_after" for name in RESTATED_FIGURES)
        )
        .select(
            *keys,
            *(
                f"{name}_{suffix}"
                for name in RESTATED_FIGURES
                for suffix in ("before", "after")
            ),
        )
    )


def figures_after_each_drop(history: DataFrame, validated: ValidatedDrops) -> DataFrame:
    """Return the tenant's metrics per hazard class as of each accepted drop.

    To avoid rebuilding the history per drop, each version of a weighing is added at its own drop and
    retracted at the drop that supersedes it. The metrics are running sums of those deltas.
    """
    drop_key = struct(*DROP_ORDER)
    versions = union_versions(history, validated.storable_rows(), waste.REPORT_INPUTS)
    version_intervals = with_window_measures(
        versions, EVENT_KEY, DROP_ORDER, replaced_by=Lead(drop_key)
    )
    addition = drop_key.withField("sign", lit(1))
    retraction = col("replaced_by").withField("sign", lit(-1))
    deltas = (
        aggregate_route_masses(
            version_intervals, ["tenant", *DROP_ORDER, "replaced_by"]
        )
        .select(
            "tenant",
            "hazardous",
            "route",
            "weighings",
            *waste.masses(),
            inline(array(addition, retraction)),
        )
        .filter(isnotnull("sign"))
    )
    drop_spine = validated.accepted.select(
        "tenant", *DROP_ORDER, explode_hazard_classes().alias("hazardous")
    )

    amounts = {"weighings": col("weighings"), **waste.metric_contributions()}
    net_changes = materialize(
        deltas.unionByName(drop_spine, allowMissingColumns=True)
        .groupBy("tenant", "hazardous", *DROP_ORDER)
        .agg(
            *(
                total(amount * col("sign")).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    running_sums = {name: RunningSum(col(name)) for name in amounts}
    metrics = waste.figures(
        *waste.metric_contributions(), "non_recycled", "non_recycled_pct"
    )
    return (
        with_window_measures(
            net_changes, ["tenant", "hazardous"], DROP_ORDER, **running_sums
        )
        .filter(isnotnull("drop_id"))
        .select("drop_id", "hazardous", "tenant", "weighings", *metrics)
    )
