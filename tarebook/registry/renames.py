"""Resolve a sequence of tenant renames: find the rejected ones and the final name for settings and rows.

A rename's validity depends only on the earlier renames in its connected component of names. Conflicts can
only occur in components with multiple registered names, so only those are replayed, each as a sorted stream
within one task, and only to find rejections. Accepted renames are resolved with joins. Planning operates on
names only; stored rows are moved once afterwards, regardless of the length of the rename chain.
"""

from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tarebook.functions import naming
from tarebook.operators.components import connected_components
from tarebook.operators.joins import join_null_safe
from tarebook.operators.tasks import Rows, map_rows
from tarebook.operators.windows import Lead, Lag, with_window_measures
from tarebook.storage.scratch import materialize

_ORDER = ["renamed_at", "rename_id", "step"]


def normalize_renames(renames: DataFrame) -> DataFrame:
    return renames.withColumns(
        {name: naming.typed_name(name) for name in ("old_name", "new_name")}
    )


def get_affected_tenants(renames: DataFrame) -> DataFrame:
    return (
        renames.select(explode(array("old_name", "new_name")).alias("tenant"))
        .dropna()
        .distinct()
    )


def plan_renames(
    renames: DataFrame, registered: DataFrame, stored: DataFrame
) -> DataFrame:
    """Resolve normalized renames against the distinct registered and stored ``tenant`` names.

    Output rows of ``kind`` ``rename`` have a ``rename_id`` and, if rejected, the reason in ``refusal``.
    Those of kind ``settings`` or ``rows`` map a ``former_tenant`` to its final ``tenant``. When tenants'
    rows are merged, the rows that were under a name first have the lower ``precedence`` (zero-based).
    """
    old, new = col("old_name"), col("new_name")
    is_blank = (coalesce(old, lit("")) == "") | (coalesce(new, lit("")) == "")
    checked = renames.withColumn(
        "refusal", when(is_blank, "blank_name").when(old == new, "same_name")
    )
    well_formed = materialize(
        checked.filter(isnull("refusal")).withColumn(
            "step", monotonically_increasing_id()
        )
    )

    components = connected_components(well_formed.select(old, new)).withColumnRenamed(
        "node", "tenant"
    )
    tenant_status = materialize(
        get_affected_tenants(well_formed)
        .join(components, "tenant", "left")
        .join(
            registered.select("tenant", lit(True).alias("is_registered")),
            "tenant",
            "left",
        )
        .join(stored.select("tenant", lit(True).alias("has_rows")), "tenant", "left")
        .withColumn("component", coalesce("component", "tenant"))
    )
    rejected = materialize(_find_rejected_renames(well_formed, tenant_status))
    final_names = _resolve_final_names(
        well_formed.join(rejected, "step", "left_anti"), tenant_status
    )

    sources = final_names.filter("has_rows")
    targets = sources.filter("tenant != former_tenant").select("tenant").distinct()
    rows = join_null_safe(sources, targets, ["tenant"]).selectExpr(
        "'rows' AS kind", "former_tenant", "tenant", "precedence"
    )
    settings = final_names.filter("is_registered").selectExpr(
        "'settings' AS kind", "former_tenant", "tenant"
    )
    evaluated = (
        well_formed.select("step", "rename_id")
        .join(rejected, "step", "left")
        .drop("step")
    )
    malformed = checked.filter(isnotnull("refusal")).select("rename_id", "refusal")
    outcomes = evaluated.unionByName(malformed).select(
        lit("rename").alias("kind"), "rename_id", "refusal"
    )
    return outcomes.unionByName(settings, allowMissingColumns=True).unionByName(
        rows, allowMissingColumns=True
    )


def _find_rejected_renames(renames: DataFrame, tenant_status: DataFrame) -> DataFrame:
    """Return the ``step`` and ``refusal`` of each rename whose old and new names are both registered at that step."""
    at_risk_components = (
        tenant_status.filter("is_registered")
        .groupBy("component")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    names = join_null_safe(tenant_status, at_risk_components, ["component"])
    steps = join_null_safe(
        renames, names.selectExpr("tenant AS old_name", "component"), ["old_name"]
    )
    sorted_events = (
        names.filter("is_registered")
        .unionByName(steps, allowMissingColumns=True)
        .repartition("component")
        .sortWithinPartitions("component", *_ORDER)
        .select("component", "tenant", "old_name", "new_name", "step")
    )
    return map_rows(sorted_events, _replay_components, "step bigint, refusal string")


def _replay_components(rows: Rows) -> Rows:
    for _, component_rows in groupby(rows, itemgetter("component")):
        yield from _replay(component_rows)


def _replay(component_rows: Rows) -> Rows:
    """Yield one component's rejected renames. Expects its registered names first, then its renames in order."""
    registered: set[str] = set()
    for row in component_rows:
        name = row["tenant"]
        old = row["old_name"]
        new = row["new_name"]
        if name is not None:
            registered.add(name)
        elif old in registered and new in registered:
            yield {"step": row["step"], "refusal": "both_registered"}
        elif old in registered:
            registered.remove(old)
            registered.add(new)


def _resolve_final_names(accepted: DataFrame, tenant_status: DataFrame) -> DataFrame:
    """Return the status of each ``former_tenant`` with its final ``tenant`` name and its rows' ``precedence``.

    A rename merges the data of two names, so everything that resolves to one name forms a binary tree. An
    Euler tour of that tree goes *into* a rename, through the old name's subtree, *across* to the new name's
    subtree, and *out*. It visits the most recently merged names first, so a name's precedence is the number
    of names with stored rows later in the tour.
    """

    def make_node_id(label: str, key: str = "step") -> Column:
        return concat_ws(" ", lit(label), key)

    def make_edge(node: Column, next_node: Column) -> Column:
        return struct(node.alias("stop"), next_node.alias("ahead"))

    start = make_node_id("start", "tenant")
    into = make_node_id("into")
    across = make_node_id("across")
    out = make_node_id("out")
    rename_events = accepted.selectExpr(
        *_ORDER, "stack(2, old_name, false, new_name, true) AS (tenant, arrives)"
    )
    events = tenant_status.select("tenant", "has_rows").unionByName(
        rename_events, allowMissingColumns=True
    )
    is_initial = isnull("step")
    is_target = col("arrives")
    neighbours = {
        "before": Lag(when(is_initial, start).when(is_target, into)),
        "after": Lead(when(is_target, out).otherwise(across)),
    }
    edges = (
        when(is_initial, array(make_edge(start, col("after"))))
        .when(
            is_target,
            array(
                make_edge(across, coalesce("before", out)), make_edge(out, col("after"))
            ),
        )
        .otherwise(array(make_edge(into, coalesce("before", across))))
    )
    has_rows_flag = when(col("has_rows"), 1).otherwise(0).alias("holders")
    paths = with_window_measures(events, ["tenant"], _ORDER, **neighbours).select(
        inline(edges), "tenant", has_rows_flag
    )
    start_nodes = tenant_status.withColumn("stop", start).withColumnRenamed(
        "tenant", "former_tenant"
    )
    return start_nodes.join(_resolve_rename_chains(paths), "stop").withColumn(
        "precedence", col("holders") - 1
    )


def _resolve_rename_chains(paths: DataFrame) -> DataFrame:
    """Resolve each node (``stop``) to its path's final ``tenant``, summing ``holders`` from that node onward.

    Uses pointer jumping: each iteration doubles the distance covered.
    """
    paths = materialize(paths)
    while not (unresolved := paths.filter(isnotnull("ahead"))).isEmpty():
        pairs = unresolved.alias("near").join(
            paths.alias("far"), col("near.ahead") == col("far.stop")
        )
        advanced = pairs.selectExpr(
            "near.stop",
            "far.ahead",
            "far.tenant",
            "near.holders + far.holders AS holders",
        )
        paths = materialize(
            paths.filter(isnull("ahead")).unionByName(advanced).hint("rebalance")
        )
    return paths
