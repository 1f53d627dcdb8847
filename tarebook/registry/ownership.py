"""Row ownership: match each weighing's corporate group number against the tenants' allow-lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    count,
    explode,
    lit,
)

from tarebook.columns import EVENT_ID
from tarebook.functions.sums import total_as_double
from tarebook.operators.components import connected_components
from tarebook.operators.joins import join_null_safe
from tarebook.operators.picks import first_per_key
from tarebook.storage.scratch import materialize


def is_unauthorized_group(group_no: Column) -> Column:
    """Return whether a group number is null or not on the row's allow-list. A null list allows nothing."""
    return ~coalesce(array_contains("konserni", group_no), lit(False))


def _explode_allowed_groups(tenants: DataFrame, key_col: str = "tenant") -> DataFrame:
    return tenants.select(
        key_col, explode(array_distinct("konserni")).alias("group_no")
    )


def with_owners(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add the count and minimum name of the tenants whose allow-list contains each row's ``group_no``."""
    owners = (
        _explode_allowed_groups(tenants)
        .groupBy("group_no")
        .agg(count("*").alias("owner_count"), F.min("tenant").alias("first_owner"))
    )
    return join_null_safe(df, owners, ["group_no"], "left").fillna({"owner_count": 0})


def ownership_clusters(tenants: DataFrame, history: DataFrame) -> DataFrame:
    """Cluster tenants by shared group numbers, and return each tenant with its cluster's name and totals.

    Events are deduplicated within a cluster, keeping the record of the tenant whose name sorts first.
    A tenant is linked only to the first owner of each group number, so a number shared by all tenants
    adds just one edge per tenant.
    """
    edges = with_owners(_explode_allowed_groups(tenants), tenants).select(
        "tenant", "first_owner"
    )
    components = connected_components(edges).withColumnRenamed("node", "tenant")
    members = materialize(
        tenants.join(components, "tenant", "left").select(
            "tenant", "konserni", coalesce("component", "tenant").alias("cluster_name")
        )
    )
    events = first_per_key(
        history.join(members, "tenant"), ["cluster_name", EVENT_ID], ["tenant"]
    )
    cluster_records = (
        events.select("cluster_name", EVENT_ID, "paino")
        .unionByName(
            _explode_allowed_groups(members, "cluster_name").distinct(),
            allowMissingColumns=True,
        )
        .unionByName(members.select("cluster_name", "tenant"), allowMissingColumns=True)
    )
    totals = cluster_records.groupBy("cluster_name").agg(
        count("tenant").alias("members"),
        count("group_no").alias("group_numbers"),
        count(EVENT_ID).alias("cluster_events"),
        total_as_double("paino").alias("cluster_tonnes"),
    )
    return join_null_safe(members.drop("konserni"), totals, ["cluster_name"])
