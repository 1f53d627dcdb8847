"""Audits of stored rows for tenant ownership violations and duplicate weighings."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    rtrim,
    struct,
    translate,
    when,
)

from tarebook.columns import EVENT_ID, EVENT_KEY
from tarebook.feed.drops import RAW_EVENT_ID, Drops
from tarebook.functions import fields
from tarebook.functions.sums import total, total_as_double
from tarebook.registry.ownership import is_unauthorized_group, with_owners
from tarebook.storage.scratch import materialize

# Rows that match on all of these columns are treated as the same weighing.
WEIGHING_DEDUP_KEY = ["tenant", "asiakasnro", "pvm", "kello", "nimike", "paino"]


def find_unauthorized_rows(history: DataFrame, tenants: DataFrame) -> DataFrame:
    """Summarize stored rows that violate the current allow-lists by tenant and group number, with a reason."""
    group_no = col("group_no")
    reason = (
        when(isnull("enabled"), "unregistered")
        .when(group_no.isNull(), "no_group")
        .otherwise("not_allowed")
    )
    unauthorized_groups = (
        history.groupBy(
            "tenant", fields.integer(col("konserninumero")).alias("group_no")
        )
        .agg(
            count("*").alias("weighings"),
            total_as_double("paino").alias("tonnes"),
            F.min("pvm").alias("first_date"),
            F.max("pvm").alias("last_date"),
        )
        .join(tenants, "tenant", "left")
        .filter(is_unauthorized_group(group_no))
        .select(
            "tenant",
            group_no,
            reason.alias("reason"),
            "weighings",
            "tonnes",
            "first_date",
            "last_date",
        )
    )
    return with_owners(unauthorized_groups, tenants).drop("owner_count")


def find_cross_tenant_events(history: DataFrame) -> DataFrame:
    """Find event ids stored under multiple tenants, with the tonnes a combined report would double-count."""
    compared_fields = struct("pvm", "paino", "ewckoodi")
    first_weight = coalesce(min_by("paino", "tenant"), lit(0))
    return (
        history.groupBy(EVENT_ID)
        .agg(
            count("*").alias("tenant_count"),
            F.min("tenant").alias("first_tenant"),
            F.max("tenant").alias("last_tenant"),
            (total("paino") - first_weight).cast("double").alias("surplus_tonnes"),
            (F.min(compared_fields) == F.max(compared_fields)).alias("consistent"),
        )
        .filter("tenant_count > 1")
    )


def find_duplicate_weighings(history: DataFrame) -> DataFrame:
    """Find rows that duplicate an earlier weighing under a different event id, with the original's id.

    Each duplicate is matched only to the earliest row in its group, never to other duplicates.
    """
    keyed_rows = history.dropna(subset=WEIGHING_DEDUP_KEY)
    originals = materialize(
        keyed_rows.groupBy(*WEIGHING_DEDUP_KEY)
        .agg(
            min_by(EVENT_ID, "id").alias(f"original_{EVENT_ID}"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return (
        keyed_rows.join(originals, WEIGHING_DEDUP_KEY)
        .filter(col(EVENT_ID) != col(f"original_{EVENT_ID}"))
        .select(*EVENT_KEY, f"original_{EVENT_ID}", "group_size", "pvm", "paino")
    )


def find_normalized_id_collisions(history: DataFrame, drops: Drops) -> DataFrame:
    """Find stored and incoming event ids within a tenant that differ only by ASCII case or trailing spaces."""
    incoming = drops.body_with_origin(col(RAW_EVENT_ID).alias(EVENT_ID)).filter(
        fields.is_present(col(EVENT_ID))
    )
    all_ids = history.select(*EVENT_KEY, lit(True).alias("stored")).union(
        incoming.select(*EVENT_KEY, lit(False))
    )
    normalized_id = translate(
        rtrim(EVENT_ID), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        all_ids.groupBy(*EVENT_KEY)
        .agg(
            count_if("stored").alias("stored_rows"),
            count_if(~col("stored")).alias("feed_records"),
        )
        .groupBy("tenant", normalized_id.alias("folded_id"))
        .agg(
            count("*").alias("spellings"),
            F.min(EVENT_ID).alias("first_spelling"),
            F.max(EVENT_ID).alias("last_spelling"),
            F.sum("stored_rows").alias("stored_rows"),
            F.sum("feed_records").alias("feed_records"),
        )
        .filter("spellings > 1")
    )
