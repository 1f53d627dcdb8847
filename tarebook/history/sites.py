"""Fuzzy matching of collection site names to resolve spelling variants to a canonical name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    md5,
    min_by,
    octet_length,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substr,
    trim,
)

from tarebook.operators.components import connected_components
from tarebook.operators.joins import join_null_safe
from tarebook.storage.scratch import materialize

ADDRESS_KEY = ["tenant", "osoite"]
SITE_NAME = "tyhjennyskohde"


def resolve_canonical_names(history: DataFrame) -> DataFrame:
    """Map each site name at an address to the most frequent name in its connected component.

    Two names are connected if their edit distance is at most 1 after lowercasing and normalizing spaces.
    """
    names = materialize(
        history.dropna(subset=["osoite", SITE_NAME])
        .groupBy(*ADDRESS_KEY, SITE_NAME)
        .agg(count("*").alias("weighings"))
        .withColumn("form", regexp_replace(trim(lower(SITE_NAME)), " +", " "))
        .withColumn("node", _digest(*ADDRESS_KEY, "form"))
    )
    components = connected_components(
        _build_one_edit_edges(names.select(*ADDRESS_KEY, "form", "node").distinct())
    )
    clustered_names = names.join(components, "node", "left").withColumn(
        "site", coalesce("component", "node")
    )
    sites = clustered_names.groupBy("site").agg(
        min_by(SITE_NAME, struct(-col("weighings"), SITE_NAME)).alias("canonical_name"),
        count("*").alias("spellings"),
        F.sum("weighings").alias("site_weighings"),
    )
    return join_null_safe(clustered_names, sites, ["site"]).select(
        *ADDRESS_KEY, SITE_NAME, "weighings", *sites.columns[1:]
    )


def _digest(*columns: Column | str) -> Column:
    """Hash string columns into a short key, so that long names aren't shuffled once per character."""
    return md5(concat_ws(":", *(octet_length(column) for column in columns), *columns))


def _build_one_edit_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting names at the same address with edit distance 1, without pairwise comparison.

    Each name is exploded into patterns with one wildcard, either replacing a character or inserted.
    Two names share a pattern if and only if they are one edit apart, and each is linked to the pattern's
    smallest node id. The work is linear in the character count, however many names share an address.
    """
    multi_name_addresses = (
        normalized_names.groupBy(*ADDRESS_KEY)
        .count()
        .filter("count > 1")
        .select(*ADDRESS_KEY)
    )
    prefix_length = shiftright("blank", 1)
    suffix_start = shiftright(col("blank") + 1, 1) + 1
    patterns = (
        join_null_safe(normalized_names, multi_name_addresses, ADDRESS_KEY, "left_semi")
        .withColumn("blank", explode(sequence(lit(0), length("form") * 2)))
        .select(
            "node",
            _digest(
                *ADDRESS_KEY, left("form", prefix_length), substr("form", suffix_start)
            ).alias("pattern"),
        )
    )
    pattern_groups = patterns.groupBy("pattern").agg(
        F.min("node").alias("smallest"), count("*").alias("forms")
    )
    return patterns.join(pattern_groups.filter("forms > 1"), "pattern").select(
        "node", "smallest"
    )
