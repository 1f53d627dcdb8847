"""Peer groups of customer sites with a similar mix of product groups, by k-means."""

from functools import partial
from itertools import batched

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tarebook.functions import waste
from tarebook.operators.concurrency import run_concurrently
from tarebook.operators.joins import join_null_safe
from tarebook.operators.windows import with_window_measures, row_number
from tarebook.storage.scratch import materialize

NUM_SEGMENTS = 6
SITE_KEY = ["tenant", "asiakasnro"]

_MIN_KMEANS_RUNS = 3
_MAX_KMEANS_RUNS = 12


def segment_by_waste_mix(
    history: DataFrame, segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Each site's ``segment``, and its squared distance from the mean profile of that segment.

    A site's profile holds each product group's share of its weighings. Groups are free text and may be
    any number, so profiles are sparse and no list of groups is ever gathered.
    """
    shares = _shares(history)
    assigned = materialize(
        _assign_segments(_build_site_profiles(shares), segments, seed).select(
            *SITE_KEY, "segment"
        )
    )
    members = shares.join(assigned, SITE_KEY)
    sums = members.groupBy("segment", "group_no").agg(F.sum("share").alias("sum"))
    sized = join_null_safe(sums, assigned.groupBy("segment").count(), ["segment"])
    means = materialize(
        sized.select("segment", "group_no", (col("sum") / col("count")).alias("mean"))
    )

    # A group that a site lacks adds its squared mean. So all start from the sum of those, and correct their own.
    own, mean = col("share"), col("mean")
    corrections = (
        join_null_safe(members, means, ["segment", "group_no"])
        .groupBy(*SITE_KEY, "weighings", "segment")
        .agg(F.sum(own * (own - 2 * mean)).alias("correction"))
    )
    starts = means.groupBy("segment").agg(F.sum(mean * mean).alias("start"))
    distance = greatest(col("start") + col("correction"), lit(0.0)).alias(
        "squared_distance"
    )
    return join_null_safe(corrections, starts, ["segment"]).select(
        *SITE_KEY, "weighings", "segment", distance
    )


def _shares(history: DataFrame) -> DataFrame:
    """One row per site and product group that it has. The groups are numbered from 1."""
    counts = materialize(
        history.dropna(subset=["asiakasnro", "tuoteryhma"])
        .groupBy(*SITE_KEY, waste.normalized_product_group().alias("product_group"))
        .count()
    )
    groups = counts.select("product_group", lit(True).alias("all")).distinct()
    numbered = join_null_safe(
        counts,
        with_window_measures(groups, ["all"], ["product_group"], group_no=row_number()),
        ["product_group"],
    )
    sized = join_null_safe(
        numbered,
        counts.groupBy(*SITE_KEY).agg(F.sum("count").alias("weighings")),
        SITE_KEY,
    )
    return materialize(
        sized.selectExpr(
            *SITE_KEY, "weighings", "group_no", "count / weighings AS share"
        )
    )


def _build_site_profiles(shares: DataFrame) -> DataFrame:
    """Each site's ``profile``, and the same as a sparse vector. JSON is SQL's only way to spell one of those."""
    width = (shares.agg(F.max("group_no")).first()[0] or 0) + 1
    sites = shares.groupBy(*SITE_KEY).agg(
        sort_array(collect_list(struct("group_no", "share"))).alias("profile")
    )
    sparse = expr(
        f"struct(0 AS type, {width} AS size, profile.group_no AS indices, profile.share AS values)"
    )
    vector = from_json(
        to_json(struct(sparse.alias("vector"))), StructType().add("vector", VectorUDT())
    )
    return materialize(sites.withColumn("features", vector["vector"]))


def _assign_segments(sites: DataFrame, segments: int, seed: int) -> DataFrame:
    """Number the sites' segments from 1.

    K-means can settle poorly or leave a segment empty, so the best full result of a few starts is taken.
    """
    wanted = min(segments, sites.select("profile").distinct().count())
    if wanted < 2:
        return sites.withColumn("segment", lit(1))
    k_means = partial(KMeans, k=wanted, initSteps=wanted - 1, maxIter=100)
    for seeds in batched(range(seed, seed + _MAX_KMEANS_RUNS), _MIN_KMEANS_RUNS):
        models = run_concurrently(
            sites.sparkSession,
            *(partial(k_means(seed=start).fit, sites) for start in seeds),
        )
        if full := [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == wanted
        ]:
            best = min(full, key=lambda model: model.summary.trainingCost)
            return best.transform(sites).select(
                *sites.columns, (col("prediction") + 1).alias("segment")
            )
    raise RuntimeError(
        f"K-means found no {wanted} non-empty segments in {_MAX_KMEANS_RUNS} starts"
    )
