"""Tests that the skew-resistant operators return the same results as their standard equivalents."""

import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead

from tarebook.feed.drops import Drops
from tarebook.functions.sums import rounded_ratio
from tarebook.operators.components import connected_components
from tarebook.operators.concurrency import run_concurrently
from tarebook.operators.joins import join_null_safe, bloom_filter, anti_join_keys
from tarebook.operators.picks import format_row_sample, top_n_per_key
from tarebook.operators.quantiles import cumulative_counts, median
from tarebook.operators.windows import (
    Lead,
    Lag,
    RunningSum,
    with_window_measures,
    row_number,
)
from tarebook.session import configure
from tests.builders import assert_same_rows, collect_sorted_rows


def skewed_rows(spark):
    """Build a skewed DataFrame in which a third of the rows share a hot key and another third have a null key."""
    rng = random.Random(0)
    keys = [["hot", None, f"k{number % 50}"][number % 3] for number in range(4000)]
    rows = [
        (key, position, rng.randint(-9, 9), rng.choice([None, "a", "b"]))
        for position, key in enumerate(keys)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "key string, position int, amount int, label string",
    )


def test_window_measures_match_native_window_functions(finely_cut):
    df = skewed_rows(finely_cut)
    window = Window.partitionBy("key").orderBy("position")
    label = col("label")
    measures = dict(
        n=row_number(),
        so_far=RunningSum(col("amount")),
        before=Lag(label),
        after=Lead(label),
    )
    actual = with_window_measures(df, ["key"], ["position"], **measures)
    functions = [F.row_number(), F.sum("amount"), lag(label), lead(label)]
    expected = df.select("*", *(function.over(window) for function in functions))
    assert actual.inputFiles()
    assert_same_rows(actual.collect(), expected.collect())


def test_medians_from_counts_are_exact(finely_cut):
    df = skewed_rows(finely_cut)
    counts = cumulative_counts(df.groupBy("key", "amount").count(), ["key"], "amount")
    actual = counts.groupBy("key").agg(median("amount"))
    groups = df.groupBy("key").agg(collect_list("amount")).collect()
    assert dict(actual.collect()) == {
        key: statistics.median(amounts) for key, amounts in groups
    }


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_is_correct_below_and_above_window_group_limit_threshold(spark, count):
    df = skewed_rows(spark)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("position"))
    )
    assert collect_sorted_rows(
        top_n_per_key(df, ["key"], ["position"], count, "rank")
    ) == collect_sorted_rows(ranked.filter(f"rank <= {count}"))


@pytest.mark.parametrize("edges_per_shortcut", [1, 1000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, edges_per_shortcut
):
    chain = random.Random(0).sample(range(100), 100)
    star = [(999, leaf) for leaf in range(500, 900)]
    edges = [*zip(chain, chain[1:]), *star, (2000, 2000), (3000, 3001), (3001, 3000)]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), edges_per_shortcut
    )
    expected = {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(501, 900), 999], 500),
        3001: 3000,
    }
    assert_same_rows(actual.collect(), expected.items())


def test_ratios_round_half_to_even_only_on_exact_ties(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randint(-4000, 4000)), Decimal(rng.choice([-200, 8, 200, 400, 7])))
        for _ in range(500)
    ]
    pairs += [
        (Decimal("125000000.00001"), Decimal(10**9)),
        (Decimal("134999999.99999"), Decimal(10**9)),
    ]
    df = spark.createDataFrame(
        [*pairs, (Decimal(1), Decimal(0))], "a decimal(38,5), b decimal(38,5)"
    )
    for a, b, ratio in df.select("*", rounded_ratio(col("a"), col("b"))).collect():
        assert Fraction(ratio) == (round(Fraction(a) / Fraction(b), 2) if b else 0)


def test_run_concurrently_raises_after_other_tasks_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 100_000, 50)
    filtered = spark.range(100_000).filter(bloom_filter(keys, "id"))
    assert keys.exceptAll(filtered).isEmpty() and filtered.count() < 4000
    assert (
        anti_join_keys(
            spark.range(100_000).selectExpr("int(id) AS id"), keys, "id"
        ).count()
        == 98_000
    )


def test_truncated_row_sample_ends_with_total_count(spark):
    assert (
        format_row_sample(spark.range(30), "id", lambda row: str(row.id), 2)
        == "0\n1\n... 30 in all"
    )


def test_aqe_splits_skewed_join_partitions_when_broadcast_is_disabled(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.shuffle.partitions", 40)
    rows = session.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS drop_id", "id AS row_no"
    )
    files = session.range(1000).selectExpr(
        "id AS drop_id", "string(id) AS tenant", "id AS modified_at"
    )
    for joined in (
        Drops(files, rows).body_with_origin(),
        join_null_safe(rows, rows.groupBy("drop_id").count(), ["drop_id"]),
    ):
        aggregated = joined.groupBy("drop_id").sum("row_no")
        aggregated.collect()
        assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()
