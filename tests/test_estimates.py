"""Tests for sketch and sampling error bounds, and for model accuracy against baselines on held-out rows."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tarebook.history.weights import draw_assurance_sample
from tarebook.models import gaps
from tarebook.models.forecast import forecast_tonnage
from tarebook.models.segments import segment_by_waste_mix
from tarebook.queries import audits, estimates, feed
from tarebook.queries.sql import expand_sql_references
from tarebook.sources.tables import Tables
from tests.awkward import generate_edge_case_drops
from tests.builders import connect_duckdb, collect_sorted_rows, stored, write_tables
from tests.learnable import generate_learnable_history

KEY_COLUMNS = ["tenant", "tapahtumaid"]


@pytest.fixture(scope="module", params=["built", "sf0.001", "sf0.01"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "built":
        drops = generate_edge_case_drops(random.Random(0))
        return write_tables(
            tmp_path_factory.mktemp("learnable"),
            drops=drops,
            history=generate_learnable_history(),
        )
    return str(data_dir / request.param)


def load_history(folder):
    history = connect_duckdb(folder).sql("FROM weighing_history").df()
    return history.assign(
        early=history.pvm < "2024-07-01",
        group=history.tuoteryhma.str.strip(" ").str.upper(),
    )


def validate_and_join_estimates(estimates_df, history, train_mask):
    """Join estimates to the history, asserting a one-to-one match with the non-training rows."""
    joined = estimates_df.toPandas().merge(
        history[~train_mask],
        on=KEY_COLUMNS,
        how="outer",
        validate="1:1",
        indicator="side",
    )
    assert set(joined.side) == {"both"}
    return joined


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    reference_sql = """WITH @backlog, @cells, @typed_rows
        SELECT tenant, date_trunc('month', modified_at)::DATE, count(*), count(DISTINCT tapahtumaid),
            count(DISTINCT asiakasnro)
        FROM typed_rows GROUP BY GROUPING SETS (1, 2, ())"""
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(folder)
        .sql(expand_sql_references(reference_sql))
        .fetchall()
    }
    for level, *group, records, events, customers in feed.approx_feed_cardinalities(
        spark, folder
    ).collect():
        true_records, *true_counts = exact.pop(tuple(group))
        assert (level, records) == (
            "tenant" if group[0] else "month" if group[1] else "all",
            true_records,
        )
        assert [events, customers] == pytest.approx(true_counts, rel=0.03, abs=2)
    assert not exact


def test_approx_frequent_flows_finds_all_heavy_hitters(spark, folder):
    reference_sql = """WITH @backlog, @cells, @typed_rows
        SELECT (ewckoodi, vopkoodi), count(*) FROM typed_rows WHERE ewckoodi || vopkoodi IS NOT NULL GROUP BY ALL"""
    exact = dict(
        connect_duckdb(folder).sql(expand_sql_references(reference_sql)).fetchall()
    )
    total_records = sum(exact.values())
    actual = {
        row[:2]: row for row in feed.approx_frequent_flows(spark, folder).collect()
    }
    assert (
        actual.keys()
        >= {flow for flow, count in exact.items() if count >= 0.01 * total_records}
        != set()
    )
    for flow, row in actual.items():
        assert (
            row.total_records == total_records and exact[flow] >= 0.008 * total_records
        )
        assert abs(row.estimated_records - exact[flow]) <= 0.002 * total_records


def test_approx_quantiles_are_within_rank_error(spark, folder):
    reference_sql = """SELECT (tuoteryhma, coalesce(contains(ewckoodi, '*'), false)), list(paino::DOUBLE ORDER BY paino)
        FROM weighing_history WHERE paino > 0 GROUP BY ALL"""
    groups = dict(connect_duckdb(folder).sql(reference_sql).fetchall())
    for row in audits.approx_weight_quantiles(spark, folder).collect():
        weights = groups.pop(row[:2])
        assert (row.weighings, row.min_tonnes, row.max_tonnes) == (
            len(weights),
            weights[0],
            weights[-1],
        )
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(weights, value) + 1
            max_rank = bisect_right(weights, value)
            tolerance = 0.002 * len(weights) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(weights)
                <= max_rank + tolerance
            )
    assert not groups


def test_stratified_sample_is_complete_uniform_and_deterministic(spark, folder):
    history = load_history(folder)
    strata = history.groupby(
        ["tenant", history.ewckoodi.str.contains("*", regex=False, na=False)]
    ).id
    history = history.assign(
        rows=strata.transform("size"),
        lower=strata.rank() <= strata.transform("size") // 2,
    )
    sample = audits.sample_for_assurance(spark, folder)
    joined = sample.toPandas().merge(history, on=KEY_COLUMNS, validate="1:1")

    assert len(joined) == strata.size().clip(upper=25).sum()
    assert (
        joined.stratum_rows == joined.rows
    ).all() and joined.sample_weight.sum() == pytest.approx(len(history))
    assert abs(
        joined.lower.sum() - (joined.rows // 2 / joined.rows).sum()
    ) < 2 * math.sqrt(len(joined))
    shuffled = Tables(spark, folder).history.repartition(5, "paino")
    assert (
        collect_sorted_rows(draw_assurance_sample(shuffled))
        == collect_sorted_rows(sample)
        != collect_sorted_rows(draw_assurance_sample(shuffled, seed=1))
    )


def test_product_group_accuracy_meets_per_item_mode_baseline(spark, folder):
    history = load_history(folder)
    train_mask = history.early & (history.group.fillna("") != "")
    mode_by_item = (
        history[train_mask]
        .groupby("nimike")
        .group.agg(lambda groups: groups.mode().min())
    )
    rows = validate_and_join_estimates(
        estimates.learn_product_group(spark, folder), history, train_mask
    )
    assert (
        rows.confidence.between(0, 1).all()
        and rows.predicted_group.isin(history[train_mask].group).all()
    )

    held_out = rows.dropna(subset="actual_group")
    baseline = held_out.nimike.map(mode_by_item).fillna(
        history[train_mask].group.mode().min()
    )
    assert (held_out.predicted_group == held_out.group).mean() >= (
        baseline == held_out.group
    ).mean()


def predict_with_reference_naive_bayes(examples, cases):
    """Yield the naive Bayes group and confidence for each (item, code, method) case.

    Training examples are (item, code, method, group) tuples.
    """

    def extract_features(item, code, method):
        return enumerate([item, item, code, method, "no rates"])

    class_counts = Counter(group for *_, group in examples)
    feature_counts = Counter(
        (feature, group)
        for *case, group in examples
        for feature in extract_features(*case)
    )
    for case in cases:
        scores = dict(sorted(class_counts.items()))
        for group, class_count in class_counts.items():
            for feature in extract_features(*case):
                scores[group] = (
                    scores[group]
                    * (feature_counts[feature, group] + 0.01)
                    / (class_count + 64)
                )
        best_group = max(scores, key=scores.get)
        yield best_group, scores[best_group] / sum(scores.values())


@pytest.mark.parametrize("groups", ["one for each pair of clues", "uneven"])
def test_product_groups_match_reference_naive_bayes(make_tables, groups):
    rng = random.Random(5)
    items = list("abcdefghijklmnopqrst")
    codes = [str(200100 + n) for n in range(20)]
    examples = [
        (item, code, None, item.upper() + code) for item in items for code in codes
    ]
    cases = [example[:3] for example in examples] + [
        ("new", None, "new"),
        ("a", "999999", "R1"),
        (None, None, None),
    ]
    if groups == "uneven":
        values = [[*items, None], [*codes, None], ["R1", "D1", None]]
        examples = [
            (*map(rng.choice, values), f"G{int(rng.expovariate(0.05))}")
            for _ in range(1500)
        ]
    history = [
        stored(
            "a",
            n,
            f"known {n}",
            nimike=item,
            ewckoodi=code,
            kasittelytapa=method,
            tuoteryhma=group,
        )
        for n, (item, code, method, group) in enumerate(examples)
    ] + [
        stored(
            "b",
            n,
            f"{n:03}",
            nimike=item,
            ewckoodi=code,
            kasittelytapa=method,
            pvm=None,
        )
        for n, (item, code, method) in enumerate(cases)
    ]
    actual = sorted(
        gaps.suggest_product_groups(
            make_tables(history=history).history, estimates.TRAIN_BEFORE
        ).collect()
    )
    expected_groups, expected_confidences = zip(
        *predict_with_reference_naive_bayes(examples, cases)
    )
    assert (
        sum(
            row.predicted_group != group
            for row, group in zip(actual, expected_groups, strict=True)
        )
        == 0
    )
    assert [row.confidence for row in actual] == pytest.approx(
        expected_confidences, rel=1e-9
    )


def test_hazard_probabilities_halve_base_rate_brier_score(spark, folder):
    history = load_history(folder)
    history["label"] = history.ewckoodi.str.contains("*", regex=False, na=False)
    train_mask = history.early & history.ewckoodi.str.replace(
        "[ *]", "", regex=True
    ).str.fullmatch("[0-9]{6}", na=False)
    rows = validate_and_join_estimates(
        estimates.learn_hazard_flag(spark, folder), history, train_mask
    )
    assert rows.hazard_probability.between(0, 1).all()

    held_out = rows.dropna(subset="actual_hazardous")
    baseline_brier_score = (
        (history[train_mask].label.mean() - held_out.label) ** 2
    ).mean()
    assert (
        (held_out.hazard_probability - held_out.label) ** 2
    ).mean() <= baseline_brier_score / 2


def test_recovery_rates_halve_mean_baseline_mae(spark, folder):
    history = load_history(folder).rename(
        columns={"materiaalihyotyaste": "material", "energiahyotyaste": "energy"}
    )
    train_mask = history.eval(
        "early and material >= 0 and energy >= 0 and material + energy < 100.001"
    )
    rows = validate_and_join_estimates(
        estimates.learn_recovery_rates(spark, folder), history, train_mask
    )
    assert (rows.predicted_material + rows.predicted_energy <= 100).all()

    held_out = rows[rows.labelled]
    for rate in ("material", "energy"):
        assert (rows[f"predicted_{rate}"] >= 0).all()
        baseline_mae = (history[train_mask][rate].mean() - held_out[rate]).abs().mean()
        assert (
            held_out[f"predicted_{rate}"] - held_out[rate]
        ).abs().mean() <= baseline_mae / 2


@pytest.mark.parametrize(
    ("model", "label", "other_value"),
    [
        (gaps.suggest_product_groups, "tuoteryhma", "NEW"),
        (gaps.estimate_hazard, "ewckoodi", "999999*"),
        (gaps.estimate_recovery_rates, "energiahyotyaste", 1),
    ],
)
def test_no_label_leakage_from_scored_rows(make_tables, model, label, other_value):
    history = make_tables(history=generate_learnable_history(300)).history
    relabelled = history.withColumn(
        label, when(col("pvm") < "2024-07-01", col(label)).otherwise(other_value)
    )
    original_predictions, relabelled_predictions = (
        {row[:2]: row[-1] for row in model(df, estimates.TRAIN_BEFORE).collect()}
        for df in (history, relabelled)
    )
    assert original_predictions == relabelled_predictions


@pytest.mark.parametrize("examples", [0, 1])
def test_models_handle_zero_or_one_training_row(spark, make_tables, examples):
    labels = dict(
        tuoteryhma="bio ",
        ewckoodi="200108",
        materiaalihyotyaste="70",
        energiahyotyaste="30",
    )
    history = [stored("a", 1, "blank", pvm=None)] + [
        stored("a", 2, "known", **labels)
    ] * examples
    folder = make_tables(history=history).folder
    actual = [
        *estimates.learn_product_group(spark, folder).first()[-2:],
        estimates.learn_hazard_flag(spark, folder).first()[-1],
        *estimates.learn_recovery_rates(spark, folder).first()[-2:],
    ]
    assert actual == (["BIO", 1, 0, 70, 30] if examples else [None] * 5)


def test_forecasts_are_no_worse_than_seasonal_naive_baseline(spark, folder):
    reference_sql = """SELECT (tenant, date_trunc('month', pvm)::DATE), sum(paino)::DOUBLE FROM weighing_history
        WHERE paino > 0 AND year(pvm) BETWEEN 2022 AND 2024 GROUP BY ALL"""
    tonnes = dict(connect_duckdb(folder).sql(reference_sql).fetchall())
    rows = estimates.forecast_monthly_tonnage(spark, folder).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 24 * len({name for name, _ in tonnes})
    )

    error = baseline_error = 0
    for name, month, actual, forecast in rows:
        assert 0 <= forecast < math.inf and actual == (
            tonnes.get((name, month), 0) if month.year == 2024 else None
        )
        if month.year == 2024:
            error += abs(forecast - actual)
            baseline_error += abs(
                tonnes.get((name, month.replace(year=2023)), 0) - actual
            )
    assert error <= baseline_error


def test_backtest_has_no_leakage_from_forecast_year(spark, sample_dir):
    history = Tables(spark, sample_dir).history
    inflated = history.withColumn(
        "paino", expr("paino * if(year(pvm) = 2024, month(pvm), 1)")
    )
    original_forecasts, inflated_forecasts = (
        {
            row[:2]: row.forecast_tonnes
            for row in forecast_tonnage(df, 2022, [2024, 2025]).collect()
        }
        for df in (history, inflated)
    )
    changed_years = {
        month.year
        for (name, month), value in original_forecasts.items()
        if not math.isclose(value, inflated_forecasts[name, month])
    }
    assert changed_years == {2025}


def test_segments_have_low_inertia_and_converge(spark, folder):
    site_key = ["tenant", "asiakasnro"]
    profiles = (
        load_history(folder)
        .groupby(site_key)
        .group.value_counts(normalize=True)
        .unstack(fill_value=0)
    )
    sites = (
        estimates.segment_sites(spark, folder)
        .toPandas()
        .set_index(site_key)
        .sort_index()
    )
    assert sites.index.equals(profiles.index) and set(sites.segment) == {
        1,
        2,
        3,
        4,
        5,
        6,
    }

    centroids = profiles.groupby(sites.segment).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(sites)), sites.segment - 1]
    assert np.allclose(assigned_distances, sites.squared_distance)
    assert (
        assigned_distances.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95


@pytest.mark.parametrize("distinct", [0, 1, 4])
def test_few_distinct_profiles_get_a_segment_each(spark, make_tables, distinct):
    history = [
        stored("a", n, f"e{n}", asiakasnro=str(n), tuoteryhma=f"g{n % distinct}")
        for n in range(3 * distinct)
    ]
    sites = estimates.segment_sites(
        spark, make_tables(history=history).folder
    ).collect()
    assert sorted(row.segment for row in sites) == sorted(
        list(range(1, distinct + 1)) * 3
    )
    assert all(row.squared_distance == 0 for row in sites)


def test_models_handle_high_cardinality_product_groups(spark):
    history = spark.range(40_000).selectExpr(
        "'a' AS tenant",
        "string(id) AS tapahtumaid",
        "string(id % 12) AS asiakasnro",
        "concat('G', id % 20000) AS tuoteryhma",
        "concat('item ', id % 20000) AS nimike",
        "if(id < 20000, DATE '2024-01-01', DATE '2024-12-01') AS pvm",
        "'' AS ewckoodi",
        "'' AS kasittelytapa",
        "0 AS materiaalihyotyaste",
        "0 AS energiahyotyaste",
    )
    predictions = gaps.suggest_product_groups(history, estimates.TRAIN_BEFORE)
    assert predictions.where("predicted_group = actual_group").count() == 20_000

    dominant_groups_df = history.withColumn(
        "tuoteryhma", expr("string(int(asiakasnro) % 6)")
    )
    segments = dict(
        collect_sorted_rows(
            segment_by_waste_mix(history.union(dominant_groups_df)),
            "asiakasnro",
            "segment",
        )
    )
    assert sorted(segments[str(site)] for site in range(6)) == [1, 2, 3, 4, 5, 6]
    assert all(segments[str(site)] == segments[str(site + 6)] for site in range(6))
