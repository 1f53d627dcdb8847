"""Imputation of a weighing's missing report inputs: product group, hazard class and recovery rates.

Each model trains on the labelled weighings before a cut-off date and scores all others, so later
labelled rows serve as a holdout set. Weighings with identical features are first aggregated into one
weighted example, so training iterates over far fewer rows than the history has. The regressions use
feature hashing, so their size doesn't depend on the data. Product groups are free text, so that
model is stored as a table of counts. Rows with null or unseen values are never dropped.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from tarebook.columns import EVENT_KEY
from tarebook.functions import waste
from tarebook.operators.joins import join_null_safe
from tarebook.operators.tasks import repartition_for_io
from tarebook.storage.scratch import materialize

FEATURE_WIDTH = 1 << 15
ITERATIONS = 25

# Naive Bayes additive smoothing constant, and the weight reserved in each group for unseen values.
_SMOOTHING, _UNSEEN_WEIGHT = 0.01, 64
_FEATURE_KEY = ["clue_no", "value"]


class _TrainPredictSplit:
    """A split of the history into training and prediction rows with the same feature columns."""

    def __init__(
        self,
        history: DataFrame,
        is_labelled: Column,
        train_before: date,
        features: list[Column],
    ) -> None:
        self._clues = {
            f"clue_{index}": feature for index, feature in enumerate(features)
        }
        self._hasher = FeatureHasher(
            inputCols=list(self._clues), outputCol="features", numFeatures=FEATURE_WIDTH
        )
        self._rows = history.withColumns(self._clues)
        self._trains = (
            is_labelled & (col("pvm") < lit(train_before.isoformat()).cast("date"))
        ).eqNullSafe(True)

    def tallies(self, label_cols: list[Column], agg_exprs: list[Column]) -> DataFrame:
        """Aggregate the training rows by features and labels, with the row count as ``weight``."""
        grouped = self._rows.filter(self._trains).groupBy(*self._clues, *label_cols)
        return materialize(grouped.agg(count("*").alias("weight"), *agg_exprs))

    def examples(self, label_cols: list[Column], agg_exprs: list[Column]) -> DataFrame:
        """Return the result of :meth:`tallies` with a hashed ``features`` vector."""
        return self._hasher.transform(self.tallies(label_cols, agg_exprs))

    @property
    def clues(self) -> Column:
        return array(*self._clues)

    @property
    def others(self) -> DataFrame:
        return self._hasher.transform(self._rows.filter(~self._trains))


def suggest_product_groups(history: DataFrame, train_before: date) -> DataFrame:
    """Predict a product group and confidence for each weighing outside the training set, using naive Bayes."""
    label = nullif(waste.normalized_product_group(), lit(""))
    rate_buckets = concat_ws(
        "/", floor(col("materiaalihyotyaste") / 10), floor(col("energiahyotyaste") / 10)
    )
    features = [
        *_item_features(),
        waste.waste_code(),
        col("kasittelytapa"),
        rate_buckets,
    ]
    split = _TrainPredictSplit(history, label.isNotNull(), train_before, features)
    train_counts = split.tallies([label.alias("product_group")], []).withColumn(
        "clues", split.clues
    )
    to_score = split.others.select(
        *EVENT_KEY, label.alias("actual_group"), split.clues.alias("clues")
    )
    predictions = _predict_naive_bayes(
        train_counts, materialize(to_score.select("clues").distinct()), len(features)
    )
    return join_null_safe(to_score, materialize(predictions), ["clues"], "left").drop(
        "clues"
    )


def _predict_naive_bayes(
    train_counts: DataFrame, inputs: DataFrame, num_features: int
) -> DataFrame:
    """Compute ``predicted_group`` and ``confidence`` over all groups for each distinct feature array, using only joins.

    Each input's features (``clues``) are sorted by how many groups their value occurs with, descending, and every
    prefix is scored with the remaining features treated as unseen. Adding a feature affects only the groups seen
    with its value, and only increases their scores. So the best score over all prefixes is the global maximum, and
    the gains add up to the total over all groups. Inputs share the work for common prefixes, which cost the most.

    Feature 0 is constant across rows. Its counts are the group sizes, and it is every input's first prefix.
    """
    exploded_features = posexplode(array_prepend("clues", "")).alias(*_FEATURE_KEY)
    counts = train_counts.select(exploded_features, "product_group", "weight").groupBy(
        *_FEATURE_KEY, "product_group"
    )
    counts = materialize(counts.agg(F.sum("weight").alias("weight")))
    seen_features = join_null_safe(
        inputs.select("clues", exploded_features),
        counts.groupBy(*_FEATURE_KEY).count(),
        _FEATURE_KEY,
    )
    sorted_by_fanout = sort_array(
        collect_list(struct((-col("count")).alias("narrowness"), *_FEATURE_KEY))
    )
    prefix_array = transform("chain", lambda _, index: F.slice("chain", 1, index + 1))
    sequences = seen_features.groupBy("clues").agg(sorted_by_fanout.alias("chain"))
    prefixes = materialize(
        sequences.select("clues", explode(prefix_array).alias("step"))
    )
    return (
        join_null_safe(
            prefixes,
            _score_feature_prefixes(
                prefixes.select("step").distinct(), counts, num_features
            ),
            ["step"],
        )
        .groupBy("clues")
        .agg(F.min("best").alias("best"), _deterministic_sum("gain").alias("total"))
        .select(
            "clues",
            col("best.product_group").alias("predicted_group"),
            # Cap at 1: with a single group, rounding can leave the sum of its gains just below its score.
            least(-col("best.loss") / col("total"), lit(1.0)).alias("confidence"),
        )
    )


def _score_feature_prefixes(
    prefixes: DataFrame, counts: DataFrame, num_features: int
) -> DataFrame:
    """Return the ``best`` group and total ``gain`` per prefix (``step``), over groups seen with its last feature."""
    last_features = repartition_for_io(prefixes).select(
        "step", inline(F.slice("step", -1, 1))
    )
    affected_groups = join_null_safe(last_features, counts, _FEATURE_KEY).select(
        "step", "product_group"
    )
    prefix_counts = join_null_safe(
        affected_groups.select("*", inline("step")),
        counts,
        [*_FEATURE_KEY, "product_group"],
    )
    weights_by_feature = map_from_entries(collect_list(struct("clue_no", "weight")))

    def get_weight(feature_index: Column | int) -> Column:
        return zeroifnull(try_element_at("weights", lit(feature_index)))

    score = get_weight(0).cast("double")
    last_index = element_at("step", -1)["clue_no"]
    for feature_index in range(1, num_features + 1):
        score = (
            score
            * (get_weight(feature_index) + _SMOOTHING)
            / (get_weight(0) + _UNSEEN_WEIGHT)
        )
    gain = score * when(last_index == 0, 1.0).otherwise(
        get_weight(last_index) / (get_weight(last_index) + _SMOOTHING)
    )
    # Sum gains with the same exponent as integer multiples of their ULP, so the result is independent of row order.
    ulp = F.pow(2.0, floor(log2("gain")) - 52)
    exact_sum = F.sum(
        (col("gain") / col("unit")).cast("long").cast("decimal(38, 0)")
    ).cast("double")
    return (
        prefix_counts.groupBy("step", "product_group")
        .agg(weights_by_feature.alias("weights"))
        .select(
            "step",
            struct((-score).alias("loss"), "product_group").alias("best"),
            gain.alias("gain"),
        )
        .withColumn("unit", ulp)
        .groupBy("step", "unit")
        .agg(F.min("best").alias("best"), (exact_sum * col("unit")).alias("gain"))
        .groupBy("step")
        .agg(F.min("best").alias("best"), _deterministic_sum("gain").alias("gain"))
    )


def _deterministic_sum(col_name: str) -> Column:
    """Sum a small group of doubles in sorted order, so the result is bit-identical under any partitioning."""
    return aggregate(
        sort_array(collect_list(col_name)), lit(0.0), lambda acc, x: acc + x
    )


def estimate_hazard(history: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability that each weighing outside the training set is hazardous, using logistic regression."""
    label = when(waste.waste_code().isNotNull(), waste.is_hazardous())
    split = _TrainPredictSplit(
        history,
        label.isNotNull(),
        train_before,
        [*_item_features(), *_treatment_features()],
    )
    examples = split.examples([label.cast("double").alias("label")], [])

    scored = split.others
    probability = _null_prediction()
    if not examples.isEmpty():
        regression = LogisticRegression(
            weightCol="weight", maxIter=ITERATIONS, regParam=1e-4, standardization=False
        )
        scored = regression.fit(examples).transform(scored)
        probability = _class_probabilities()[1]
    return scored.select(
        *EVENT_KEY,
        label.alias("actual_hazardous"),
        probability.alias("hazard_probability"),
    )


def estimate_recovery_rates(history: DataFrame, train_before: date) -> DataFrame:
    """Predict material and energy recovery rates for each weighing outside the training set, using linear regression.

    Training uses only valid rates (non-negative, summing to at most 100). Predictions are clamped to the same range.
    """
    material = col("materiaalihyotyaste")
    energy = col("energiahyotyaste")
    is_labelled = (
        (material >= 0) & (energy >= 0) & (material + energy <= 100)
    ).eqNullSafe(True)
    split = _TrainPredictSplit(
        history,
        is_labelled,
        train_before,
        [*_item_features(), *_treatment_features(), waste.waste_code()],
    )
    examples = split.examples(
        [], [avg(material).alias("material"), avg(energy).alias("energy")]
    )

    scored = split.others
    estimates = dict.fromkeys(["material", "energy"], _null_prediction())
    if not examples.isEmpty():
        regression = LinearRegression(
            weightCol="weight", maxIter=ITERATIONS, regParam=1.0
        )
        remaining_pct = lit(100.0)
        for rate in estimates:
            scored = (
                regression.setLabelCol(rate)
                .setPredictionCol(f"raw_{rate}")
                .fit(examples)
                .transform(scored)
            )
            estimates[rate] = least(greatest(f"raw_{rate}", lit(0.0)), remaining_pct)
            remaining_pct -= estimates[rate]
    return scored.select(
        *EVENT_KEY,
        is_labelled.alias("labelled"),
        material.alias("actual_material"),
        energy.alias("actual_energy"),
        *(estimate.alias(f"predicted_{rate}") for rate, estimate in estimates.items()),
    )


def _null_prediction() -> Column:
    """Return the fallback prediction for an empty training set."""
    return lit(None).cast("double")


def _class_probabilities() -> Column:
    return vector_to_array(col("probability"))


def _item_features() -> list[Column]:
    """Return the raw item name and its lower-cased leading words, without the container size."""
    return [col("nimike"), trim(regexp_extract(lower("nimike"), r"\A[^\d,]*", 0))]


def _treatment_features() -> list[Column]:
    group = waste.normalized_product_group()
    method = col("kasittelytapa")
    receiver = col("vopkoodi")
    return [
        group,
        method,
        concat(group, lit("/"), method),
        concat(group, lit("/"), receiver),
    ]
