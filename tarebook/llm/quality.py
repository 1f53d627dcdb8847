"""Quality filters that compare a document's histograms with reference distributions for its language.

Each document has two histograms: one of character classes, and one of the language's most common words,
binned by rank, with a final bin for all other words. Their Jensen-Shannon distances (base 2, so 0 to 1) to
the nearest reference detect all-caps text, symbol noise, numeric tables and keyword lists. Short texts have
higher variance, so thresholds widen by the expected sampling noise, and a rule is skipped below a minimum length.
"""

import json
import string
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    rint,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from tarebook.llm import arrays
from tarebook.llm.simhash import find_near_duplicate_groups
from tarebook.llm.texts import (
    Words,
    iter_batch_slices,
    to_utf8_bytes,
    with_text_metrics,
)
from tarebook.operators.joins import join_null_safe, bloom_filter
from tarebook.operators.picks import top_n_per_key
from tarebook.operators.schema import require_columns
from tarebook.operators.tasks import Batches
from tarebook.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COMMON_WORDS = 16
MIN_REFERENCE_WORDS = 2000
# Every document is also compared with the major languages (100 at most): those with at least this share of documents.
MAJOR_SHARE = 0.01

SYMBOLS = "#*$%&|<>"
CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "stop",
    "symbol",
    "punctuation",
    "other",
)

_REPEAT_WINDOW = 3
_SHARE_SCALE = 1000
# Weights are converted to fixed-point integers, which sum exactly and shuffle fewer bytes than floats.
_WEIGHT_SCALE = 1_000_000
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum distance from the reference for a histogram of at least ``min_length`` characters or words."""

    distance: float
    min_length: int
    noise_factor: float = 2.0

    def excess(
        self, distances: np.ndarray, lengths: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return each distance divided by the noise-adjusted threshold, or 0 for texts below ``min_length``."""
        sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(lengths, 1))
        return (
            distances
            / np.sqrt(self.distance**2 + self.noise_factor * sampling_noise)
            * (lengths >= self.min_length)
        )


CLASS_THRESHOLD = DistanceThreshold(0.28, min_length=100)
WORD_THRESHOLD = DistanceThreshold(0.22, min_length=MIN_WORDS)


def fit_references(
    docs: DataFrame,
    common_words: int = COMMON_WORDS,
    min_words: int = MIN_REFERENCE_WORDS,
) -> DataFrame:
    """Fit and materialize one reference row per ``lang`` from the documents that pass the base rules.

    Texts are weighted equally regardless of length, and each group of exact or near duplicates counts as one
    text. Otherwise one huge page, or one crawled a million times, would dominate its language's reference.
    ``class_shares`` are medians across texts, which makes them robust to outliers.
    ``words`` lists the most common words and ``word_shares`` their mean relative frequencies. A null ``lang``
    is treated as a separate language. Languages with fewer than ``min_words`` words get no reference.
    """
    require_columns(docs, ["text", "lang"], "Fitting language references")
    weighted_docs = _with_duplicate_weights(
        docs.select("text", _language(docs).alias("lang"))
    ).withColumn("text", to_utf8_bytes("text"))
    partial_stats = weighted_docs.mapInArrow(
        _aggregate_language_stats,
        "lang string, word string, class int, share int, weight double, n_words double",
    )
    scaled_weight_sum = F.sum(rint(col("weight") * _WEIGHT_SCALE).cast("long")).alias(
        "steps"
    )
    totals = materialize(
        partial_stats.groupBy("lang", "word", "class", "share").agg(
            scaled_weight_sum, F.sum("n_words").alias("n_words")
        )
    )
    median = (expr("percentile(share, 0.5, steps)") / _SHARE_SCALE).alias("share")
    class_stats = (
        totals.filter("class IS NOT NULL")
        .groupBy("lang", "class")
        .agg(
            median,
            (F.sum("steps") / _WEIGHT_SCALE).alias("n_docs"),
            F.round(F.sum("n_words")).alias("n_words"),
        )
        .filter(col("n_words") >= min_words)
        .groupBy("lang")
        .agg(
            F.max("n_docs").alias("n_docs"),
            _collect_sorted("class", "share").alias("class_shares"),
        )
    )
    top_words = (
        top_n_per_key(
            totals.filter("word != ''"),
            ["lang"],
            [desc("steps"), "word"],
            common_words,
            "place",
        )
        .groupBy("lang")
        .agg(
            _collect_sorted("place", "word").alias("words"),
            _collect_sorted("place", "steps").alias("steps"),
        )
    )
    word_shares = transform(
        "steps", lambda total: total / _WEIGHT_SCALE / col("n_docs")
    )
    return materialize(
        join_null_safe(class_stats, top_words, ["lang"])
        .withColumn("word_shares", word_shares)
        .drop("steps")
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    class_limit: DistanceThreshold = CLASS_THRESHOLD,
    word_limit: DistanceThreshold = WORD_THRESHOLD,
) -> DataFrame:
    """Add count, distance and pass/fail columns, replacing existing columns of the same names.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are raw counts.
    ``base_failed`` flags texts with under 50 words, or with over half of them in repeated trigrams. ``kept``
    also requires a match with the reference for the row's ``lang`` or for a major language: the two distances,
    each divided by its threshold, must lie within the unit circle.
    ``class_distance`` and ``word_distance`` are the distances to the nearest reference, or null if there is none.

    A null text is treated as empty and fails. Rows with a null ``lang`` are compared with the major languages.
    Rows whose language has no reference are too, but on character classes only. Each row is evaluated
    independently, on its full text.
    """
    require_columns(docs, ["text", "lang"], "Judging quality")
    reference_json = to_json(struct("class_shares", "words", "word_shares"))
    total_docs = references.agg(F.sum("n_docs")).first()[0] or 0
    major_references = [
        row[0]
        for row in references.filter(col("n_docs") >= MAJOR_SHARE * total_docs)
        .select(reference_json)
        .collect()
    ]
    reference_lookup = references.select(
        col("lang").alias("reference_lang"), reference_json.alias("own_reference")
    )
    joined = docs.join(
        reference_lookup, _language(docs) == reference_lookup["reference_lang"], "left"
    )

    def compute_metrics(
        texts: list[bytes], langs: list[str], row_references: list[str | None]
    ) -> dict:
        return _evaluate_batch(
            _TextBatchStats(texts),
            langs,
            row_references,
            sorted(major_references),
            class_limit,
            word_limit,
        )

    evaluated = with_text_metrics(
        joined,
        compute_metrics,
        _RESULT_SCHEMA,
        to_utf8_bytes("text"),
        _language(docs),
        reference_lookup["own_reference"],
    )
    return evaluated.drop(
        reference_lookup["reference_lang"], reference_lookup["own_reference"]
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Fit references on ``docs`` and return the rows that pass the quality rules, unchanged."""
    packed = docs.select("text", "lang", struct("*").alias("row"))
    return evaluate_quality(packed, fit_references(docs)).filter("kept").select("row.*")


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance between each row's histogram and the reference."""
    observed = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    expected = reference / reference.sum()

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    return np.sqrt(
        (
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2
        ).clip(0, 1)
    )


def _language(docs: DataFrame) -> Column:
    return coalesce(docs["lang"].cast("string"), lit(""))


def _with_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Add ``weight``, the inverse size of the row's near-duplicate group.

    A Bloom filter limits the join to rows that may have duplicates.
    """
    hashed = docs.withColumn("doc_id", xxhash64("text"))
    by_text = find_near_duplicate_groups(hashed).groupBy("doc_id")
    text_counts = materialize(
        by_text.agg(F.min("component_id").alias("group"), count("*").alias("rows"))
    )
    group_sizes = (
        text_counts.groupBy("group").agg(F.sum("rows").alias("size")).filter("size > 1")
    )
    duplicate_weights = materialize(
        join_null_safe(text_counts, group_sizes, ["group"]).select(
            "doc_id", (1 / col("size")).alias("weight")
        )
    )
    is_candidate = bloom_filter(duplicate_weights, "doc_id")
    candidates = join_null_safe(
        hashed.filter(is_candidate), duplicate_weights, ["doc_id"], "left"
    )
    return (
        hashed.filter(~is_candidate)
        .unionByName(candidates, allowMissingColumns=True)
        .fillna({"weight": 1.0})
        .drop("doc_id")
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character in string.whitespace:
        return "space"
    if character in SYMBOLS:
        return "symbol"
    if character in ".,":
        return "stop"
    if category in ("Lu", "Lt"):
        return "capital"
    return {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}.get(
        category[0], "other"
    )


class _TextBatchStats:
    """Counts and histograms for a batch of texts."""

    def __init__(self, texts: list[bytes]) -> None:
        self.texts = texts
        self.words = Words.split(texts)
        self.owners = arrays.offsets_to_run_ids(self.words.bounds)

    @cached_property
    def class_counts(self) -> np.ndarray:
        texts = [text.decode() for text in self.texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
        class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        class_lookup[code_points] = 1
        distinct_code_points = np.flatnonzero(class_lookup)
        class_lookup[distinct_code_points] = [
            CHAR_CLASSES.index(_classify_char(chr(code_point)))
            for code_point in distinct_code_points
        ]
        classes_by_text = np.split(
            class_lookup[code_points],
            arrays.lengths_to_offsets([len(text) for text in texts])[1:-1],
        )
        return np.array(
            [
                np.bincount(class_ids, minlength=len(CHAR_CLASSES))
                for class_ids in classes_by_text
            ]
        )

    @cached_property
    def plain_words(self) -> pa.Array:
        """The vocabulary, lowercased and stripped of leading and trailing punctuation."""
        return pc.utf8_lower(
            pc.ascii_trim(self.words.vocabulary.cast(pa.string()), string.punctuation)
        )

    @cached_property
    def repeat_words(self) -> np.ndarray:
        words = self.words
        window_starts = arrays.ranges(
            words.bounds[:-1], np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
        )
        window_ids = words.number_windows(
            window_starts, _REPEAT_WINDOW, self.owners[window_starts]
        )
        is_repeated = np.zeros(len(words.ids), np.bool_)
        is_repeated[
            window_starts[np.bincount(window_ids)[window_ids] > 1, None]
            + np.arange(_REPEAT_WINDOW)
        ] = True
        return arrays.run_sums(is_repeated, words.bounds)

    @property
    def base_failed(self) -> np.ndarray:
        return (self.words.counts < MIN_WORDS) | (
            100 * self.repeat_words > MAX_REPEATED_PERCENT * self.words.counts
        )

    def word_counts(self, common_words: list[str]) -> np.ndarray:
        """Count each common word in each text. The last column counts all other words."""
        bins = (
            pc.index_in(self.plain_words, pa.array(common_words, pa.string()))
            .fill_null(len(common_words))
            .to_numpy()
        )
        n_bins = len(common_words) + 1
        return np.bincount(
            self.owners * n_bins + bins[self.words.ids], None, len(self.texts) * n_bins
        ).reshape(-1, n_bins)


def _aggregate_language_stats(batches: Batches) -> Batches:
    """Yield partial sums of word weights by (lang, word) and of document weights by (lang, class, share)."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            stats = _TextBatchStats(batch["text"][row_slice].to_pylist())
            langs = batch["lang"][row_slice].dictionary_encode()
            passed = ~stats.base_failed
            doc_lang_ids = langs.indices.to_numpy().astype(np.int64)
            weights = batch["weight"][row_slice].to_numpy()
            lengths = stats.words.counts

            shape = (len(langs.dictionary), max(len(stats.plain_words), 1))
            word_mask = passed[stats.owners]
            doc_indices = stats.owners[word_mask]
            word_ids = stats.words.ids[word_mask]
            (lang_keys, word_keys), sums = _sum_by_coordinates(
                shape,
                (doc_lang_ids[doc_indices], word_ids),
                weights[doc_indices] / lengths[doc_indices],
            )
            nulls = pa.nulls(len(lang_keys), pa.int32())
            null_counts = pa.nulls(len(lang_keys), pa.float64())
            yield _build_stats_batch(
                langs.dictionary.take(lang_keys),
                stats.plain_words.take(word_keys),
                nulls,
                nulls,
                *sums,
                null_counts,
            )

            class_counts = stats.class_counts[passed]
            shares = np.rint(
                _SHARE_SCALE * class_counts / class_counts.sum(1, keepdims=True)
            ).astype(np.int64)
            shape = (len(langs.dictionary), len(CHAR_CLASSES), _SHARE_SCALE + 1)
            coordinates = (
                doc_lang_ids[passed, None],
                np.arange(len(CHAR_CLASSES)),
                shares,
            )
            (lang_keys, *class_share_keys), sums = _sum_by_coordinates(
                shape,
                coordinates,
                weights[passed, None],
                (weights * lengths)[passed, None],
            )
            nulls = pa.nulls(len(lang_keys), pa.string())
            yield _build_stats_batch(
                langs.dictionary.take(lang_keys),
                nulls,
                *np.array(class_share_keys, np.int32),
                *sums,
            )
        pa.default_memory_pool().release_unused()


def _sum_by_coordinates(
    shape: tuple[int, ...],
    coordinates: tuple[np.ndarray, ...],
    *value_arrays: np.ndarray,
) -> tuple[tuple[np.ndarray, ...], list[np.ndarray]]:
    """Group by coordinates and return the distinct coordinates with the per-group sums of each value array."""
    flat_indices = np.ravel_multi_index(coordinates, shape)
    group_ids = arrays.factorize(flat_indices.ravel())
    sums = [
        np.bincount(
            group_ids, np.broadcast_to(values, flat_indices.shape).ravel()
        ).astype(float)
        for values in value_arrays
    ]
    return (
        np.unravel_index(
            flat_indices.ravel()[arrays.first_occurrence_indices(group_ids)], shape
        ),
        sums,
    )


def _build_stats_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), ["lang", "word", "class", "share", "weight", "n_words"]
    )


def _bin_by_log_rank(by_rank: np.ndarray) -> np.ndarray:
    """Bin ranks as 1, 2, 3-4, 5-8 and so on, to avoid empty bins for short texts. The last bin is unchanged."""
    n_common = by_rank.shape[-1] - 1
    return np.add.reduceat(
        by_rank,
        [
            0,
            *(2**exponent for exponent in range((n_common - 1).bit_length())),
            n_common,
        ],
        axis=-1,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _evaluate_batch(
    stats: _TextBatchStats,
    langs: list[str],
    row_references: list[str | None],
    major_references: list[str],
    class_limit: DistanceThreshold,
    word_limit: DistanceThreshold,
) -> dict:
    n_words = stats.words.counts
    class_counts = stats.class_counts
    word_rule_applies = np.array(
        [
            reference is not None or not lang
            for lang, reference in zip(langs, row_references)
        ]
    )
    min_excess = np.full(len(row_references), np.inf)
    distances = np.full((2, len(row_references)), np.nan)
    for reference_json in dict.fromkeys(
        [*major_references, *filter(None, row_references)]
    ):
        reference = json.loads(reference_json)
        word_shares = _bin_by_log_rank(
            np.append(
                reference["word_shares"], max(0, 1 - sum(reference["word_shares"]))
            )
        )
        class_distances = jensen_shannon(
            class_counts, np.array(reference["class_shares"])
        )
        word_distances = jensen_shannon(
            _bin_by_log_rank(stats.word_counts(reference["words"])), word_shares
        )
        excess = np.hypot(
            class_limit.excess(class_distances, class_counts.sum(1), len(CHAR_CLASSES)),
            word_limit.excess(word_distances, n_words, len(word_shares))
            * word_rule_applies,
        )
        is_closer = (excess < min_excess) & (
            reference_json in major_references
            or np.array(
                [reference_json == row_reference for row_reference in row_references]
            )
        )
        min_excess[is_closer], distances[:, is_closer] = excess[is_closer], (
            class_distances[is_closer],
            word_distances[is_closer],
        )
    no_reference = np.isinf(min_excess)
    return {
        "n_words": n_words,
        "word_chars": class_counts.sum(1)
        - class_counts[:, CHAR_CLASSES.index("space")],
        "n_symbols": class_counts[:, CHAR_CLASSES.index("symbol")],
        "n_dup_lines": [_count_duplicate_lines(text) for text in stats.texts],
        "n_repeat_words": stats.repeat_words,
        "base_failed": stats.base_failed,
        "kept": ~stats.base_failed & (no_reference | (min_excess <= 1)),
        "class_distance": np.ma.array(distances[0], mask=no_reference),
        "word_distance": np.ma.array(distances[1], mask=no_reference),
    }
