"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token labels. When only document labels are available, token labels are derived
by weak supervision: a word, prefix or suffix that appears in far more distinct contexts in toxic documents
than in clean ones is a *marker*, and its tokens in toxic documents are labelled toxic. Counting distinct
contexts instead of occurrences prevents duplicate texts from inflating the association.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from tarebook.llm import arrays
from tarebook.llm.crf import ChainCRF, fit_crf
from tarebook.llm.texts import SPANS_TYPE, Words, to_utf8_bytes, with_text_metrics
from tarebook.operators.schema import require_columns
from tarebook.storage.scratch import materialize

# Per-class limits on the training sample: document count and total bytes. Texts are never truncated.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 4 << 20
MAX_FEATURES = 20_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (3, 5)
# Minimum log-likelihood ratio and lift (frequency in toxic text relative to clean text) for a marker.
_MARKER_EVIDENCE, _MARKER_LIFT = 9, 6


class _WeightedExample(NamedTuple):
    """A sampled document, weighted by the inverse sampling rate of its class."""

    text: bytes
    toxic: bool
    spans: list
    weight: float


@dataclass(frozen=True)
class ToxicityModel:
    """A feature vocabulary, a CRF, and the logistic regression coefficients that map its marginals to a score."""

    features: pa.Array
    field: ChainCRF
    aggregation: np.ndarray

    def score(self, texts: list[bytes]) -> dict:
        words = Words.split(texts, _SEPARATORS)
        marginals = _compute_marginals(self.features, self.field, words)
        summary = _summarise_marginals(marginals, words.bounds)
        # Pad after each text so that spans can't cross document boundaries.
        padded_bounds = words.bounds + np.arange(len(words.bounds))
        token_starts, token_ends = arrays.find_true_spans(
            np.insert(marginals > 0.5, words.bounds[1:], False)
        )
        doc_indices = arrays.run_at(padded_bounds, token_starts)
        starts = words.starts[token_starts - doc_indices]
        ends = (words.starts + words.lengths)[token_ends - doc_indices - 1]
        return {
            "score": _sigmoid(summary @ self.aggregation) * (words.counts > 0),
            "expected_toxic_words": arrays.run_sums(marginals, words.bounds),
            "spans": arrays.build_span_lists(len(texts), doc_indices, starts, ends),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic``), using text features only.

    If ``labels`` has ``spans`` of byte offsets, they provide the token labels. Documents are sampled by a hash
    of ``doc_id``, up to ``sample_docs`` documents and ``sample_bytes`` bytes per class.
    Null ids and labels are ignored, conflicting labels resolve to toxic, and duplicate ids resolve to the
    lexicographically greatest text. If only one class has examples, scores tend towards that class.
    """
    require_columns(docs, ["doc_id", "text"], "Fitting a toxicity model")
    require_columns(labels, ["doc_id", "toxic"], "Fitting a toxicity model")
    sample = _sample_examples(docs, labels, sample_docs, sample_bytes)
    texts = [row.text for row in sample]
    is_toxic = np.array([row.toxic for row in sample], np.bool_)
    words = Words.split(texts, _SEPARATORS)
    feature_names = _feature_names(words.vocabulary).dictionary_encode()
    all_features = _to_word_feature_matrix(feature_names.indices)
    if "spans" in labels.columns:
        tags = _tags_from_spans(words, [row.spans for row in sample])
    else:
        in_toxic_doc = np.repeat(is_toxic, words.counts)
        llr, lift = _compute_feature_associations(words, all_features, in_toxic_doc)
        is_marker = np.append((llr >= _MARKER_EVIDENCE) & (lift >= _MARKER_LIFT), False)
        tags = in_toxic_doc & is_marker[all_features].any(1)[words.ids]

    llr, _ = _compute_feature_associations(words, all_features, tags)
    features = feature_names.dictionary.take(
        np.argsort(-llr, kind="stable")[:MAX_FEATURES]
    )
    crf = fit_crf(
        _lookup_feature_ids(features, words),
        words.ids,
        tags.astype(np.int64),
        words.bounds,
    )
    summaries = [np.empty((0, 4))]
    for offset in range(0, len(texts), 100):
        batch = Words.split(texts[offset : offset + 100], _SEPARATORS)
        summaries.append(
            _summarise_marginals(_compute_marginals(features, crf, batch), batch.bounds)
        )
    class_weights = np.array([row.weight for row in sample])
    return ToxicityModel(
        features, crf, _fit_logistic(np.vstack(summaries), is_toxic, class_weights)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``expected_toxic_words``, and toxic ``spans`` as UTF-8 byte offsets.

    Existing columns with those names are replaced. Null texts and texts without words score 0. Each row is
    scored independently and in full, so duplicate rows get the same score. Empty input gives empty output.
    """
    require_columns(docs, ["text"], "Scoring toxicity")
    return with_text_metrics(
        docs,
        model.score,
        f"score double, expected_toxic_words double, spans {SPANS_TYPE}",
        to_utf8_bytes("text"),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> list[_WeightedExample]:
    """Draw a stratified sample from ids and lengths alone, so only sampled texts are shuffled and collected."""
    spans = (
        flatten(collect_set("spans"))
        if "spans" in labels.columns
        else array().cast(SPANS_TYPE)
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic"), spans.alias("spans")
    )
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("text"))
    sizes = (
        texts.groupBy("doc_id")
        .agg(F.max(F.length("text")).alias("size"))
        .filter(col("size") <= sample_bytes)
    )
    candidates = materialize(
        sizes.join(doc_labels.filter("toxic IS NOT NULL"), "doc_id")
    )
    metadata_by_id = {}
    for is_toxic, class_size in candidates.groupBy("toxic").count().collect():
        # Pre-filter by hash bucket so that the top rows of many tasks don't accumulate in a single task.
        bucket = pmod(xxhash64("doc_id"), lit(class_size))
        prefiltered = candidates.filter(
            (col("toxic") == is_toxic) & (bucket < sample_docs)
        )
        sampled = prefiltered.orderBy(bucket, "doc_id").take(sample_docs)
        sampled = sampled[
            : np.searchsorted(
                np.cumsum([row.size for row in sampled]), sample_bytes, "right"
            )
        ]
        metadata_by_id |= {
            row.doc_id: (is_toxic, row.spans, class_size / len(sampled))
            for row in sampled
        }
    sampled_ids = docs.sparkSession.createDataFrame(
        [(doc_id,) for doc_id in metadata_by_id], texts.select("doc_id").schema
    )
    sampled_texts = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text"))
        .collect()
    )
    return [
        _WeightedExample(bytes(text), *metadata_by_id[doc_id])
        for doc_id, text in sorted(sampled_texts)
    ]


def _feature_names(vocabulary: pa.Array) -> pa.Array:
    """Return all words with boundary markers, then prefixes by length, then suffixes; null if a word is too short."""
    marked = pc.binary_join_element_wise(
        "<", pc.utf8_lower(vocabulary.cast(pa.string())), ">", ""
    )
    word_lengths = pc.subtract(pc.utf8_length(marked), 2)
    affixes = [
        (length, pc.utf8_slice_codeunits(marked, 0, length + 1)) for length in _PREFIXES
    ]
    affixes += [
        (length, pc.utf8_slice_codeunits(marked, -length - 1)) for length in _SUFFIXES
    ]
    return pa.concat_arrays(
        [
            marked,
            *(
                pc.if_else(pc.less(word_lengths, length), None, affix)
                for length, affix in affixes
            ),
        ]
    )


def _to_word_feature_matrix(feature_ids: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(
        feature_ids.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_PREFIXES) + len(_SUFFIXES), -1)
        .T
    )


def _lookup_feature_ids(features: pa.Array, words: Words) -> np.ndarray:
    return _to_word_feature_matrix(
        pc.index_in(_feature_names(words.vocabulary), features)
    )


def _compute_marginals(features: pa.Array, crf: ChainCRF, words: Words) -> np.ndarray:
    return crf.marginals(
        crf.emissions(_lookup_feature_ids(features, words))[words.ids], words.bounds
    )


def _compute_feature_associations(
    words: Words, features: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log-likelihood ratio and lift for positive tokens, counted over distinct trigrams."""
    ids = words.ids.astype(np.uint64)
    radix = np.uint64(len(words.vocabulary) | 1)
    trigram_keys = ((ids[:-2] * radix + ids[1:-1]) * radix + ids[2:]) * 2 + is_positive[
        1:-1
    ]
    centres = 1 + np.unique(trigram_keys, return_index=True)[1]
    prior = (is_positive[centres].sum() + 1) / (len(centres) + 2)

    def count_contexts(token_indices: np.ndarray) -> np.ndarray:
        word_counts = np.bincount(words.ids[token_indices], minlength=len(features))
        return (
            np.bincount(
                features.ravel() + 1, np.repeat(word_counts, features.shape[1])
            )[1:]
            + 1e-9
        )

    positives = count_contexts(centres[is_positive[centres]])
    negatives = count_contexts(centres[~is_positive[centres]])
    totals = positives + negatives
    llr = positives * np.log(positives / totals / prior) + negatives * np.log(
        negatives / totals / (1 - prior)
    )
    return llr, positives / prior / ((negatives + 1) / (1 - prior))


def _tags_from_spans(words: Words, spans_by_doc: list) -> np.ndarray:
    tags = np.zeros(len(words.ids), np.bool_)
    for doc_start, doc_end, spans in zip(words.bounds, words.bounds[1:], spans_by_doc):
        starts = words.starts[doc_start:doc_end]
        for start, end in spans:
            tags[doc_start:doc_end] |= (starts < end) & (
                starts + words.lengths[doc_start:doc_end] > start
            )
    return tags


def _summarise_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-document features: intercept, maximum marginal, and log1p of expected toxic word count and density."""
    expected_counts = arrays.run_sums(marginals, bounds)
    max_marginals = np.zeros(len(bounds) - 1)
    np.maximum.at(max_marginals, arrays.offsets_to_run_ids(bounds), marginals)
    per_mille = 1000 * expected_counts / (np.diff(bounds) + 20)
    return np.column_stack(
        [
            np.ones_like(max_marginals),
            max_marginals,
            np.log1p(expected_counts),
            np.log1p(per_mille),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression with Newton's method."""
    weights = weights * len(weights) / max(weights.sum(), 1)
    coefs = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefs))
        coefs += np.linalg.solve(
            hessian, features.T @ (weights * (labels - probs)) - l2_penalty * coefs
        )
    return coefs
