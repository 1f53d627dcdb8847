"""Test quality metrics against a pure Python implementation and filter decisions against held-out labels."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarebook.llm import quality, queries
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_counts(text):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_references(
        documents(spark, [generate_text(seed, 300) for seed in range(30)])
    )


def test_sample_metrics_match_python_and_decisions_match_labels(
    spark, sample_dir, sample_docs
):
    rows_by_id = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    for doc in sample_docs:
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == plain_counts(doc["text"])
    assert not [row for row in rows_by_id.values() if row.base_failed and row.kept]
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for label in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        assert (
            np.mean([row.kept == label for row in predictions if not row.base_failed])
            >= 0.97
        )


def test_jensen_shannon_matches_known_distances():
    distances = quality.jensen_shannon(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_histogram_rules_reject_each_type_of_low_quality_text(spark, references):
    text = generate_text(99, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 4)
    docs = documents(spark, [text, text.upper(), text.replace(" ", "## "), keywords])
    rows_by_id = collect_by_id(quality.evaluate_quality(docs, references))
    assert [(rows_by_id[i].base_failed, rows_by_id[i].kept) for i in range(4)] == [
        (False, True)
    ] + [(False, False)] * 3
    assert rows_by_id[1].class_distance > 0.5 > rows_by_id[1].word_distance
    assert rows_by_id[3].word_distance > 0.4 > rows_by_id[3].class_distance


def test_rule_is_skipped_below_minimum_length(spark, references):
    uppercase_docs = documents(spark, [generate_text(5, 60).upper()])
    assert (
        quality.evaluate_quality(
            uppercase_docs,
            references,
            class_limit=quality.DistanceThreshold(0.22, 1000),
        )
        .first()
        .kept
    )


def test_handles_languages_without_reference(spark, references):
    foreign_text = re.sub(r"(?i)\b(the|of|and|to|in)\b", r"\1x", generate_text(7, 300))
    rows = [
        (0, foreign_text, "yy"),
        (1, foreign_text.upper(), "yy"),
        (2, foreign_text, None),
        (3, generate_text(7, 300), None),
    ]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    assert sorted(
        collect_by_id(quality.evaluate_quality(docs, references).filter("kept"))
    ) == [0, 3]


def test_reference_is_robust_to_one_third_low_quality_duplicates(spark):
    texts = [generate_text(seed, 200) for seed in range(40)] + [
        generate_text(77, 200).upper().replace(" ", "!! ")
    ] * 20
    assert sorted(
        collect_by_id(quality.drop_low_quality(documents(spark, texts)))
    ) == list(range(40))


def test_reference_is_robust_to_duplicates_dominating_word_count(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(40)]
    keywords = " ".join(
        "deal" + letter
        for letter in random.Random(1).choices(string.ascii_lowercase, k=3000)
    )
    filtered_df = quality.drop_low_quality(
        documents(spark, clean_texts + [keywords] * 20)
    )
    assert sorted(collect_by_id(filtered_df)) == [*range(len(clean_texts))]


def test_reference_is_robust_to_near_duplicates_dominating_a_language(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(40)]
    uppercase_texts = [f"{generate_text(77, 400).upper()} PAGE{i}" for i in range(120)]
    assert sorted(
        collect_by_id(
            quality.drop_low_quality(documents(spark, clean_texts + uppercase_texts))
        )
    ) == [*range(len(clean_texts))]


def test_reference_is_robust_to_one_very_long_document(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(40)]
    long_text = " ".join(f"part{i}" for i in range(100_000))
    assert sorted(
        collect_by_id(
            quality.drop_low_quality(documents(spark, [*clean_texts, long_text]))
        )
    ) == [*range(len(clean_texts))]


def test_reference_is_unweighted_average_of_distinct_texts(spark):
    texts = [generate_text(seed, 100 + 50 * seed) for seed in range(9)]
    (reference,) = quality.fit_references(
        documents(spark, texts + texts[:2] * 6), common_words=3
    ).collect()
    words_by_doc = [text.lower().replace(".", "").split() for text in texts]
    assert (reference.n_docs, reference.words) == (
        pytest.approx(9),
        ["the", "of", "and"],
    )
    word_frequencies = [
        np.mean([words.count(word) / len(words) for words in words_by_doc])
        for word in reference.words
    ]
    assert reference.word_shares == pytest.approx(word_frequencies, abs=1e-6)
    space_frequency = np.median([text.count(" ") / len(text) for text in texts])
    assert reference.class_shares[quality.CHAR_CLASSES.index("space")] == pytest.approx(
        space_frequency, abs=1e-3
    )


def test_handles_edge_case_duplicate_and_long_documents(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \na b\na b \n \na b",
        generate_text(1, 400_000),
        generate_text(2, 80),
        generate_text(2, 80),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "kept",
        "own_reference",
        "reference_lang",
        "row",
    )
    result_df = quality.evaluate_quality(docs, references)
    assert sorted(result_df.select(METRIC_COLUMNS).collect()) == sorted(
        map(plain_counts, texts)
    )
    assert result_df.first().own_reference == "clash"
    filtered_df = quality.drop_low_quality(docs)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, 3)


def test_only_base_rules_apply_without_references(spark):
    assert quality.drop_low_quality(documents(spark, [])).collect() == []
    assert list(
        collect_by_id(
            quality.drop_low_quality(
                documents(spark, [generate_text(1, 49), generate_text(1, 50)])
            )
        )
    ) == [1]
