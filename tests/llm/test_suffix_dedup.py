"""Test substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pytest

from tarebook.llm import queries
from tarebook.llm.suffix_dedup import TaskSizes, drop_repeated_passages, remove_repeats
from tarebook.llm.suffix_levels import LeveledSuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TINY_SIZES = TaskSizes(
    block_bytes=3000,
    census_bytes=9000,
    shard_bytes=20_000,
    batch_suffixes=40,
    crowded_segments=6,
)


def deduplicate_brute_force(rows, width=50):
    seen_windows, results = set(), []
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            duplicate_mask = bytearray(len(data))
            for start in range(len(data) - width + 1):
                doc_windows.add(window := data[start : start + width])
                if window in seen_windows:
                    duplicate_mask[start : start + width] = b"\1" * width
            spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
            results.append(
                (
                    doc_id,
                    len(data),
                    spans,
                    bytes(
                        byte
                        for byte, is_duplicate in zip(data, duplicate_mask)
                        if not is_duplicate
                    ),
                )
            )
        seen_windows |= doc_windows
    return sorted(results)


def collect_results(df):
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in deduplicate_brute_force(
            [(doc["doc_id"], doc["text"]) for doc in sample_docs]
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(50, TaskSizes()), (50, TINY_SIZES), (8, TINY_SIZES), (130, TINY_SIZES)],
)
def test_overlapping_periodic_and_frequent_passages_match_brute_force(
    spark, width, sizes
):
    rng = random.Random(width)
    sources = [
        generate_text(1, 60),
        "é漢" * 80,
        "a" * 300,
        "\0" * 120,
        "ab\0" * 70,
        generate_text(2, 12),
    ]

    def generate_excerpt():
        source = rng.choice(sources)
        return source[rng.randrange(30) :][: rng.randrange(30, 250)] + generate_text(
            rng.random(), rng.randrange(3)
        )

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "".join(generate_excerpt() for _ in range(rng.randint(1, 5)))
            for _ in range(250)
        ),
    ]
    texts += [generate_text(3, 40)] * 120
    doc_ids = [rng.randrange(-150, 150) * 2**40 for _ in texts]
    result_df = remove_repeats(documents(spark, texts, doc_ids), width, sizes=sizes)
    assert collect_results(result_df) == deduplicate_brute_force(
        list(zip(doc_ids, texts)), width
    )


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = generate_text(4, 40)[:100]
    texts = [text[:49], text[49:], text[:60], text[:49] + "#", text[10:60]]
    assert [
        row[2] for row in collect_results(remove_repeats(documents(spark, texts)))
    ] == [[], [], [], [], [(0, 50)]]


def test_index_levels_merge_in_powers_of_two_and_stay_sorted():
    text = np.frombuffer(generate_text(5, 300).encode(), np.uint8)
    suffix_index = LeveledSuffixIndex(text, 4)
    for batch in range(11):
        suffix_index.add(np.arange(100) + 100 * batch, np.full(100, batch))
    assert [level.batches for level in suffix_index.levels] == [8, 2, 1]
    windows_by_level = [
        [bytes(text[start : start + 4]) for start in level.suffixes]
        for level in suffix_index.levels
    ]
    assert all(level == sorted(level) for level in windows_by_level)
    assert sorted(sum(windows_by_level, [])) == sorted(
        {bytes(text[start : start + 4]) for start in range(1100)}
    )


def test_texts_are_shuffled_once(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_deduplication_preserves_columns_and_character_boundaries(spark):
    shared_text = generate_text(6, 20)
    long_text = generate_text(7, 60_000)
    texts = [
        shared_text + "é",
        shared_text + "è!",
        shared_text,
        None,
        long_text,
        "<" + long_text + ">",
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, None]), "kept", "block", "row", "age"
    )
    docs = docs.selectExpr(
        "*", "TIMESTAMP '2020-01-02 03:04' AS at", "map('a', array(1.5)) AS nested"
    )
    deduped_df = drop_repeated_passages(docs)
    assert (
        deduped_df.columns == docs.columns
        and deduped_df.select("at", "nested").first()
        == docs.select("at", "nested").first()
    )
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        0: texts[0],
        1: "!",
        3: "",
        4: long_text,
        None: "<>",
    }


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
