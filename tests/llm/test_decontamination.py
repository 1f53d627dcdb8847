"""Tests comparing FM-index search with a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tarebook.llm import decontamination, queries
from tarebook.llm.decontamination import (
    remove_spans,
    drop_contaminated,
    find_contamination,
    index_corpus,
)
from tarebook.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_contamination_brute_force(texts, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram[words[start : start + 13]].add(
                "" if item_id is None else str(item_id)
            )
    for text in texts:
        words, matched_ids = tokenize_words(text), set()
        hit_mask = bytearray(len(words))
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := ids_by_ngram.get(words[start : start + width]):
                    hit_mask[start : start + width] = b"\1" * width
                    matched_ids |= item_ids
        spans = [match.span() for match in re.finditer(b"\1+", hit_mask)]
        yield len(words), spans, sorted(matched_ids), sum(hit_mask), sum(
            hit_mask
        ) > 0 and 20 * sum(hit_mask) >= len(words)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    terminated = [*text, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    index = FMIndex.of(np.array(text, int))
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (low,), (high,) = index.search(symbols, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_sample_overlap_matches_brute_force(spark, sample_dir, sample_docs):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    actual = collect_by_id(queries.benchmark_overlap(spark, sample_dir))
    expected = find_contamination_brute_force(
        [doc["text"] for doc in sample_docs], items
    )
    for doc, (n_words, _, item_ids, n_hit, contaminated) in zip(sample_docs, expected):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert any(row.contaminated for row in actual.values())


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (500, 300)]
)
def test_handles_short_duplicate_and_null_items_across_shards_and_blocks(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(1)
    source_words = generate_text(1, 120).split()

    def sample_excerpt():
        return " ".join(source_words[rng.randrange(100) :][: rng.randrange(1, 30)])

    items = [(item_id, sample_excerpt().upper()) for item_id in range(12)]
    items += [
        (20, "the"),
        (20, "OF, the"),
        (None, "word word"),
        (21, None),
        (22, "?!"),
        (3, "漢字"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 30_000),
        *(
            f"{sample_excerpt()}-{generate_text(seed, 20)} {sample_excerpt()}"
            for seed in range(60)
        ),
    ]
    index = index_corpus(
        add_conflicting_columns(
            documents(spark, texts * 2, [*range(len(texts))] * 2), "shard"
        ),
        shard_bytes,
    )
    actual = find_contamination(
        index, spark.createDataFrame(items, ITEM_SCHEMA), block_bytes=block_bytes
    ).collect()
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(find_contamination_brute_force(texts, items))
    ]
    assert sorted(map(tuple, actual)) == sorted(expected * 2)


def test_large_benchmark_is_tokenized_across_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    items = [(item_id, generate_text(item_id, 40)) for item_id in range(30)]
    texts = [text for _, text in items]
    index = index_corpus(documents(spark, texts))
    original_tokenize = decontamination._words

    def tokenize_spy(block):
        task = TaskContext.get()
        (tmp_path / (str(task.partitionId()) if task else "no task")).touch()
        return original_tokenize(block)

    monkeypatch.setattr(decontamination, "_words", tokenize_spy)
    actual = find_contamination(
        index, spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1), block_bytes=1000
    ).collect()
    assert [row[1:] for row in sorted(actual)] == list(
        find_contamination_brute_force(texts, items)
    )
    partition_ids = [file.name for file in tmp_path.iterdir()]
    assert "no task" not in partition_ids and len(partition_ids) > 1


def test_threshold_is_five_percent_and_ngrams_do_not_span_documents(spark):
    item = [f"w{number}" for number in range(13)]
    texts = [
        " ".join(words)
        for words in (item[:6], item[6:], item + ["x"] * 247, item + ["x"] * 248, item)
    ]
    docs = add_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, None]).coalesce(1), "contaminated"
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert (sorted(collect_by_id(clean_docs)), clean_docs.columns) == (
        [0, 1, 3],
        docs.columns,
    )


def test_removes_contaminated_spans_from_text(spark):
    docs = documents(spark, ["Été: Red, FOX; and a red fox.", "nothing", None])
    matches = find_contamination(
        index_corpus(docs), spark.createDataFrame([(1, "red fox")], ITEM_SCHEMA)
    )
    clean_docs = remove_spans(docs.join(matches, "doc_id")).sort("doc_id")
    assert [row.text for row in clean_docs.collect()] == [
        "Été: ; and a .",
        "nothing",
        "",
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, ["a"]), spark.createDataFrame([], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, ["a"]), spark.createDataFrame([(1, None)], ITEM_SCHEMA)
        ).count()
        == 1
    )
