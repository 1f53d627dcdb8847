"""Test SimHash clustering against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tarebook.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def cluster_brute_force(fingerprints, max_distance=3):
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_sample_documents_match_brute_force(spark, sample_dir, sample_docs):
    docs = sorted(sample_docs, key=lambda doc: doc["doc_id"])
    fingerprints = [plain_fingerprint(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, cluster_brute_force(fingerprints)
        )
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 512), (3, 60), (5, 200), (0, 8)]
)
def test_chains_and_dense_clusters_match_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([distance] * 5 + [distance + 1])
            )
        )
    fingerprints += [
        flip_random_bits(2**64 - 1, rng.randint(2, 7)) for _ in range(700)
    ] + [0] * 500
    rng.shuffle(fingerprints)
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    input_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    result_df = simhash.group_fingerprints(input_df, distance, cell_size)
    assert [
        row.component_id for row in result_df.sort("doc_id").collect()
    ] == cluster_brute_force(fingerprints, distance)


def test_handles_edge_case_duplicate_and_long_documents(spark):
    long_text = generate_text(1, 70_000)
    texts = [*EDGE_CASE_TEXTS, "TWO \n WORDS", long_text, long_text + " more"]
    docs = add_conflicting_columns(
        documents(spark, texts * 2, [*range(len(texts))] * 2),
        "fingerprint",
        "component_id",
        "mask",
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = cluster_brute_force(fingerprints)
    rows = simhash.find_near_duplicate_groups(docs).collect()
    expected = list(zip(range(len(texts)), fingerprints, component_ids))
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == sorted(expected * 2)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert (sorted(row.doc_id for row in deduped_df.collect()), deduped_df.columns) == (
        sorted(set(component_ids)),
        docs.columns,
    )
    assert (
        component_ids[:3] == [0, 0, 0]
        and component_ids[-3] == 4
        and component_ids[-1] == component_ids[-2]
    )


def test_handles_null_ids_and_empty_input(spark):
    assert list(
        collect_by_id(
            simhash.drop_near_duplicates(documents(spark, ["a", "a"], [None, 5]))
        )
    ) == [5]
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
