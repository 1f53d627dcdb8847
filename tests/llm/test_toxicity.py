"""Test CRF marginals against brute-force enumeration and toxicity scores against held-out labels."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tarebook.llm import queries
from tarebook.llm.crf import ChainCRF
from tarebook.llm.texts import SPANS_TYPE
from tarebook.llm.toxicity import fit_toxicity, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Made-up words serve as placeholders for abusive language.
INSULTS = ["grumblewort", "snarfle blatch", "zonkhead"]
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    insult = random.Random(seed).choice(INSULTS)
    prefix = generate_text(seed, 30) + " "
    return f"{prefix}{insult} {generate_text(-seed, 30)}", [
        (len(prefix), len(prefix) + len(insult))
    ]


@pytest.fixture(scope="module")
def training(spark):
    examples = [
        generate_toxic_text(seed) if seed % 3 == 0 else (generate_text(seed, 60), [])
        for seed in range(300)
    ]
    labels = [(doc_id, len(spans), spans) for doc_id, (_, spans) in enumerate(examples)]
    return documents(spark, [text for text, _ in examples]), spark.createDataFrame(
        labels, f"{LABEL_SCHEMA}, spans {SPANS_TYPE}"
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCRF(np.zeros(1), np.zeros(1), rng.normal(size=(2, 2)))
    emissions = rng.normal(size=14) * 3
    offsets = np.array([0, 0, 1, 8, 8, 14, 14])
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        tag_sequences = np.array(list(product((0, 1), repeat=end - start)), int)
        weights = np.exp(
            tag_sequences @ emissions[start:end]
            + crf.transitions[tag_sequences[:, :-1], tag_sequences[:, 1:]].sum(1)
        )
        expected += list(weights @ tag_sequences / weights.sum())
    assert crf.marginals(emissions, offsets) == pytest.approx(expected)
    assert crf.marginals(emissions[:1], np.array([0, 1])) == pytest.approx(expected[:1])


def test_held_out_precision_and_recall_exceed_ninety_percent(spark, data_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, str(data_dir / "sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows_by_id.values()
    )
    labels = pq.read_table(data_dir / "sf0.1" / "labels.parquet").to_pylist()
    pairs = [
        (row["toxic"], rows_by_id[row["doc_id"]].predicted)
        for row in labels
        if rows_by_id[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(pairs, bool).T
    assert y_pred[y_true].mean() > 0.9 and y_true[y_pred].mean() > 0.9


@pytest.mark.parametrize(
    "labelled",
    [["doc_id", "toxic"], ["doc_id", "toxic", "spans"]],
    ids=["documents", "tokens"],
)
def test_locates_toxic_spans_and_scores_edge_cases(spark, training, labelled):
    docs, labels = training
    model = fit_toxicity(
        add_conflicting_columns(docs.union(docs), "toxic", "size"),
        labels.union(labels).select(labelled),
    )
    text = f"Été {generate_text(900, 20)} SNARFLE blatch, {generate_text(901, 20)} Zonkhead"
    texts = [
        text,
        text,
        "zonkhead " + generate_text(902, 30),
        generate_text(903, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = with_toxicity(
        add_conflicting_columns(documents(spark, texts).coalesce(1), "score", "spans"),
        model,
    ).collect()
    assert [text.encode()[start:end] for start, end in rows[0].spans] == [
        b"SNARFLE blatch",
        b"Zonkhead",
    ]
    assert (rows[1].spans, rows[2].spans) == (rows[0].spans, [(0, 8)])
    assert [row.score > 0.7 for row in rows] == [True] * 3 + [False] * (len(texts) - 3)
    assert [row.score for row in rows[4:7]] == [0, 0, 0]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, None), (None, 1), (99, 1)], [(0, 0), (1, 0)], [(0, 1), (0, 0), (2, 0)]],
)
def test_fit_returns_valid_model_with_insufficient_labels(spark, labels):
    docs = documents(spark, [None, "a", generate_text(1, 20)])
    model = fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert all(0 <= row.score <= 1 for row in with_toxicity(docs, model).collect())
    assert with_toxicity(documents(spark, []), model).collect() == []
