"""Test transducer token counts against the tokenizers library."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarebook.llm import queries, token_counts
from tarebook.llm.inputs import resolve_tokenizer_path
from tarebook.llm.transducer import START_STATE, Transducer, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def machine(path):
    return Transducer(Vocabulary(path))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, sample_docs, library_count
):
    rows_by_id = collect_by_id(queries.token_counts(spark, sample_dir))
    assert len(rows_by_id) == len(sample_docs)
    for doc in sample_docs:
        n_tokens = library_count(doc["text"])
        assert rows_by_id[doc["doc_id"]][1:] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 2048,
        )


@pytest.mark.parametrize("chunk_length", [1, 3, 96])
def test_counts_are_independent_of_chunk_boundaries(
    machine, library_count, chunk_length
):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert token_counts.count_tokens(machine, texts, chunk_length).tolist() == list(
        map(library_count, texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("'srelvtmd! 1Á"), min_size=1, max_size=5))
def test_arbitrary_text_counts_match_reference_tokenizer(machine, library_count, texts):
    assert token_counts.count_tokens(machine, texts, 5).tolist() == list(
        map(library_count, texts)
    )


def test_prefix_scan_matches_sequential_processing(machine):
    chunks = np.array(
        list(map(ord, ("x" + "a" * 200 + generate_text(1, 200))[:700]))
    ).reshape(-1, 7)
    state = np.array([START_STATE])
    expected_totals = [0]
    for chunk in chunks:
        state, emitted_counts = machine.run(state, chunk[None])
        expected_totals.append(expected_totals[-1] + emitted_counts[0])
    actual_totals, final_state = token_counts.scan_chunks(machine, chunks, START_STATE)
    assert (actual_totals.tolist(), final_state) == (expected_totals, state[0])


def test_transition_cache_reset_mid_word_preserves_count(
    machine, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 8)
    word = "".join(random.Random(2).choices("abcdefghinst", k=5000))
    assert token_counts.count_tokens(machine, [word], 16).tolist() == [
        library_count(word)
    ]
    assert machine.transitions < 1000


def test_handles_edge_case_duplicate_and_long_documents(spark, path, library_count):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 400) * 900, "twice", "twice"]
    docs = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "n_tokens"
    )
    rows = (
        token_counts.with_token_counts(docs, path)
        .select("n_bytes", "n_tokens")
        .collect()
    )
    assert rows == [(len((text or "").encode()), library_count(text)) for text in texts]
    assert token_counts.with_token_counts(documents(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="can be compiled"):
        Vocabulary(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
