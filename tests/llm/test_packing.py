"""Test token IDs against the tokenizers library and bin packing against a naive best-two-fit implementation."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarebook.llm import packing, queries
from tarebook.llm.inputs import resolve_tokenizer_path
from tarebook.llm.token_ids import with_token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def encode_with_reference_tokenizer(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= capacity - sum(packed[:-1])
        ]
        if pairs and len(packed) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (Counter([*remaining, packed[-1]]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed[-1:] = best_pair
        yield packed


def assert_valid_packing(rows, token_ids_by_doc):
    """Assert that the pieces match the documents and are packed contiguously, and return the sequence count."""
    expected = []
    for doc_id, token_ids in token_ids_by_doc:
        token_ids = np.array([*token_ids, 2], "<u4")
        for piece_index, end in enumerate(
            range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        ):
            start = max(0, end - 1024)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert Counter(row[:5] for row in rows) == Counter(expected)
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_sample_documents_pack_within_two_percent_of_lower_bound(
    spark, sample_dir, sample_docs
):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    token_ids = encode_with_reference_tokenizer([doc["text"] for doc in sample_docs])
    n_sequences = assert_valid_packing(
        rows, zip([doc["doc_id"] for doc in sample_docs], token_ids)
    )
    assert n_sequences <= 1.02 * sum(row.length for row in rows) / 1024


def test_best_two_fit_replaces_smallest_piece_with_better_fitting_pair():
    assert list(packing.best_two_fit({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 3, 3], 1),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_packing_matches_naive_packing(lengths):
    bins = [
        packed
        for packed, count in packing.best_two_fit(Counter(lengths), 20)
        for _ in range(count)
    ]
    assert bins == list(pack_naively(lengths, 20))


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    alphabet = [*"as.,' \n\n  é\xa0\x85 \t1Z😀", "<|endoftext|>", "'ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=30)) for _ in range(2000)),
    ]
    rows = with_token_ids(
        documents(spark, texts), resolve_tokenizer_path(name)
    ).collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in rows
    ] == encode_with_reference_tokenizer(texts, name)


def test_handles_edge_case_duplicate_and_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        generate_text(1, 60_000),
        *["same text"] * 700,
    ]
    doc_ids = [None, *range(14), *[99] * 700]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "length", "piece"
    )
    assert_valid_packing(
        queries.packing_plan(docs).collect(),
        zip(doc_ids, encode_with_reference_tokenizer(texts)),
    )
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_assemble_sequences_concatenates_piece_token_ids(spark):
    rows = [(1, [11, 12, 13, 14, 15]), (2, [21]), (3, [])]
    docs = spark.createDataFrame(
        [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in rows],
        "doc_id long, ids binary",
    )
    packed_df = packing.pack_pieces(
        add_conflicting_columns(
            packing.split_into_pieces(docs, 0, 4), "offset", "part", "row"
        ),
        4,
    )
    sequences = packing.assemble_sequences(packed_df).sort("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [13, 14, 15, 0],
        [11, 12, 21, 0],
        [0],
    ]


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    rows = packing.pack_pieces(
        spark.createDataFrame([(None,), (0,), (5,), (4,)], "length int"), 4
    ).collect()
    assert {row.length: row.sequence_id for row in rows} == {
        None: None,
        0: None,
        5: None,
        4: 0,
    }
