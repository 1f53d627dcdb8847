"""Test the pipeline on a corpus seeded with content for each cleaning stage to remove."""

import pytest

import corpus_pipeline
from tarebook.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

ITEM = generate_text(500, 40)
PASSAGE = generate_text(501, 60)
CLEAN_TEXTS = [generate_text(seed, 400) for seed in range(20)]
INJECTED_TEXTS = [
    generate_text(30, 200).upper(),
    CLEAN_TEXTS[0] + " Yes.",
    f"{PASSAGE}\n{generate_text(31, 99)}",
    f"{generate_text(32, 99)}é{PASSAGE}",
]
TEXTS = [
    *CLEAN_TEXTS,
    *INJECTED_TEXTS,
    f"{generate_text(33, 99)} {ITEM}",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs = add_conflicting_columns(
        documents(spark, TEXTS), "kept", "row", "fingerprint", "spans"
    )
    input_columns = docs.columns
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == input_columns
        remaining_ids_by_stage.append(sorted(collect_by_id(docs))[len(CLEAN_TEXTS) :])
    assert remaining_ids_by_stage == [
        [21, 22, 23, 24],
        [22, 23, 24],
        [22, 23, 24],
        [22, 23],
    ]
    rows_by_id = collect_by_id(docs)
    assert [rows_by_id[doc_id].text for doc_id in sorted(rows_by_id)] == [
        *CLEAN_TEXTS,
        INJECTED_TEXTS[2],
        generate_text(32, 99) + "é",
    ]
    assert all(
        row.n_chars == len(row.text) and row.kept == "clash"
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [(TEXTS, {*range(20), 22, 23}), ([], set())],
    ids=["repeated", "empty"],
)
def test_run_packs_documents_that_pass_all_stages(spark, folder, texts, expected):
    documents(spark, texts * 2, [*range(len(texts))] * 2).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert set(collect_by_id(corpus_pipeline.run(spark, folder))) == expected
