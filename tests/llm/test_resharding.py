"""Test that transfer plans minimize data movement and that resharding preserves the input rows."""

from collections import Counter, defaultdict

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from tarebook.llm.flows import plan_transfers
from tarebook.llm.resharding import ShardSet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def create(docs, output_dir, **options):
    shard_expr = crc32(col("text").cast("binary")) % 3
    return ShardSet.create(
        docs, str(output_dir), shard_expr, length("text"), col("text"), **options
    )


def read_and_validate_shards(shards, docs):
    rows = shards.read().collect()
    slots_by_shard = defaultdict(list)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        docs.select("doc_id", "text").collect()
    )
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 30), max_size=7),
    st.lists(st.integers(0, 50), min_size=1, max_size=7),
    st.integers(1, 3),
)
def test_plan_minimizes_cross_shard_and_cross_site_transfers(
    sizes, capacities, n_sites
):
    assume(sum(capacities) >= sum(sizes))
    transfers = plan_transfers(
        dict(enumerate(sizes)),
        capacities,
        {shard: shard % n_sites for shard in range(7)},
    )
    assert [
        sum(n for source, _, n in transfers if source == shard)
        for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum(n for _, target, n in transfers if target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    surplus = sum(
        max(0, size - capacity) for size, capacity in zip(sizes, capacities + [0] * 7)
    )
    assert sum(n for source, target, n in transfers if source != target) == surplus
    site_surplus = sum(
        max(0, sum(sizes[site::n_sites]) - sum(capacities[site::n_sites]))
        for site in range(n_sites)
    )
    assert (
        sum(n for source, target, n in transfers if (source - target) % n_sites)
        == site_surplus
    )


def test_plan_scales_to_many_shards_and_rejects_insufficient_capacity():
    assert (
        len(plan_transfers(dict.fromkeys(range(10_000), 30), [20] * 15_000)) == 20_000
    )
    with pytest.raises(ValueError, match="can't hold"):
        plan_transfers({0: 10}, [4, 5])


def test_changing_shard_count_rewrites_only_affected_blocks(spark, tmp_path):
    docs = documents(spark, [generate_text(seed % 1500, 20) for seed in range(2000)])
    original = create(docs, tmp_path / "shards")
    scaled_out = original.rebalance(4)
    original_shard_by_id = {
        row.doc_id: row.shard for row in read_and_validate_shards(original, docs)
    }
    rows = read_and_validate_shards(scaled_out, docs)
    total_bytes = sum(original.sizes().values())
    assert list(scaled_out.sizes().values()) == pytest.approx(
        [total_bytes / 4] * 4, abs=300
    )
    assert sum(
        len(row.text) for row in rows if row.shard != original_shard_by_id[row.doc_id]
    ) == pytest.approx(total_bytes / 4, abs=300)
    assert (
        scaled_out.manifest.filter(col("version") == original.version)
        .agg(F.sum("n_bytes"))
        .first()[0]
        > 0.65 * total_bytes
    )
    assert len({(row.text, row.shard) for row in rows}) == 1500
    scaled_in = scaled_out.reshard([total_bytes // 3, total_bytes - total_bytes // 3])
    read_and_validate_shards(scaled_in, docs)
    assert scaled_in.sizes() == pytest.approx(
        {0: total_bytes / 3, 1: 2 * total_bytes / 3}, abs=300
    )


def test_skewed_group_is_split_across_shards(spark, tmp_path):
    docs = documents(spark, [generate_text(max(seed, 600), 20) for seed in range(900)])
    shards = create(docs, tmp_path / "shards", block_bytes=10_000).rebalance(8)
    read_and_validate_shards(shards, docs)
    assert max(shards.sizes().values()) - min(shards.sizes().values()) < 600
    assert shards.manifest.agg(F.max("n_bytes")).first()[0] < 15_000


@pytest.mark.parametrize(
    "texts",
    [[*EDGE_CASE_TEXTS * 2, generate_text(1, 100_000)], []],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_duplicates_and_empty_input(spark, tmp_path, texts):
    docs = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "shard",
        "block",
        "row",
        "size",
        "version",
    )
    rows = read_and_validate_shards(
        create(docs, tmp_path / "shards").rebalance(8), docs
    )
    assert all(row.block == "clash" and 0 <= row.shard < 8 for row in rows)
