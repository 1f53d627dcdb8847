"""Near-duplicate detection with SimHash, using pivot distance tables to prune candidate pairs.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Two fingerprints within
Hamming distance ``d`` match on at least one of any ``d + 1`` bands, so they are bucketed by band.
Oversized buckets are split recursively on their remaining bits, which never loses a matching pair.

Within a bucket, a table holds each fingerprint's distance to a set of reference fingerprints, the
*pivots*. By the triangle inequality, two rows that differ by more than ``d`` in any coordinate cannot
be near duplicates. The exact Hamming distance is computed only for the remaining candidate pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    size,
    struct,
)

from tarebook.llm.texts import to_utf8_bytes, with_text_metrics
from tarebook.operators.components import connected_components
from tarebook.operators.joins import join_null_safe, anti_join_keys
from tarebook.operators.picks import first_per_key
from tarebook.operators.schema import require_columns
from tarebook.operators.tasks import Batches
from tarebook.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 512
NUM_PIVOTS = 32

_HASH_SEED = 42
_BUCKET_KEY = ["mask", "bits"]
_CHUNK_SIZE = 1 << 16


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, with ``A-Z`` lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text gets fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict[str, list[int]]:
        return {
            "fingerprint": [_compute_fingerprint(text, shingle_words) for text in texts]
        }

    return with_text_metrics(
        docs, compute_fingerprints, "fingerprint long", to_utf8_bytes("text")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so null and blank
    texts form one group. Duplicate rows are preserved, and ``component_id`` is null only if every id
    in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    require_columns(docs, ["doc_id", "text"], "Finding near duplicates")
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance, bucket_size)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to (``doc_id``, ``fingerprint``) rows. ``bucket_size`` only affects performance."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    buckets = _build_candidate_buckets(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    edges = buckets.mapInArrow(
        lambda batches: _link_within_buckets(batches, max_distance), "a long, b long"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labeled = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids = labeled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    component_lookup = join_null_safe(labeled, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_null_safe(
        fingerprints.select("doc_id", "fingerprint"), component_lookup, ["fingerprint"]
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group, unchanged.

    If several rows share that id, keep one row per distinct fingerprint.
    """
    id_stats = (
        find_near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(
            count("*").alias("rows"),
            bool_or(expr("doc_id <=> component_id")).alias("wins"),
        )
    )
    duplicate_ids = materialize(id_stats.filter("rows > 1 OR NOT wins"))
    retained_docs = anti_join_keys(docs, duplicate_ids, "doc_id")
    if duplicate_ids.filter("wins").isEmpty():
        return retained_docs
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    shared_id_docs = with_fingerprints(
        join_null_safe(packed, duplicate_ids.filter("wins"), ["doc_id"], "left_semi")
    )
    return retained_docs.union(
        first_per_key(shared_id_docs, ["doc_id", "fingerprint"], ["text"]).select(
            "row.*"
        )
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _refine_mask(mask: Column, n_bands: int) -> Column:
    """Split the unset bits of ``mask`` evenly into ``n_bands`` bands and return one extended mask per band."""
    unset_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(mask, bit) == 0)

    def extend_mask(band: int) -> Column:
        band_bits = F.filter(unset_bits, lambda _, index: index % n_bands == band)
        one = lit(1).cast("long")
        return aggregate(
            band_bits,
            mask,
            lambda acc, bit: acc.bitwiseOR(call_function("shiftleft", one, bit)),
        )

    return array(*map(extend_mask, range(n_bands)))


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Group distinct fingerprints into size-limited buckets so that every near-duplicate pair shares one."""
    n_bands = max_distance + 1
    # A bucket above this size has an unmasked bit for every band, so splitting always makes progress.
    max_size = max(bucket_size, 2**max_distance)
    initial_masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    pending = fingerprints.withColumn("masks", lit(initial_masks.view(np.int64)))
    finalized = []
    while True:
        members = pending.select("fingerprint", explode("masks").alias("mask"))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        oversized_counts = (
            members.groupBy(*_BUCKET_KEY).count().filter(col("count") > max_size)
        )
        oversized = materialize(
            oversized_counts.select(
                *_BUCKET_KEY, _refine_mask(col("mask"), n_bands).alias("masks")
            )
        )
        if oversized.isEmpty():
            break
        finalized.append(join_null_safe(members, oversized, _BUCKET_KEY, "left_anti"))
        pending = materialize(
            join_null_safe(members, oversized, _BUCKET_KEY).select(
                "fingerprint", "masks"
            )
        )
    buckets = (
        reduce(DataFrame.union, finalized, members)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return buckets.filter(size("members") > 1).select("members")


def _link_within_buckets(batches: Batches, max_distance: int) -> Batches:
    """Yield only a spanning forest of the near-duplicate pairs, so dense buckets produce few edges."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(NUM_PIVOTS)],
        np.uint64,
    )
    for batch in batches:
        members = batch["members"]
        fingerprints, bucket_ids = (
            members.flatten().to_numpy().view(np.uint64),
            members.value_parent_indices().to_numpy(),
        )
        pivot_distances = np.stack(
            [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
        ).astype(np.int8)
        distinct, nodes = np.unique(fingerprints.view(np.int64), return_inverse=True)
        roots = np.arange(len(distinct))
        for left, right in _iter_candidate_pairs(
            pivot_distances, bucket_ids, max_distance
        ):
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _union_components(
                roots, nodes[left[is_match]], nodes[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            [distinct[non_roots], distinct[roots[non_roots]]], ["a", "b"]
        )


def _iter_candidate_pairs(
    pivot_distances: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of rows in the same bucket whose pivot distances all differ by at most ``max_distance``.

    Rows are sorted by distance to the first pivot, so pairs it rules out are never generated.
    """
    sort_keys = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    n_candidates = (
        np.searchsorted(sort_keys[order], sort_keys[order] + max_distance, "right")
        - np.arange(len(order))
        - 1
    )
    indices = np.flatnonzero(n_candidates)
    for offset in range(1, n_candidates.max(initial=0) + 1):
        indices = indices[n_candidates[indices] >= offset]
        left = order[indices]
        right = order[indices + offset]
        is_candidate = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        yield left[is_candidate], right[is_candidate]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's root, the smallest node in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
