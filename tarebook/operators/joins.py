"""Helpers for joining aggregates back to their source rows and pre-filtering wide rows before a join."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitwise_not,
    broadcast,
    call_function,
    col,
    conv,
    explode,
    get,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tarebook.session import LOOKUP_ROWS, smallest_heap
from tarebook.storage.scratch import materialize

# Bucket size of Spark's bitmap functions, and the maximum number of buckets per filter (16 MiB in total).
_PAGE_BYTES, _MAX_PAGES = 4096, 4096
_BYTES_PER_KEY = 8
# Offsets of the six-bit hash fields that select which bits a key sets within one filter word.
_HASH_BIT_OFFSETS = (46, 52, 58)
# Estimated size of a narrow row in a broadcast. A broadcast may use up to an eighth of the heap.
_LOOKUP_ROW_BYTES = 160
_HEAP_PER_LOOKUP_ROW = 8 * _LOOKUP_ROW_BYTES


def join_null_safe(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame with one row per join key.

    Null keys match each other. Null-safe equality also gives ``summary_df`` its own exchange,
    which adaptive query execution needs to broadcast it based on its runtime size or, if it is too
    large, to split the skewed key: AQE can't split a join that reads directly from an aggregate.
    """
    aliases = {key: f"summary_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, wide_columns: Sequence[str] = ()) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of narrow rows if its row count is within the limit.

    Spark's own threshold ignores how much the other side of a join would shuffle. The DataFrame is
    returned unchanged if it is too large or if the session has disabled broadcast joins.
    ``wide_columns`` are measured in bytes and counted as the equivalent number of narrow rows.
    """
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    extra_rows = (
        octet_length(to_json(struct(*wide_columns))) / _LOOKUP_ROW_BYTES
        if wide_columns
        else lit(0)
    )
    (weighted_count,) = df.agg(F.sum(1 + extra_rows)).first()
    can_broadcast = (weighted_count or 0) <= min(
        LOOKUP_ROWS.of(spark), smallest_heap(spark) // _HEAP_PER_LOOKUP_ROW
    )
    return broadcast(df) if can_broadcast else df


def bloom_filter(keys: DataFrame, name: str) -> Column:
    """Return a predicate that matches every value of column ``name`` in ``keys``, with few false positives.

    The bitmap has a bounded size, so it avoids shuffling wide rows even when the keys can't be broadcast.
    """
    bitmap = _build_bitmap(keys, lambda words: [pmod(xxhash64(name), lit(64 * words))])
    bit_index = pmod(xxhash64(name), lit(8 * len(bitmap)))
    byte = conv(
        F.hex(substring(lit(bitmap), shiftright(bit_index, 3) + 1, 1)), 16, 10
    ).cast("int")
    return getbit(byte, bit_index % 8) == 1


def composite_bloom_filter(keys: DataFrame, names: Sequence[str]) -> Column:
    """Like :func:`bloom_filter`, but supports composite keys and scales to millions of them."""
    return _might_contain_hash(keys.select(xxhash64(*names).alias("hash")), names)


def duplicate_key_bloom_filter(rows: DataFrame, names: Sequence[str]) -> Column:
    """Return a predicate that matches all duplicate keys, with few false positives. Only hashes are shuffled."""
    hash_counts = rows.groupBy(xxhash64(*names).alias("hash")).count()
    return _might_contain_hash(
        materialize(hash_counts.filter("count > 1").select("hash")), names
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Null-safe anti-join wide rows against the materialized ``keys``. Only Bloom filter matches are joined."""
    might_match = bloom_filter(
        keys.select(col(name).cast(rows.schema[name].dataType)), name
    )
    matches = rows.filter(might_match)
    excluded = keys.select(col(name).alias("unwanted"))
    return rows.filter(~might_match).union(
        matches.join(excluded, matches[name].eqNullSafe(excluded[0]), "left_anti")
    )


def _build_bitmap(
    keys: DataFrame, get_bit_indexes: Callable[[int], list[Column]]
) -> bytes:
    """Build a filter bitmap. ``get_bit_indexes`` takes its size in 64-bit words and returns the bits a key sets."""
    num_pages = min(keys.count() * _BYTES_PER_KEY // _PAGE_BYTES + 1, _MAX_PAGES)
    bit_index = col("bit")
    bits_df = keys.select(
        explode(array(*get_bit_indexes(_PAGE_BYTES * num_pages // 8))).alias("bit")
    )
    by_page = bits_df.groupBy(bitmap_bucket_number(bit_index + 1))
    page_bitmaps = dict(
        by_page.agg(bitmap_construct_agg(bitmap_bit_position(bit_index + 1))).collect()
    )
    return b"".join(
        page_bitmaps.get(page + 1, bytes(_PAGE_BYTES)) for page in range(num_pages)
    )


def _might_contain_hash(hashes: DataFrame, names: Sequence[str]) -> Column:
    """Return a Bloom filter predicate. Several bits per key keep false positives rare even at the maximum size.

    The bitmap is passed as a scalar subquery, because a literal would be printed in every query plan description.
    """

    def get_bit_indexes(words: int) -> list[Column]:
        word_index, bits = _word_and_bits(col("hash"), words)
        return [64 * word_index + bit for bit in bits]

    words = np.frombuffer(_build_bitmap(hashes, get_bit_indexes), "<i8")
    bitmap_df = hashes.sparkSession.createDataFrame(pa.table({"words": [words]}))
    word_index, bits = _word_and_bits(xxhash64(*names), len(words))
    key_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), map(_bit_mask, bits))
    return key_mask.bitwiseAND(bitwise_not(get(bitmap_df.scalar(), word_index))) == 0


def _word_and_bits(key_hash: Column, words: int) -> tuple[Column, list[Column]]:
    bits = [
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    ]
    return pmod(key_hash, lit(words)).cast("int"), bits


def _bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), number)
