"""Exact substring deduplication against earlier documents, using leveled suffix arrays.

A suffix array of the whole corpus is several times the corpus size and won't fit on one machine.
Suffixes are instead partitioned into *shards* by anchor (see :mod:`tarebook.llm.anchors`) to co-locate
equal prefixes. Each shard builds its own :class:`LeveledSuffixIndex` in batches of ascending ``doc_id``.

1. Shuffle the documents once into *blocks* of a few megabytes.
2. Count anchors globally to tell each block which of its anchors occur elsewhere. A suffix whose
   anchor appears in no other document can't match, which filters out most of the corpus.
3. Send the remaining suffixes and their bytes to their shards. Duplicates within a block are sent
   once, and suffixes of hot anchors are partitioned by their full prefix to avoid skew.
4. In each shard, build a suffix array per batch, merge-scan it against the levels and index it.
5. Send the matches back to their blocks, which merge them into spans and remove those spans.

Hashes are used only for routing. Matches are compared byte for byte, so the result is exact.
Between steps, all data from one sender to one target is packed into a single row, a *message*.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarebook.llm import arrays
from tarebook.llm.anchors import Segments, split_segments
from tarebook.llm.suffix_levels import LeveledSuffixIndex
from tarebook.llm.texts import SPANS_TYPE, quoted
from tarebook.operators.schema import require_columns

MATCH_BYTES = 50

_RESULT_SCHEMA = f"n_bytes long, spans {SPANS_TYPE}, kept binary"
_POSITION_FIELDS = ("starts", "windows", "twins")
_MIN_COMPRESS_BYTES = 512
_SHARED, _CROWDED = 1, 2
# Sentinel in ``twins`` for a known repeat. Other values locate an identical segment whose result is reused.
_REPEATED = -1
# Decoding with a single-byte charset lets the regex match the raw bytes of one UTF-8 character.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_UTF8_CHAR_PATTERN = r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"


@dataclass(frozen=True)
class TaskSizes:
    """Partition and batch sizing. These settings bound task memory and never affect the result."""

    block_bytes: int = 4 << 20
    census_bytes: int = 16 << 20
    shard_bytes: int = 2 << 20
    batch_suffixes: int = 1 << 16
    crowded_segments: int = 2000


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    passthrough_cols: Sequence[str] = (),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every byte covered by a ``match_bytes``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``passthrough_cols``, ``n_bytes``, the maximal removed
    ``spans`` as byte offsets, and ``kept``, the remaining UTF-8 bytes. A span may split a character.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Repeats within a document, or
    between rows with the same ``doc_id``, are kept. A text is never split across blocks, however long.
    Other columns are ignored, and empty input returns an empty result.
    """
    require_columns(
        docs, ["doc_id", "text", *passthrough_cols], "Removing repeated passages"
    )
    if match_bytes < 8:
        raise ValueError("match_bytes must be 8 at least")
    text = coalesce(col("text").cast("binary"), lit(b""))
    total_bytes = docs.select(F.sum(length(text) + 64)).first()[0] or 0
    steps = _DedupSteps(
        match_bytes,
        total_bytes // sizes.census_bytes + 1,
        total_bytes // sizes.shard_bytes + 1,
        sizes,
    )
    n_blocks = max(
        total_bytes // sizes.block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    rows = docs.select(
        pmod(xxhash64("doc_id", text), lit(n_blocks)).alias("block"),
        coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias("age"),
        text.alias("text"),
        struct("doc_id", *passthrough_cols).alias("carried"),
    )
    result_type = StructType(
        [*rows.select("carried").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    # Passthrough timestamps arrive in the session time zone, but Spark expects them back in UTC.
    arrow_schema = to_arrow_schema(result_type)
    # All three consumers of the blocks reuse the same shuffle.
    blocks = rows.groupBy("block")
    anchors = _apply_per_group(
        blocks, steps.list_anchors, _message_schema("keys", "counts")
    )
    anchor_flags = _apply_per_group(
        anchors.groupBy("target"), steps.take_census, _message_schema("verdicts")
    )
    suffixes = _apply_per_block(
        blocks,
        anchor_flags,
        steps.send_suffixes,
        _message_schema(*_POSITION_FIELDS, "ages", "text", "zipped"),
    )
    matches = _apply_per_group(
        suffixes.groupBy("target"),
        steps.match_suffixes,
        _message_schema(*_POSITION_FIELDS),
    )
    deduplicated = _apply_per_block(
        blocks,
        matches,
        lambda *tables: steps.cut_matches(*tables).cast(arrow_schema),
        result_type,
    )
    return deduplicated.select("carried.*", "n_bytes", "spans", "kept")


def drop_repeated_passages(
    docs: DataFrame, match_bytes: int = MATCH_BYTES
) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_repeats`, preserving all other columns.

    Partial UTF-8 characters left at span boundaries are removed too. Documents that lose all their
    text are dropped; those that were already null or empty are kept with empty text.
    """
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = docs.select(
        "doc_id", "text", struct("doc_id", *map(quoted, other_cols)).alias("row")
    )
    deduplicated = remove_repeats(packed, match_bytes, ["row"]).where(
        "n_bytes = 0 OR length(kept) > 0"
    )
    return deduplicated.select(
        "row.*", _drop_partial_characters(col("kept")).alias("text")
    ).select(*map(quoted, docs.columns))


def _drop_partial_characters(data: Column) -> Column:
    text = data.cast("string")
    cleaned = encode(
        regexp_replace(
            decode(data, _SINGLE_BYTE_CHARSET),
            rf"(?s)((?:{_UTF8_CHAR_PATTERN})++)|.",
            "$1",
        ),
        _SINGLE_BYTE_CHARSET,
    )
    return when(is_valid_utf8(text), text).otherwise(
        make_valid_utf8(cleaned.cast("string"))
    )


def _apply_per_group(
    groups: GroupedData, step: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    # Wrap in a lambda: Spark chooses the arguments by parameter count, and would count a method's ``self``.
    return groups.applyInArrow(lambda rows: step(rows), schema)


def _apply_per_block(
    blocks: GroupedData,
    messages: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    return blocks.cogroup(messages.groupBy("target")).applyInArrow(
        lambda rows, block_messages: step(rows, block_messages), schema
    )


def _message_schema(*payload_cols: str) -> str:
    return ", ".join(
        ["target long", "sender long", *(f"{name} binary" for name in payload_cols)]
    )


def _pack_messages(
    sender: int, targets: np.ndarray, **payloads: np.ndarray | pa.Array
) -> pa.Table:
    """Pack the payload arrays into one row per target, preserving element order."""
    order = np.argsort(targets, kind="stable")
    targets = targets[order].astype(np.int64)
    offsets = np.append(np.flatnonzero(arrays.changes(targets)), len(targets))
    columns = {
        "target": targets[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
    }
    for name, values in payloads.items():
        if isinstance(values, np.ndarray):
            columns[name] = arrays.to_binary(values[order], offsets)
        else:
            data, value_offsets = arrays.from_binary(values.take(order))
            columns[name] = arrays.to_binary(data, value_offsets[offsets])
    return pa.table(columns)


def _unpack_messages(messages: pa.Table, **dtypes: type) -> list[np.ndarray]:
    """Return the sender of each element, followed by the requested payload arrays."""
    payloads = [
        arrays.from_binary(messages[name], dtype) for name, dtype in dtypes.items()
    ]
    senders = np.repeat(messages["sender"].to_numpy(), np.diff(payloads[0][1]))
    return [senders, *(values for values, _ in payloads)]


def _compress_texts(messages: pa.Table) -> pa.Table:
    """Compress long ``text`` values into ``zipped``. The shuffle codec does poorly on scattered snippets."""
    is_long = pc.greater_equal(pc.binary_length(messages["text"]), _MIN_COMPRESS_BYTES)
    long_messages = messages.filter(is_long)
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = pa.array(map(compress, long_messages["text"].to_pylist()), pa.binary())
    long_messages = long_messages.drop_columns("text").append_column(
        "zipped", compressed
    )
    return pa.concat_tables(
        [messages.filter(pc.invert(is_long)), long_messages], promote_options="default"
    )


def _decompress_texts(messages: pa.Table) -> pa.Table:
    long_messages = messages.filter(messages["zipped"].is_valid())
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.array(
        map(decompress, long_messages["zipped"].to_pylist()), messages["text"].type
    )
    long_messages = long_messages.drop_columns("text").append_column("text", texts)
    return pa.concat_tables(
        [messages.filter(messages["zipped"].is_null()), long_messages],
        promote_options="default",
    )


class _Block:
    """A block's texts concatenated in ``doc_id`` order. Byte offsets are deterministic across reads."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("age", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = arrays.from_binary(self.rows["text"])

    def ages_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows["age"].to_numpy()[arrays.run_at(self.bounds, positions)]

    def combine(
        self, segments: Segments, match_bytes: int
    ) -> tuple[Segments, Segments, np.ndarray]:
        """Return the distinct segments, their duplicates, and the position of each duplicate's first occurrence.

        A duplicate in a later document is marked ``_REPEATED`` instead. One in the same document is a
        repeat only if its first occurrence is.
        """
        codes = arrays.factorize(segments.texts(self.data, match_bytes))
        first_starts = segments.starts[arrays.first_occurrence_indices(codes)[codes]]
        is_duplicate = first_starts != segments.starts
        duplicates = segments[is_duplicate]
        source_starts = first_starts[is_duplicate]
        source_starts[self.ages_at(source_starts) < self.ages_at(duplicates.starts)] = (
            _REPEATED
        )
        return segments[~is_duplicate], duplicates, source_starts


@dataclass(frozen=True)
class _DedupSteps:
    """The deduplication steps that Spark tasks run on each block or shard."""

    match_bytes: int
    census_shards: int
    suffix_shards: int
    sizes: TaskSizes

    def _anchors(self, block: _Block) -> tuple[Segments, np.ndarray, np.ndarray]:
        """Return the segments, the distinct anchors (packed counting shard and key), and each segment's anchor index."""
        anchor_bytes = max(8, self.match_bytes * 3 // 5)
        segments = split_segments(
            block.data, block.bounds, self.match_bytes, anchor_bytes
        )
        sharded_keys = (
            segments.keys >> 32
        ) % self.census_shards << 32 | segments.keys & 0xFFFFFFFF
        return segments, *np.unique(sharded_keys, return_inverse=True)

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        _, anchors, anchor_indices = self._anchors(block)
        counts = (
            np.bincount(anchor_indices)
            .clip(max=np.iinfo(np.uint16).max)
            .astype(np.uint16)
        )
        return _pack_messages(
            block.number, anchors >> 32, keys=anchors.astype(np.uint32), counts=counts
        )

    def take_census(self, messages: pa.Table) -> pa.Table:
        block_ids, keys, counts = _unpack_messages(
            messages, keys=np.uint32, counts=np.uint16
        )
        codes = arrays.factorize(keys)
        is_shared = np.bincount(codes) > 1
        is_hot = np.bincount(codes, counts) > self.sizes.crowded_segments
        anchor_flags = (is_shared * _SHARED + is_hot * _CROWDED).astype(np.uint8)
        return _pack_messages(
            messages["target"][0].as_py(), block_ids, verdicts=anchor_flags[codes]
        )

    def send_suffixes(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows)
        segments, _, anchor_indices = self._anchors(block)
        _, anchor_flags = _unpack_messages(
            messages.sort_by("sender"), verdicts=np.uint8
        )
        is_shared = anchor_flags & _SHARED > 0
        doc_ids = block.ages_at(segments.starts)
        sample_doc_ids = np.empty(len(anchor_flags), np.int64)
        sample_doc_ids[anchor_indices] = doc_ids
        is_shared[anchor_indices[doc_ids != sample_doc_ids[anchor_indices]]] = True
        is_candidate = is_shared[anchor_indices]
        is_hot = anchor_flags[anchor_indices] & _CROWDED > 0

        regular, regular_duplicates, regular_sources = block.combine(
            segments[is_candidate & ~is_hot], self.match_bytes
        )
        hot, hot_duplicates, hot_sources = block.combine(
            segments[is_candidate & is_hot], self.match_bytes
        )
        hot_windows = hot.single_windows(block.data, self.match_bytes)
        hot_windows, window_duplicates, window_sources = block.combine(
            hot_windows, self.match_bytes
        )

        outgoing = Segments.join([regular, hot_windows])
        duplicates = Segments.join(
            [regular_duplicates, hot_duplicates, window_duplicates]
        )
        shard_messages = _pack_messages(
            block.number,
            (outgoing.keys >> 8) % self.suffix_shards,
            starts=outgoing.starts.astype(np.int32),
            windows=outgoing.windows.astype(np.uint8),
            ages=block.ages_at(outgoing.starts),
            text=outgoing.texts(block.data, self.match_bytes),
        )
        loopback_messages = _pack_messages(
            block.number,
            np.full(len(duplicates.starts), self.suffix_shards + block.number),
            starts=duplicates.starts.astype(np.int32),
            windows=duplicates.windows.astype(np.uint8),
            twins=np.concatenate([regular_sources, hot_sources, window_sources]).astype(
                np.int32
            ),
        )
        return pa.concat_tables(
            [_compress_texts(shard_messages), loopback_messages],
            promote_options="default",
        )

    def match_suffixes(self, messages: pa.Table) -> pa.Table:
        """Find a shard's repeated suffixes. Targets past the last shard just return a block's duplicates to it."""
        shard = messages["target"][0].as_py()
        if shard >= self.suffix_shards:
            return messages.select(["sender", *_POSITION_FIELDS]).add_column(
                0, "target", messages["sender"]
            )
        block_ids, starts, windows, doc_ids, text = _unpack_messages(
            _decompress_texts(messages),
            starts=np.int32,
            windows=np.uint8,
            ages=np.int64,
            text=np.uint8,
        )
        windows = windows.astype(np.int64)
        offsets = arrays.lengths_to_offsets(windows + self.match_bytes - 1)
        suffix_index = LeveledSuffixIndex(text, self.match_bytes)
        is_repeated = np.zeros(len(text), np.bool_)
        for batch in self._batches(doc_ids, windows):
            positions = arrays.ranges(offsets[batch], windows[batch])
            is_repeated[
                suffix_index.add(positions, np.repeat(doc_ids[batch], windows[batch]))
            ] = True
        span_starts, span_ends = arrays.find_true_spans(is_repeated)
        segment_indices = arrays.run_at(offsets, span_starts)
        return _pack_messages(
            shard,
            block_ids[segment_indices],
            starts=(
                starts[segment_indices] + span_starts - offsets[segment_indices]
            ).astype(np.int32),
            windows=(span_ends - span_starts).astype(np.uint8),
            twins=np.full(len(span_starts), _REPEATED, np.int32),
        )

    def _batches(self, doc_ids: np.ndarray, windows: np.ndarray) -> list[np.ndarray]:
        """Batch segment indices in ``doc_id`` order, balancing suffix counts without splitting a document."""
        order = np.argsort(doc_ids, kind="stable")
        doc_starts = np.flatnonzero(arrays.changes(doc_ids[order]))
        batch_ids = (
            arrays.lengths_to_offsets(windows[order])[doc_starts]
            // self.sizes.batch_suffixes
        )
        return np.split(order, doc_starts[arrays.changes(batch_ids)][1:])

    def cut_matches(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        block = _Block(rows)
        _, starts, windows, source_starts = _unpack_messages(
            messages, starts=np.int32, windows=np.uint8, twins=np.int32
        )
        is_confirmed = source_starts == _REPEATED
        is_repeated = arrays.spans_to_mask(
            len(block.data),
            starts[is_confirmed],
            starts[is_confirmed] + windows[is_confirmed],
        )
        duplicates, sources = (
            arrays.ranges(span_starts[~is_confirmed], windows[~is_confirmed])
            for span_starts in (starts, source_starts)
        )
        # Propagate twice, because a source segment's windows may themselves be duplicates of other windows.
        for _ in range(2):
            is_repeated[duplicates] = is_repeated[sources]

        span_starts, span_ends = arrays.find_true_spans(is_repeated)
        # Shift each text by its row index so that spans in adjacent texts aren't merged.
        row_indices = arrays.run_at(block.bounds, span_starts)
        span_starts, span_ends = arrays.merge_spans(
            span_starts + row_indices, span_ends + row_indices + self.match_bytes - 1
        )
        shifted_offsets = block.bounds + np.arange(len(block.bounds))
        row_indices = arrays.run_at(shifted_offsets, span_starts)
        keep_mask = ~arrays.spans_to_mask(
            len(block.data), span_starts - row_indices, span_ends - row_indices
        )
        n_bytes = np.diff(block.bounds)
        text_starts = shifted_offsets[row_indices]
        n_removed = np.bincount(
            row_indices, span_ends - span_starts, len(n_bytes)
        ).astype(np.int64)
        return pa.table(
            {
                "carried": block.rows["carried"],
                "n_bytes": n_bytes,
                "spans": arrays.build_span_lists(
                    len(n_bytes),
                    row_indices,
                    span_starts - text_starts,
                    span_ends - text_starts,
                ),
                "kept": arrays.to_binary(
                    block.data[keep_mask],
                    arrays.lengths_to_offsets(n_bytes - n_removed),
                ),
            }
        )
