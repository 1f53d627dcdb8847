"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Documents are indexed within their existing partitions, without a shuffle. The index doesn't depend
on any benchmark, so it can be stored and reused for new benchmarks.

Words are the runs of ``a-z``, digits and non-ASCII characters after ``A-Z`` is lower-cased.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from tarebook.llm import arrays
from tarebook.llm.fm_index import Bits, FMIndex, WaveletTree
from tarebook.llm.texts import (
    SPANS_TYPE,
    Words,
    iter_batch_slices,
    to_utf8_bytes,
    with_text_metrics,
)
from tarebook.operators.joins import anti_join_keys
from tarebook.operators.schema import require_columns
from tarebook.operators.tasks import Batches, Rows, map_batches, map_rows
from tarebook.storage.filesystem import Folder
from tarebook.storage.scratch import materialize, scratch_path

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
# The benchmark is prepared and searched in blocks of at most this much text, plus one item.
BLOCK_BYTES = 4 << 20

_SEPARATORS = bytes(
    byte for byte in range(128) if not (chr(byte).islower() or chr(byte).isdigit())
)
# Symbol 1 terminates each document so that no phrase matches across documents. Word IDs start after it.
_FIRST_WORD_ID = 2
_INDEX_SCHEMA = (
    "doc_ids array<long>, word_counts array<long>, vocabulary binary, "
    "wavelet_levels array<binary>, sampled binary, samples binary"
)
_HITS_SCHEMA = "shard long, place int, starts array<long>, ends array<long>, item_ids array<string>"


def index_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Materialize a table with one FM-index per ``shard_bytes`` of text. A longer document gets its own shard."""
    require_columns(docs, ["doc_id", "text"], "Indexing a corpus")

    def index_shards(batches: Batches) -> Rows:
        for batch in batches:
            for shard_slice in iter_batch_slices(batch["text"], shard_bytes):
                yield _index_shard(
                    batch["doc_id"][shard_slice].to_pylist(),
                    batch["text"][shard_slice].to_pylist(),
                )

    inputs = docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return materialize(
        map_batches(inputs, index_shards, _INDEX_SCHEMA).withColumn(
            "shard", monotonically_increasing_id()
        )
    )


def find_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the index for every window of ``window_words`` words in the benchmark items (``item_id``, ``text``).

    Returns one row per indexed row, including duplicates: ``doc_id``, ``n_words``, the merged ``spans``
    of matched words as word offsets, their total length ``n_hit``, the sorted ``item_ids`` as strings,
    and ``contaminated``, which is true if at least one word and ``threshold_percent`` of all words match.

    An item shorter than the window is searched whole. Null and empty texts have no words, so they never
    match. A null ``item_id`` becomes the empty string, duplicate item IDs are reported once, and an empty
    benchmark matches nothing. Other columns are ignored.
    """
    require_columns(benchmark, ["item_id", "text"], "A benchmark")
    block_dir = scratch_path(index.sparkSession, "benchmark")
    hits = (
        _search_index(
            index,
            block_dir,
            _write_benchmark_blocks(benchmark, block_dir, window_words, block_bytes),
        )
        .groupBy("shard", "place")
        .agg(
            *(
                sort_array(flatten(collect_list(name))).alias(name)
                for name in ("starts", "ends", "item_ids")
            )
        )
    )
    docs = index.select(
        "shard", posexplode(arrays_zip("doc_ids", "word_counts")).alias("place", "doc")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        docs.join(_with_merged_spans(hits), ["shard", "place"], "left")
        .select(
            col("doc.doc_ids").alias("doc_id"),
            col("doc.word_counts").alias("n_words"),
            coalesce("spans", array()).alias("spans"),
            array_distinct(coalesce("item_ids", array())).alias("item_ids"),
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (col("n_hit") > 0)
            & (100 * col("n_hit") >= threshold_percent * col("n_words")),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every row whose ``doc_id`` appears in a contaminated row. Other rows are returned unchanged."""
    contamination = find_contamination(index_corpus(docs), benchmark)
    return anti_join_keys(
        docs,
        materialize(contamination.filter("contaminated").select("doc_id")),
        "doc_id",
    )


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove the words in ``spans`` from ``text``. Expects documents joined with their contamination results."""

    def strip_spans(
        texts: list[bytes], spans_per_doc: list[list[dict] | None]
    ) -> dict[str, list[bytes]]:
        words, cleaned_texts = _words(texts), []
        for text, first_word, spans in zip(texts, words.bounds, spans_per_doc):
            offsets = [0]
            for span in spans or []:
                last_word = first_word + span["end"] - 1
                offsets += [
                    words.starts[first_word + span["start"]],
                    words.starts[last_word] + words.lengths[last_word],
                ]
            cleaned_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(offsets[::2], [*offsets[1::2], None])
                )
            )
        return {"text": cleaned_texts}

    return with_text_metrics(
        docs, strip_spans, "text string", to_utf8_bytes("text"), col("spans")
    )


def _words(texts: list[bytes]) -> Words:
    return Words.split([text.lower() for text in texts], _SEPARATORS)


def _index_shard(doc_ids: list[int], texts: list[bytes]) -> dict:
    words = _words(texts)
    index = FMIndex.of(np.insert(words.ids + _FIRST_WORD_ID, words.bounds[1:], 1))
    return {
        "doc_ids": doc_ids,
        "word_counts": words.counts,
        "vocabulary": b" ".join(words.vocabulary.to_numpy(zero_copy_only=False)),
        "wavelet_levels": [level.packed for level in index.transform.levels],
        "sampled": index.sampled.packed,
        "samples": index.samples.tobytes(),
    }


@dataclass(frozen=True)
class _Phrases:
    """A benchmark block's distinct windows. Window ``w`` occurs in ``items[item_bounds[w]:item_bounds[w + 1]]``."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(
        cls, item_ids: list[str], texts: list[bytes], window_words: int
    ) -> "_Phrases":
        words = _words(texts)
        n_windows = np.where(
            words.counts > 0, np.maximum(words.counts - window_words + 1, 1), 0
        )
        starts = arrays.ranges(words.bounds[:-1], n_windows)
        items = np.repeat(np.arange(len(texts)), n_windows)
        lengths = np.minimum(words.counts, window_words)[items]
        window_ids = lengths
        for offset in range(window_words):
            word_ids = words.ids[starts + np.minimum(offset, lengths - 1)]
            window_ids = arrays.factorize(window_ids * len(words.vocabulary) + word_ids)
        first_idx = arrays.first_occurrence_indices(window_ids)
        item_bounds = arrays.lengths_to_offsets(np.bincount(window_ids))
        items_by_window = items[np.argsort(window_ids)]
        return cls(
            words.vocabulary,
            words.ids,
            starts[first_idx],
            lengths[first_idx],
            items_by_window,
            item_bounds,
            item_ids,
        )

    def pack(self) -> pa.Buffer:
        """Serialize to a single-row Arrow IPC stream with one list column per field."""
        fields = {name: pa.array(values) for name, values in vars(self).items()}
        table = pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in fields.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return sink.getvalue()

    @classmethod
    def unpack(cls, packed: bytes) -> "_Phrases":
        batch = pa.ipc.open_stream(packed).read_next_batch()
        vocabulary, *numeric_fields, item_ids = (
            column.values for column in batch.columns
        )
        return cls(
            vocabulary,
            *(values.to_numpy() for values in numeric_fields),
            item_ids.to_pylist()
        )


def _write_benchmark_blocks(
    benchmark: DataFrame, block_dir: str, window_words: int, block_bytes: int
) -> list[str]:
    """Write each block's windows to a file from the executors. Return the file names from successful task attempts."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), to_utf8_bytes("text").alias("text")
    )
    total_bytes = (
        items.agg(F.sum(length("item_id") + length("text") + 1)).first()[0] or 0
    )

    def write_blocks(rows: Rows) -> Rows:
        for phrases in _iter_phrase_blocks(rows, window_words, block_bytes):
            name = uuid.uuid4().hex
            Folder(block_dir).write(name, [phrases.pack()])
            yield {"name": name}

    return [
        name
        for (name,) in map_rows(
            items.repartition(total_bytes // block_bytes + 1),
            write_blocks,
            "name string",
        ).collect()
    ]


def _iter_phrase_blocks(
    items: Rows, window_words: int, block_bytes: int
) -> Iterator[_Phrases]:
    item_ids, texts, size = [], [], 0
    for item in items:
        item_ids.append(item["item_id"])
        texts.append(item["text"])
        size += len(item["item_id"]) + len(item["text"]) + 1
        if size >= block_bytes:
            yield _Phrases.of(item_ids, texts, window_words)
            item_ids, texts, size = [], [], 0
    if texts:
        yield _Phrases.of(item_ids, texts, window_words)


def _search_index(
    index: DataFrame, block_dir: str, block_names: list[str]
) -> DataFrame:
    """Search the index in a single scan. Each task searches its shards for one benchmark block at a time."""

    def search_shards(shards: Rows) -> Rows:
        folder = Folder(block_dir)
        for shard in shards:
            for name in block_names:
                yield from _search_shard(shard, _Phrases.unpack(folder.read(name)))

    return materialize(map_rows(index, search_shards, _HITS_SCHEMA))


def _search_shard(shard: dict, phrases: _Phrases) -> Rows:
    doc_offsets = arrays.lengths_to_offsets(np.array(shard["word_counts"]) + 1)
    transform = WaveletTree(
        doc_offsets[-1] + 1, [Bits(level) for level in shard["wavelet_levels"]]
    )
    index = FMIndex(
        transform, Bits(shard["sampled"]), np.frombuffer(shard["samples"], "<i4")
    )
    shard_word_ids = pc.index_in(
        phrases.vocabulary, pa.array(shard["vocabulary"].split(), pa.binary())
    )
    symbols = (
        pc.add(shard_word_ids, _FIRST_WORD_ID)
        .fill_null(-1)
        .to_numpy()[phrases.word_ids]
    )

    lows, highs = index.search(symbols, phrases.starts, phrases.lengths)
    positions = index.locate(arrays.ranges(lows, highs - lows))
    sort_order = np.argsort(positions)
    positions = positions[sort_order]
    windows = np.repeat(np.arange(len(lows)), highs - lows)[sort_order]
    hit_offsets = np.searchsorted(positions, doc_offsets)
    for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
        doc_hits = slice(hit_offsets[doc_idx], hit_offsets[doc_idx + 1])
        starts = positions[doc_hits] - doc_offsets[doc_idx]
        unique_windows = np.unique(windows[doc_hits])
        starts, ends = arrays.merge_spans(
            starts, starts + phrases.lengths[windows[doc_hits]]
        )
        item_starts = phrases.item_bounds[unique_windows]
        item_ends = phrases.item_bounds[unique_windows + 1]
        items = np.unique(
            phrases.items[arrays.ranges(item_starts, item_ends - item_starts)]
        )
        yield {
            "shard": shard["shard"],
            "place": doc_idx,
            "starts": starts,
            "ends": ends,
            "item_ids": [phrases.item_ids[item] for item in items],
        }


def _with_merged_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans found by different benchmark blocks.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    spans = arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)
    return hits.withColumn("spans", spans).drop("starts", "ends")
