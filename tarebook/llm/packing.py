"""Pack tokenized documents into sequences of bounded length using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Pieces of equal length
are interchangeable, so the algorithm runs on a length histogram, which has at most ``capacity`` entries
regardless of corpus size. The packing is computed globally, and Spark then assigns the pieces to bins.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    try_element_at,
)

from tarebook.llm.token_ids import ID_TYPE
from tarebook.operators.schema import require_columns
from tarebook.storage.scratch import materialize

SEQUENCE_CAPACITY = 1024

_RUNS_SCHEMA = "length long, runs array<struct<first_rank: long, first_sequence: long, per_bin: long, offset: long>>"


def split_into_pieces(
    docs: DataFrame, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Append ``eos_id`` to each document's ``ids`` and split longer documents into pieces of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the piece's ``ids``. Only a document's first
    piece may be shorter. Null and empty ``ids`` produce one piece containing only the EOS token.
    """
    require_columns(docs, ["doc_id", "ids"], "Cutting pieces")
    ids_with_eos = concat(
        coalesce("ids", lit(b"")), lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    last_idx = floor(F.length("ids") / ID_TYPE.itemsize) - 1
    end = last_idx % capacity + 1 + col("piece") * capacity
    start = greatest(end - capacity, lit(0))
    return (
        docs.select("doc_id", ids_with_eos.alias("ids"))
        .withColumn(
            "piece", explode(sequence(lit(0), floor(last_idx / capacity).cast("int")))
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substring(
                "ids", start * ID_TYPE.itemsize + 1, (end - start) * ID_TYPE.itemsize
            ).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` (consecutive from 0) and ``offset`` columns.

    Duplicate rows are packed too, and rows of equal length are assigned in arbitrary order. Empty input gives
    empty output. Both columns are null for rows whose length is null or outside 1 to ``capacity``.
    """
    require_columns(pieces, ["length"], "Packing")
    length = col("length").cast("long")
    inputs = materialize(
        pieces.select(
            struct("*").alias("row"), length, spark_partition_id().alias("part")
        )
    )
    # Rank per partition to avoid skew: a common length, such as full capacity, would otherwise go to one task.
    partition_counts = materialize(
        inputs.filter(length.between(1, capacity)).groupBy("length", "part").count()
    )
    histogram = dict(partition_counts.groupBy("length").sum("count").collect())
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    )
    ranked = (
        inputs.withColumn("place", col("_metadata.row_index"))
        .join(
            partition_counts.withColumn("before", rank_offset),
            ["length", "part"],
            "left",
        )
        .withColumn("rank", col("before") + local_rank)
    )
    runs = pieces.sparkSession.createDataFrame(
        _runs_by_length(histogram, capacity), _RUNS_SCHEMA
    )
    run = try_element_at(
        F.filter("runs", lambda candidate: candidate["first_rank"] <= col("rank")),
        lit(-1),
    )
    assigned = ranked.join(broadcast(runs), "length", "left").select(
        "row", "length", "rank", run.alias("run")
    )
    sequence_id = expr("run.first_sequence + (rank - run.first_rank) div run.per_bin")
    offset = expr("run.offset + (rank - run.first_rank) % run.per_bin * length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of consecutive bins that use it.

    Each bin is filled greedily with the largest pieces that fit. Its smallest piece is then replaced
    by the best-fitting pair of unpacked pieces, if that leaves less unused space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available = remaining.copy()
        lengths = []
        free_space = capacity
        while (candidates := np.flatnonzero(available[: free_space + 1])).size:
            largest = int(candidates[-1])
            n_pieces = min(int(available[largest]), free_space // largest)
            lengths += [largest] * n_pieces
            available[largest] -= n_pieces
            free_space -= largest * n_pieces
        pair = _find_best_pair(available, free_space + lengths[-1])
        if len(lengths) > 1 and sum(pair) > lengths[-1]:
            lengths[-1:] = pair
        # The same pattern would be chosen again while enough pieces remain, so emit those bins together.
        pattern = Counter(lengths)
        n_bins = min(
            int(remaining[length]) // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= n_bins * per_bin
        yield lengths, n_bins


def _find_best_pair(available: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within ``free_space``, or ``[]`` if no pair fits."""
    lengths = np.repeat(np.arange(free_space), np.minimum(available[:free_space], 2))
    larger_idx = np.arange(len(lengths))
    smaller_idx = (
        np.minimum(np.searchsorted(lengths, free_space - lengths, "right"), larger_idx)
        - 1
    )
    sums = np.where(smaller_idx >= 0, lengths + lengths[smaller_idx], 0)
    if not sums.any():
        return []
    # Ties go to the most balanced pair, which saves the small pieces for later gaps.
    best_idx = sums.argmax()
    return [int(lengths[best_idx]), int(lengths[smaller_idx[best_idx]])]


def _runs_by_length(histogram: Mapping[int, int], capacity: int) -> list[tuple]:
    """For each length, map ranges of piece ranks to runs of bins with the same packing pattern."""
    runs = defaultdict(list)
    next_rank = Counter()
    next_sequence_id = 0
    for lengths, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, per_bin in Counter(lengths).items():
            runs[length].append((next_rank[length], next_sequence_id, per_bin, offset))
            next_rank[length] += n_bins * per_bin
            offset += length * per_bin
        next_sequence_id += n_bins
    return list(runs.items())
