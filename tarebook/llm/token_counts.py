"""Count tokens without materializing them, using a transducer and a parallel prefix scan over chunks.

Texts are split into fixed-length chunks, regardless of word boundaries. A chunk's *state map* gives
the exit state and the number of tokens emitted for each possible entry state.
All chunks in a batch are processed in parallel, and their maps are composed by recursive doubling. See
Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines" (2014).
"""

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from tarebook.llm import arrays
from tarebook.llm.texts import BroadcastValue, to_utf8_bytes, with_text_metrics
from tarebook.llm.transducer import START_STATE, Transducer, Vocabulary
from tarebook.operators.schema import require_columns

CHUNK_LENGTH = 96
CHUNKS_PER_SCAN = 4096
# To bound memory, a worker clears its compiled transitions once they exceed this count.
MAX_TRANSITIONS = 1_200_000


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, replacing existing columns of the same name.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token that appears
    in the text counts as one token. Null text has zero tokens. Rows are counted independently, so
    duplicate rows and empty input need no special handling. Texts of any length are scanned in chunks.
    """
    require_columns(docs, ["text"], "Counting tokens")
    # The broadcast size depends only on the tokenizer. Workers reuse it, with its compiled transitions, across tasks.
    transducer_broadcast = BroadcastValue(
        docs.sparkSession, Transducer(Vocabulary(tokenizer_path))
    )

    def compute_counts(texts: list[bytes]) -> dict:
        counts = count_tokens(
            transducer_broadcast.value, [text.decode() for text in texts], chunk_length
        )
        return {"n_bytes": [len(text) for text in texts], "n_tokens": counts}

    return with_text_metrics(
        docs, compute_counts, "n_bytes long, n_tokens long", to_utf8_bytes("text")
    )


def count_tokens(
    transducer: Transducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Count tokens per text. Texts are padded to whole chunks with spaces, which end the last word and add no tokens."""
    inputs = [transducer.vocabulary.symbols(text) for text in texts]
    chunk_counts = [len(text) // chunk_length + 1 for text in inputs]
    joined = "".join(
        text.ljust(n_chunks * chunk_length)
        for text, n_chunks in zip(inputs, chunk_counts)
    )
    counts = [np.empty(0, np.int64)]
    state = START_STATE
    for start in range(0, len(joined), CHUNKS_PER_SCAN * chunk_length):
        if transducer.transitions > MAX_TRANSITIONS:
            state = transducer.forget(state)
        code_points = joined[start : start + CHUNKS_PER_SCAN * chunk_length].encode(
            "utf-32-le", "surrogatepass"
        )
        cumulative_counts, state = scan_chunks(
            transducer,
            np.frombuffer(code_points, "<i4").reshape(-1, chunk_length),
            state,
        )
        counts.append(np.diff(cumulative_counts))
    return arrays.run_sums(
        np.concatenate(counts), arrays.lengths_to_offsets(chunk_counts)
    )


def scan_chunks(
    transducer: Transducer, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, int]:
    """Return the cumulative token counts (before each chunk and after the last) and the final state.

    After round ``r``, every map spans ``2**r`` chunks and the state path through that many chunks is known.
    """
    entries, exits, counts = _build_state_maps(transducer, chunks, entry_state)
    successors = np.append(np.searchsorted(entries, exits), len(entries))
    counts = np.append(counts, 0)
    path = np.searchsorted(entries, [entry_state])
    cumulative_counts = np.zeros(1, np.int64)
    while len(path) <= len(chunks):
        path, cumulative_counts = np.append(path, successors[path]), np.append(
            cumulative_counts, cumulative_counts + counts[path]
        )
        successors, counts = successors[successors], counts + counts[successors]
    return cumulative_counts[: len(chunks) + 1], int(
        exits[path[len(chunks) - 1]] & 0xFFFFFFFF
    )


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state map for the start state and every possible exit state of the previous chunk.

    Entries and exits pack a chunk index in the high 32 bits and a state in the low 32. States converge
    within a few characters, so two rounds usually suffice. In periodic text they don't, so each new state
    is run speculatively on a growing number of subsequent chunks. No round costs more than the first.
    """
    entries = exits = counts = np.empty(0, np.int64)
    pending = np.append(entry_state, np.arange(1, len(chunks)) << 32 | START_STATE)
    lookahead = 1
    while pending.size:
        candidates = pending[:, None] + (
            np.arange(min(lookahead, len(chunks) // len(pending))) << 32
        )
        new_entries = np.setdiff1d(candidates[candidates >> 32 < len(chunks)], entries)
        states, emitted = transducer.run(
            new_entries & 0xFFFFFFFF, chunks[new_entries >> 32]
        )
        table = np.hstack(
            [
                [entries, exits, counts],
                [new_entries, (new_entries >> 32) + 1 << 32 | states, emitted],
            ]
        )
        entries, exits, counts = table[:, np.argsort(table[0])]
        pending = np.unique(
            _find_unresolved_exits(entries, exits)[np.searchsorted(entries, pending)]
        )
        pending = pending[pending >> 32 < len(chunks)]
        lookahead = 2 * lookahead
    return entries, exits, counts


def _find_unresolved_exits(entries: np.ndarray, exits: np.ndarray) -> np.ndarray:
    """Follow the path from each entry and return the first exit that is not yet in ``entries``."""
    while True:
        indices = np.searchsorted(entries, exits).clip(max=len(entries) - 1)
        is_resolved = entries[indices] == exits
        if not is_resolved.any():
            return exits
        exits = np.where(is_resolved, exits[indices], exits)
