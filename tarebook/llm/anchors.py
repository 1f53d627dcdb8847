"""Split texts into segments so that identical byte windows always get the same partition key.

A window's *anchor* is the smallest hash among its fixed-length substrings (a minimizer, see
Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). It depends
only on the window's content. Adjacent windows usually share it, so they can be shuffled as one *segment*.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tarebook.llm.arrays import lengths_to_offsets, changes, ranges, to_binary

MAX_SEGMENT_WINDOWS = 32

_WORD_BYTES = 8
# The 64-bit golden ratio constant, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
_WINDOWS_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Runs of consecutive windows, each with a start offset, a window count and a hash partition key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> "Segments":
        return Segments(self.starts[indexer], self.windows[indexer], self.keys[indexer])

    @staticmethod
    def join(parts: list["Segments"]) -> "Segments":
        return Segments(
            np.concatenate([np.empty(0, np.int64), *(part.starts for part in parts)]),
            np.concatenate([np.empty(0, np.int64), *(part.windows for part in parts)]),
            np.concatenate([np.empty(0, np.uint64), *(part.keys for part in parts)]),
        )

    def texts(self, data: np.ndarray, window_bytes: int) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        lengths = self.windows + window_bytes - 1
        max_length = MAX_SEGMENT_WINDOWS + window_bytes
        sliding_view = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, max_length)), max_length
        )
        offsets = lengths_to_offsets(lengths)
        buffer = np.empty(offsets[-1], np.uint8)
        for chunk_start in range(0, len(lengths), _WINDOWS_PER_CHUNK):
            chunk = slice(
                chunk_start, min(chunk_start + _WINDOWS_PER_CHUNK, len(lengths))
            )
            in_segment = np.arange(max_length) < lengths[chunk, None]
            buffer[offsets[chunk.start] : offsets[chunk.stop]] = sliding_view[
                self.starts[chunk]
            ][in_segment]
        return to_binary(buffer, offsets)

    def single_windows(self, data: np.ndarray, window_bytes: int) -> "Segments":
        """Return one segment per window, keyed by a hash of all the window's bytes."""
        starts = ranges(self.starts, self.windows)
        keys = np.zeros(len(starts), np.uint64)
        for offset in [
            *range(0, window_bytes - _WORD_BYTES, _WORD_BYTES),
            window_bytes - _WORD_BYTES,
        ]:
            keys = _mix_hash(keys + _words(data)[starts + offset])
        return Segments(starts, np.ones_like(starts), keys)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Group the windows of ``data`` into segments, skipping those that cross a text boundary in ``offsets``."""
    tail_lengths = np.minimum(np.diff(offsets), window_bytes - 1)
    is_valid_start = np.ones(len(data), np.bool_)
    is_valid_start[ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    chunks = []
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_bytes - 1],
            anchor_bytes,
        )
        anchors = _sliding_minima(hashes, window_bytes - anchor_bytes + 1)
        valid_mask = is_valid_start[chunk_start : chunk_start + len(anchors)]
        starts = np.flatnonzero(changes(anchors) | changes(valid_mask))
        runs = Segments(
            chunk_start + starts,
            np.diff(starts, append=len(anchors)),
            _mix_hash(anchors[starts]),
        )
        chunks.append(runs[valid_mask[starts]])
    return _split_long_runs(Segments.join(chunks))


def _split_long_runs(runs: Segments) -> Segments:
    """Split runs longer than ``MAX_SEGMENT_WINDOWS``, since periodic text keeps the same anchor indefinitely."""
    split_counts = -(-runs.windows // MAX_SEGMENT_WINDOWS)
    offsets = ranges(np.zeros_like(split_counts), split_counts) * MAX_SEGMENT_WINDOWS
    runs = runs[np.repeat(np.arange(len(split_counts)), split_counts)]
    return Segments(
        runs.starts + offsets,
        np.minimum(runs.windows - offsets, MAX_SEGMENT_WINDOWS),
        runs.keys,
    )


def _words(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(0, len(data) - _WORD_BYTES + 1), "<u8", data, strides=(1,))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = _mix_hash(_words(data))
    hashed_bytes = _WORD_BYTES
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        hashed_bytes = hashed_bytes + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
