"""An FM-index over words (Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000).

All searches are vectorized, so many phrases can be looked up in one batch.
"""

from dataclasses import dataclass

import numpy as np

from tarebook.llm.arrays import lengths_to_offsets, changes

SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while tied.size:
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_group_start = changes(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.roll(is_group_start, -1))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


class Bits:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._words = np.frombuffer(packed, "<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.ones = int(self._before[-1])

    @classmethod
    def of(cls, flags: np.ndarray) -> "Bits":
        return cls(
            np.packbits(flags, bitorder="little")
            .tobytes()
            .ljust(len(flags) // 64 * 8 + 8, b"\0")
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


@dataclass(frozen=True)
class WaveletTree:
    """A wavelet tree with each level's nodes in one bit vector (Claude and Navarro's wavelet matrix).

    The levels branch on the least significant bit first, so the leaves are sorted by symbol. Descending
    from a position therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    size: int
    levels: list[Bits]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletTree":
        levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            levels.append(Bits.of(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(len(symbols), levels)

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to sorted order (LF mapping) using ``symbols``, or by default the symbols stored there."""
        for bit, level in enumerate(self.levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(
                is_set, self.size - level.ones + ranks, positions - ranks
            )
        return positions


@dataclass(frozen=True)
class FMIndex:
    """The Burrows-Wheeler transform of a text, with a sampled suffix array."""

    transform: WaveletTree
    sampled: Bits
    samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> "FMIndex":
        """Index a text of positive symbols."""
        symbols = np.append(text, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        return cls(
            WaveletTree.of(symbols[suffixes - 1]),
            Bits.of(is_sampled),
            suffixes[is_sampled].astype("<i4"),
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start:start + length]``. Negative symbols never match.

        Returns two rows: the start and end of each phrase's suffix array interval.
        """
        intervals = np.zeros((2, len(starts)), np.int64)
        unknown_counts = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(
            unknown_counts[starts] == unknown_counts[starts + lengths]
        )
        intervals[1, active] = self.transform.size
        n_matched = 0
        while active.size:
            n_matched += 1
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched]
            intervals[:, active] = self.transform.sorted_places(
                intervals[:, active], prev_symbols
            )
            active = active[
                (intervals[0, active] < intervals[1, active])
                & (lengths[active] > n_matched)
            ]
        return intervals

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping back to the nearest sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_places(rows[~is_sampled])
        return positions
