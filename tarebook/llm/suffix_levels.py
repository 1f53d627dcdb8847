"""Leveled suffix arrays using the logarithmic method (Bentley and Saxe, "Decomposable Searching Problems I", 1980)."""

from dataclasses import dataclass

import numpy as np

from tarebook.llm.arrays import changes


@dataclass(frozen=True)
class SuffixArrayLevel:
    """The suffix array of ``batches`` consecutive batches, with one suffix for each distinct prefix."""

    suffixes: np.ndarray
    batches: int


class LeveledSuffixIndex:
    """Incremental index over the suffixes of ``text`` that detects repeats of earlier documents.

    Suffixes are sorted by their first ``match_bytes`` bytes only, since longer matches add no information.
    There is at most one level of each size (1, 2, 4, ... batches), so each suffix is merged only a
    logarithmic number of times.
    """

    def __init__(self, text: np.ndarray, match_bytes: int) -> None:
        self._prefixes = np.ndarray(
            max(0, len(text) - match_bytes + 1), f"S{match_bytes}", text, strides=(1,)
        )
        self.levels: list[SuffixArrayLevel] = []

    def add(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Index a batch and return the positions whose prefix also occurs in a document with a smaller id.

        ``doc_ids`` must be in ascending order and greater than those of all earlier batches.
        """
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        suffixes = positions[order]
        doc_ids = doc_ids[order]
        is_group_start = changes(prefixes[order])
        distinct = suffixes[is_group_start]
        group_ids = np.cumsum(is_group_start) - 1
        is_new = np.ones(len(distinct), np.bool_)
        for level in self.levels:
            is_new[is_new] = ~self._merge_scan(level.suffixes, distinct[is_new])
        self._push(SuffixArrayLevel(distinct[is_new], 1))
        return suffixes[
            ~is_new[group_ids] | (doc_ids > doc_ids[is_group_start][group_ids])
        ]

    def _merge(
        self, older: np.ndarray, newer: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged suffix array and the indices of the ``newer`` suffixes within it."""
        combined = np.concatenate([older, newer])
        # NumPy's stable sort recognises the two sorted runs and merges them in one pass.
        order = np.argsort(self._prefixes[combined], kind="stable")
        return combined[order], np.flatnonzero(order >= len(older))

    def _merge_scan(self, level: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """Return a mask of the batch suffixes found in the level, by checking each one's predecessor after merging."""
        merged, indices = self._merge(level, batch)
        return (indices > 0) & (
            self._prefixes[merged[indices - 1]] == self._prefixes[batch]
        )

    def _push(self, level: SuffixArrayLevel) -> None:
        while self.levels and self.levels[-1].batches == level.batches:
            merged, _ = self._merge(self.levels.pop().suffixes, level.suffixes)
            level = SuffixArrayLevel(merged, 2 * level.batches)
        self.levels.append(level)
