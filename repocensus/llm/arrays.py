"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized element gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of ``texts`` of at most ``max_bytes``. An oversized text gets its own."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


class UnionFind:
    """Disjoint sets over ``range(size)``, used to reduce a graph to fewer than ``size`` edges."""

    LINKS = "node bigint, root bigint"

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of corresponding ``left`` and ``right`` elements."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents

    def links(self, node_ids: np.ndarray) -> pa.Table:
        """Return ``node, root`` edges from each non-root node to the smallest ID in its set."""
        min_ids = node_ids.copy()
        np.minimum.at(min_ids, self.roots, node_ids)
        roots = min_ids[self.roots]
        return pa.table(
            {"node": node_ids[node_ids != roots], "root": roots[node_ids != roots]}
        )
