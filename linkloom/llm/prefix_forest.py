"""An LSH forest index over one shard of vectors (based on Bawa, Condie and Ganesan 2005).

Each tree hashes vectors to random-hyperplane bit signatures and stores them sorted, so rows that share a prefix of
any length form a contiguous range. A query starts at its longest prefix match in any tree. The prefix is then
shortened in all trees synchronously until the matching ranges contain enough rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from linkloom.llm.arrays import concat_ranges

STRING_BITS = 32

_ROWS_PER_BATCH = 512


class PrefixForest:
    """An LSH forest stored as one sorted array, with each signature prefixed by its tree index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (vectors.shape[1] + 1, trees * STRING_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._trees = np.arange(trees) << STRING_BITS
        self._size = len(vectors)
        signatures = self._strings(_project_to_sphere(vectors)).T.copy()
        self._rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in signatures]
        )
        signatures.sort(axis=1)
        self._sorted = signatures.ravel()

    def candidates(
        self, queries: np.ndarray, matches: float, at_least: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's rows at the longest prefix with `matches` total matches and `at_least` distinct rows."""
        for start in range(0, len(queries), _ROWS_PER_BATCH):
            signatures = self._query_strings(queries[start : start + _ROWS_PER_BATCH])
            for query_signatures, depth in zip(
                signatures, self._ascend(signatures, self._descend(signatures), matches)
            ):
                while len(
                    rows := np.flatnonzero(self._found_at(query_signatures, depth))
                ) < min(at_least, self._size):
                    depth -= 1
                yield rows

    def matches_needed(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return, for each row, the minimum value of `matches` that makes it a candidate for the query."""
        signatures = self._query_strings(query[None])
        depth = self._descend(signatures)[0]
        required_matches = np.zeros(len(rows))
        unmatched = np.ones(len(rows), bool)
        while (
            unmatched := unmatched & ~self._found_at(signatures[0], depth)[rows]
        ).any():
            required_matches[unmatched] = (
                self._ranges(signatures[0], depth)[1].sum() + 1
            )
            depth -= 1
        return required_matches

    def _descend(self, signatures: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length. That match is always next to an insertion point."""
        insertion_points = np.searchsorted(self._sorted, signatures)
        differing_bits = np.minimum(
            *(
                signatures ^ self._sorted.take(insertion_points + offset, mode="clip")
                for offset in (-1, 0)
            )
        )
        return STRING_BITS - np.frexp(differing_bits.min(axis=1))[1].astype(np.int64)

    def _ascend(
        self, signatures: np.ndarray, depths: np.ndarray, matches: float
    ) -> np.ndarray:
        pending = np.arange(len(signatures))
        while len(pending):
            match_counts = self._ranges(signatures[pending], depths[pending, None])[
                1
            ].sum(axis=1)
            pending = pending[(match_counts < matches) & (depths[pending] > 0)]
            depths[pending] -= 1
        return depths

    def _ranges(
        self, signatures: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each prefix's range, searching tree by tree for cache locality."""
        suffix_mask = (1 << (STRING_BITS - depth)) - 1
        starts, ends = np.searchsorted(
            self._sorted,
            np.array([signatures & ~suffix_mask, (signatures | suffix_mask) + 1]).T,
        ).T
        return starts, ends - starts

    def _found_at(self, signatures: np.ndarray, depth: np.ndarray) -> np.ndarray:
        is_match = np.zeros(self._size, bool)
        is_match[self._rows[concat_ranges(*self._ranges(signatures, depth))]] = True
        return is_match

    def _query_strings(self, queries: np.ndarray) -> np.ndarray:
        return self._strings(
            np.pad(
                queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    def _strings(self, points: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            points.astype(np.float32), len(points) // _ROWS_PER_BATCH + 1
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return self._trees | bits.view(">u4")


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    """Append a coordinate that gives all vectors the same norm, so that a larger inner product means a smaller angle.

    Vectors are mean-centred if that reduces the radius, since it shifts all of a query's inner products equally.
    """
    scaled = vectors / np.abs(vectors).max()
    points = min(
        scaled,
        scaled - scaled.mean(axis=0),
        key=lambda rows: np.square(rows).sum(axis=1).max(),
    )
    squared_norms = np.square(points).sum(axis=1)
    return np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
