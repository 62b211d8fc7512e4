"""Executor-side logic for the Jaccard similarity join: shingle sets, signatures and the per-tile join.

Signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016). Shingles are sorted by ascending frequency and split
into frequency classes. Each shingle in the rarest class is its own signature. In the class of arity k, shingles are
hashed into groups and each k-combination in a group is a signature, so one common phrase yields no candidate pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import RaggedArray, concat_ranges
from linkloom.llm.corpus_counts import CorpusCountPass
from linkloom.llm.words import HASH_MULTIPLIER, TokenizedTexts

LINK_SCHEMA = "u long, v long, similarity double"


@dataclass(frozen=True)
class ShingleSets(CorpusCountPass):
    """Computes the set size, signatures and `shared` shingles of each distinct text (high, low, text).

    Shingles unique to one text only count towards its set size. A text with too few shared shingles to meet the
    threshold emits no shingles or signatures. `reach` is the size of the largest set its shared shingles could match.
    `class_limits` are the document frequencies at which shingles start being combined into pairs, triples and so on.
    """

    shingle_words: int
    threshold: Fraction
    class_limits: tuple[int, ...]

    # Counts are only used to order shingles and prune unique ones, so overestimates are safe.
    key_type = np.uint32
    count_type = np.uint16
    schema = "high long, low long, n_shingles long, reach long, shared binary, signatures array<long>"

    def tally(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._sets(block).values, return_counts=True)

    def finish(self, block: pa.Table, totals: np.ndarray) -> pa.Table:
        sets = self._sets(block)
        counts = sets.holding(totals[np.unique(sets.values, return_inverse=True)[1]])
        n_shared = counts.holding(counts.values > 1).reduce()
        shared, signatures = ([np.empty(0, np.uint64)] * len(sets) for _ in range(2))
        for row in np.flatnonzero(
            (n_shared > 0) & _meets_threshold(n_shared, sets.lengths, self.threshold)
        ):
            shared[row] = sets[row][counts[row] > 1]
            signatures[row] = self.signatures(sets[row], counts[row])
        return pa.table(
            {
                "high": block["high"],
                "low": block["low"],
                "n_shingles": sets.lengths,
                "reach": n_shared
                * self.threshold.denominator
                // self.threshold.numerator
                + n_shared
                - sets.lengths,
                "shared": RaggedArray.of(shared, np.uint64).to_binary(),
                "signatures": pa.array(
                    [row.view(np.int64) for row in signatures], pa.list_(pa.int64())
                ),
            }
        )

    def signatures(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return signature hashes such that any two sets meeting the threshold share at least one.

        The group count grows with the set size in powers of four, keeping the number of combinations close to the
        prefix length. Two sets match on the group count of the smaller one, so each set also generates signatures
        for the group counts of all smaller sets it could match.
        """
        order = np.lexsort((shingles, counts))
        min_overlap = math.ceil(self.threshold * len(shingles))
        min_tier, max_tier = (
            (size.bit_length() - 1) // 2 for size in (min_overlap, len(shingles))
        )
        overhead = len(self.class_limits) * (len(self.class_limits) + 1) // 2
        group_counts = {
            int(self.threshold * 4**tier / (overhead + 1))
            for tier in range(min_tier, max_tier + 1)
        }
        max_misses = len(shingles) - min_overlap
        hashes = [
            self._combinations(shingles[order], counts[order], max_misses, n_groups)
            for n_groups in group_counts
        ]
        return _sorted_unique(np.concatenate(hashes))

    def _combinations(
        self, shingles: np.ndarray, counts: np.ndarray, max_misses: int, n_groups: int
    ) -> np.ndarray:
        """Return signatures for the shortest prefix that retains a combination if any `max_misses` shingles are removed."""
        arity = (
            np.searchsorted(self.class_limits if n_groups else (), counts, "right") + 1
        )
        if arity[max_misses] == 1:
            return shingles[: max_misses + 1][counts[: max_misses + 1] > 1]
        group = arity * n_groups + (shingles % np.uint64(n_groups)).astype(np.int64)
        group_order = np.argsort(group, kind="stable")
        rank_in_group = np.arange(len(group)) - np.searchsorted(
            group[group_order], group[group_order]
        )
        prefix_end = np.sort(group_order[rank_in_group >= arity[group_order] - 1])[
            max_misses
        ]
        prefix = group_order[(group_order <= prefix_end) & (counts[group_order] > 1)]
        shingles = shingles[prefix]
        arity = arity[prefix]
        group = group[prefix]

        group_end = np.searchsorted(group, group, "right")
        last_idx = np.arange(len(prefix))
        hashes = shingles
        signatures = []
        for size in range(1, len(self.class_limits) + 2):
            signatures.append(hashes[arity[last_idx] == size])
            n_extensions = np.where(
                arity[last_idx] > size, group_end[last_idx] - last_idx - 1, 0
            )
            last_idx = concat_ranges(last_idx + 1, n_extensions)
            hashes = (
                np.repeat(hashes, n_extensions) * HASH_MULTIPLIER + shingles[last_idx]
            )
        return np.concatenate(signatures)

    def _sets(self, block: pa.Table) -> RaggedArray:
        shingles = TokenizedTexts.of(block["text"]).shingles(self.shingle_words)
        return RaggedArray.of(
            [_sorted_unique(shingles[row]) for row in range(len(shingles))], np.uint64
        )


def find_links_in_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Find similar pairs in a bounded-size tile of sets (id, label, slice, n_shingles, reach, shared, signatures).

    A pair is verified if its labels differ, each size is within the other's `reach` and it shares a signature. In a
    two-slice tile it must also span both slices. With `spanning`, linked sets merge labels, so the links form a forest.
    """
    ids, sizes, max_match_sizes, slices = (
        tile[name].to_numpy() for name in ("id", "n_shingles", "reach", "slice")
    )
    labels = tile["label"].to_numpy().copy()
    signature_overlap = _OverlapCounter(
        RaggedArray.of(tile["signatures"].to_numpy(), np.int64)
    )
    shingle_overlap = _OverlapCounter(
        RaggedArray.from_binary(tile["shared"], np.uint64)
    )
    is_single_slice = slices.min() == slices.max()
    matched_ids, similarities = [], []
    for row in range(len(ids)):
        is_candidate = (sizes <= max_match_sizes[row]) & (sizes[row] <= max_match_sizes)
        is_candidate &= (labels != labels[row]) & (
            is_single_slice | (slices != slices[row])
        )
        candidates = row + np.flatnonzero(is_candidate[row:])
        candidates = candidates[signature_overlap.between(row, candidates) > 0]
        intersection = shingle_overlap.between(row, candidates)
        union = sizes[row] + sizes[candidates] - intersection
        matches = np.flatnonzero(_meets_threshold(intersection, union, threshold))
        if spanning and len(matches):
            matched_labels, first_indices = np.unique(
                labels[candidates[matches]], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[row]
            matches = matches[first_indices]
        matched_ids.append(ids[candidates[matches]])
        similarities.append(intersection[matches] / union[matches])
    adjacency = RaggedArray.of(matched_ids, np.int64)
    return pa.table(
        {
            "u": ids[adjacency.owners()],
            "v": adjacency.values,
            "similarity": np.concatenate(similarities),
        }
    )


class _OverlapCounter:
    """Computes the intersection sizes between one set and a batch of other sets."""

    def __init__(self, sets: RaggedArray) -> None:
        unique_values, dense_ids = np.unique(sets.values, return_inverse=True)
        self._sets = sets.holding(dense_ids)
        self._marks = np.zeros(len(unique_values), bool)

    def between(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        if not len(other_rows):
            return other_rows
        other_sets = self._sets.take(other_rows)
        self._marks[self._sets[row]] = True
        overlap_counts = other_sets.holding(self._marks[other_sets.values]).reduce()
        self._marks[self._sets[row]] = False
        return overlap_counts


def _meets_threshold(
    overlap: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= total * threshold.numerator


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate the values. Several times faster than `np.unique` on 64-bit hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
