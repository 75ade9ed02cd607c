"""Set similarity search using an R-tree of count vectors (based on Zhang et al., "A transformation-based framework
for KNN set similarity search", 2020).

Tokens are hashed into groups, and each set is mapped to a vector of its token counts per group. The intersection
size of two sets is at most the sum of their vectors' element-wise minima. A bounding box's corners bound that sum for
all its points, so a search can prune the box. Pruning has no false negatives, and candidate pairs are verified exactly.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd

from docloom.llm.batches import lengths_to_offsets, expand_ranges, sum_segments

GROUP_BITS = 7
LEAF_POINTS = 16
FAN_OUT = 4


def build_count_vectors(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a vector of token counts per group for each set of 64-bit hashes."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) << GROUP_BITS, sizes) | (
        tokens >> np.uint64(64 - GROUP_BITS)
    ).astype(int)
    return (
        np.bincount(flat_indices, minlength=len(sizes) << GROUP_BITS)
        .reshape(len(sizes), -1)
        .astype(np.int32)
    )


def _meets_threshold(
    overlap: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= union * threshold.numerator


class RTree:
    """An R-tree node over ``points[members]``, bulk-loaded by splitting on the dimension with the highest variance.

    Set size is also a candidate split dimension, since sets of very different sizes cannot be similar.
    """

    def __init__(self, points: np.ndarray, members: np.ndarray):
        self._points = points
        self._members = members
        self._children = []
        node_points = points[members]
        sizes = node_points.sum(axis=1)
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._least = sizes.min()
        self._most = sizes.max()
        if len(members) > LEAF_POINTS:
            split_keys = np.column_stack([sizes, node_points])
            order = np.argsort(
                split_keys[:, split_keys.var(axis=0).argmax()], kind="stable"
            )
            n_children = min(FAN_OUT, -(-len(members) // LEAF_POINTS))
            self._children = [
                RTree(points, subset)
                for subset in np.array_split(members[order], n_children)
            ]

    def search(
        self, query_indices: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned member with the ``query_indices`` whose similarity to it may reach ``threshold``."""
        points = self._points[query_indices]
        sizes = points.sum(axis=1)
        overlap = np.minimum(np.minimum(points, self._high).sum(axis=1), self._most)
        union = np.maximum(
            np.maximum(points, self._low).sum(axis=1), sizes + self._least - overlap
        )
        is_candidate = _meets_threshold(overlap, union, threshold)
        if not is_candidate.any():
            return
        query_indices = query_indices[is_candidate]
        points = points[is_candidate]
        sizes = sizes[is_candidate]
        for child in self._children:
            yield from child.search(query_indices, threshold)
        for member in () if self._children else self._members:
            overlap = np.minimum(points, self._points[member]).sum(axis=1)
            yield member, query_indices[
                _meets_threshold(
                    overlap, sizes + self._points[member].sum() - overlap, threshold
                )
            ]


def find_spanning_edges(
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_query: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar sets that form a spanning forest of the similarity graph.

    Sets flagged by ``is_query`` are matched against the remaining sets, or against each other if all are flagged.
    ``labels`` gives the known connected components. Pairs already in the same component skip verification.
    """
    sizes = np.diff(offsets)
    labels = labels.copy()
    is_self_join = is_query.all()
    token_ids, vocabulary = pd.factorize(tokens)
    token_mask = np.zeros(len(vocabulary), bool)
    tree = RTree(
        build_count_vectors(tokens, offsets), np.flatnonzero(is_query == is_self_join)
    )
    for member, candidates in tree.search(np.flatnonzero(is_query), threshold):
        candidates = candidates[
            (labels[candidates] != labels[member])
            & ((candidates > member) | ~is_self_join)
        ]
        if not len(candidates):
            continue
        member_tokens = token_ids[offsets[member] : offsets[member + 1]]
        token_mask[member_tokens] = True
        overlap = sum_segments(
            token_mask[
                token_ids[expand_ranges(offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        token_mask[member_tokens] = False
        matches = candidates[
            _meets_threshold(
                overlap, sizes[candidates] + sizes[member] - overlap, threshold
            )
        ]
        labels_to_merge, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, labels_to_merge)] = labels[member]
        yield from ((member, neighbour) for neighbour in matches[first_indices])
