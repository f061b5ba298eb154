"""Set similarity join and clustering within one bounded-size tile, using an R-tree over count vectors.

Tokens are hashed into buckets, and each set is represented by a vector of its token counts per bucket. The sum of the
element-wise minimum of two vectors is an upper bound on the overlap of their sets. The same sum against the upper
corner of a bounding box bounds the overlap with every set inside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from cartlens.llm.arrays import RaggedArray, offsets_to_row_indices, row_sums

_LEAF_SIZE = 16
_FAN_OUT = 4


class SimilarSets(NamedTuple):
    """A set's index (``member``), the indices of its matches (``others``) and their Jaccard similarities."""

    member: int
    others: np.ndarray
    similarities: np.ndarray


class _TreeNode(NamedTuple):
    """An R-tree node. The similarity bound needs only the bounding box's upper corner and the minimum set size."""

    members: np.ndarray
    corner: np.ndarray
    smallest: int
    children: list


class SetSimilarityMatcher:
    """Finds sets whose Jaccard similarity is at least ``threshold``. Sets with the same label are never compared.

    ``tokens`` may omit tokens that occur in only one set, but ``sizes`` must count all tokens.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        sizes: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
        n_buckets: int,
    ):
        cells = offsets_to_row_indices(tokens.offsets) * n_buckets + (
            tokens.values % n_buckets
        ).astype(np.int64)
        vectors = np.bincount(cells, minlength=len(sizes) * n_buckets).reshape(
            -1, n_buckets
        )
        self._points = vectors.astype(np.min_scalar_type(vectors.max()))
        vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self._tokens = RaggedArray(token_ids, tokens.offsets)
        self._holder = np.full(len(vocabulary), -1)
        self._sizes, self._threshold = sizes, threshold
        self.labels = labels.copy()
        self.verified = 0

    def partners(
        self, queries: np.ndarray, indexed: np.ndarray
    ) -> Iterator[SimilarSets]:
        """Yield the matching ``queries`` for each ``indexed`` set that has at least one match."""
        if len(indexed):
            yield from self._search(self._pack(indexed), queries)

    def link(self, queries: np.ndarray, indexed: np.ndarray) -> None:
        """Merge the clusters of matching sets under their smallest label.

        Labels are updated as matches are found, so each near-duplicate costs about one comparison.
        """
        for member, matches, _ in self.partners(queries, indexed):
            labels_to_merge = self.labels[np.append(matches, member)]
            self.labels[np.isin(self.labels, labels_to_merge)] = labels_to_merge.min()

    def _pack(self, members: np.ndarray) -> _TreeNode:
        """Bulk-load the tree top-down, splitting each bounding box along its widest dimension."""
        vectors, children = self._points[members], []
        if len(members) > _LEAF_SIZE:
            order = np.argsort(
                vectors[:, np.ptp(vectors, axis=0).argmax()], kind="stable"
            )
            children = [
                self._pack(chunk) for chunk in np.array_split(members[order], _FAN_OUT)
            ]
        return _TreeNode(
            members, vectors.max(axis=0), self._sizes[members].min(), children
        )

    def _search(self, node: _TreeNode, queries: np.ndarray) -> Iterator[SimilarSets]:
        node_labels = self.labels[node.members]
        if (node_labels == node_labels[0]).all():
            queries = queries[self.labels[queries] != node_labels[0]]
        queries = self._within_reach(queries, node.corner, node.smallest)
        if len(queries) == 0:
            return
        for child in node.children:
            yield from self._search(child, queries)
        for member in () if node.children else node.members:
            candidates = queries[self.labels[queries] != self.labels[member]]
            if len(
                candidates := self._within_reach(
                    candidates, self._points[member], self._sizes[member]
                )
            ):
                yield from self._verify(member, candidates)

    def _within_reach(
        self, queries: np.ndarray, upper_corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        max_overlap = np.minimum(self._points[queries], upper_corner).sum(
            axis=1, dtype=np.int64
        )
        return queries[
            self._similar(
                max_overlap, self._sizes[queries] + np.maximum(max_overlap, min_size)
            )
        ]

    def _verify(self, member: int, candidates: np.ndarray) -> Iterator[SimilarSets]:
        token_ids, offsets = self._tokens
        self._holder[token_ids[offsets[member] : offsets[member + 1]]] = member
        candidate_tokens = self._tokens.cut(
            offsets[candidates], offsets[candidates + 1]
        )
        overlap = row_sums(
            self._holder[candidate_tokens.values] == member, candidate_tokens.offsets
        )
        self.verified += len(candidates)
        size_sums = self._sizes[candidates] + self._sizes[member]
        if (is_similar := self._similar(overlap, size_sums)).any():
            yield SimilarSets(
                member,
                candidates[is_similar],
                (overlap / (size_sums - overlap))[is_similar],
            )

    def _similar(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator
            >= (size_sums - overlap) * self._threshold.numerator
        )
