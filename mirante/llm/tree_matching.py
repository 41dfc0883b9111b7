"""Simple tree matching (Yang, 1991): a maximum matching of same-label nodes that preserves parents and sibling order.

The result is exact for trees of any width and depth. Scores are memoized by subtree *shape* (labels and structure).
The common prefix and suffix of two sibling lists are matched directly, and the rest is aligned in linear space
(Hirschberg, 1975).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

Shapes = tuple[int, ...]


class Tree(NamedTuple):
    """A tree stored as the label and subtree size of each node, in preorder."""

    labels: Sequence[int]
    sizes: Sequence[int]

    def children(self, node: int) -> Iterator[int]:
        child = node + 1
        while child < node + self.sizes[node]:
            yield child
            child += self.sizes[child]

    def pack(self) -> bytes:
        return np.array(self, "<i8").tobytes()

    @classmethod
    def unpack(cls, packed: bytes) -> "Tree":
        return cls(*np.frombuffer(packed, "<i8").reshape(2, -1).tolist())


def _common_prefix_suffix_lengths(left: Shapes, right: Shapes) -> tuple[int, int]:
    """Return the lengths of the non-overlapping common prefix and suffix. Matching these directly is always optimal."""
    limit = min(len(left), len(right))
    prefix_len = next((i for i in range(limit) if left[i] != right[i]), limit)
    return prefix_len, next(
        (i for i in range(limit - prefix_len) if left[~i] != right[~i]),
        limit - prefix_len,
    )


class _Matcher:
    """Assigns ids to subtree shapes and memoizes the matching size for pairs of shapes with the same root label."""

    def __init__(self) -> None:
        self._numbers: dict[tuple[int, Shapes], int] = {}
        self._shapes: list[tuple[int, Shapes]] = []
        self._scores: dict[tuple[int, int], int] = {}

    def shapes_of(self, tree: Tree) -> list[int]:
        shape_ids = [0] * len(tree.labels)
        for node in reversed(range(len(shape_ids))):
            shape = tree.labels[node], tuple(
                shape_ids[child] for child in tree.children(node)
            )
            shape_ids[node] = shape_id = self._numbers.setdefault(
                shape, len(self._shapes)
            )
            if shape_id == len(self._shapes):
                self._shapes.append(shape)
                self._scores[shape_id, shape_id] = tree.sizes[node]
        return shape_ids

    def _unscored(self, left: Shapes, right: Shapes) -> list[tuple[int, int]]:
        by_label = defaultdict(list)
        for right_id in set(right):
            by_label[self._shapes[right_id][0]].append(right_id)
        pairs = (
            (left_id, right_id)
            for left_id in set(left)
            for right_id in by_label[self._shapes[left_id][0]]
        )
        return [pair for pair in pairs if pair not in self._scores]

    def _score_all(self, left: Shapes, right: Shapes) -> None:
        stack = self._unscored(left, right)
        while stack:
            left_children, right_children = (
                self._shapes[shape][1] for shape in stack[-1]
            )
            prefix_len, suffix_len = _common_prefix_suffix_lengths(
                left_children, right_children
            )
            trimmed = (
                left_children[prefix_len : len(left_children) - suffix_len],
                right_children[prefix_len : len(right_children) - suffix_len],
            )
            if unscored_children := self._unscored(*trimmed):
                stack += unscored_children
            else:
                affix_score = sum(
                    self._scores[shape, shape]
                    for shape in left_children[:prefix_len]
                    + left_children[len(left_children) - suffix_len :]
                )
                self._scores[stack.pop()] = (
                    1 + affix_score + int(self._last_row(*trimmed)[-1])
                )

    def _last_row(self, left: Shapes, right: Shapes) -> np.ndarray:
        """Return the last row of the DP table: the best score of all of ``left`` against each prefix of ``right``."""
        unique_shapes = {}
        row = np.zeros(len(right) + 1, np.int64)
        inverse = np.array(
            [
                unique_shapes.setdefault(right_id, len(unique_shapes))
                for right_id in right
            ],
            np.int64,
        )
        for left_id in left:
            pair_scores = np.array(
                [
                    self._scores.get((left_id, right_id), 0)
                    for right_id in unique_shapes
                ],
                np.int64,
            )
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + pair_scores[inverse])
            )
        return row

    def pair_siblings(self, left: Shapes, right: Shapes) -> list[tuple[int, int]]:
        """Return the (left index, right index) pairs of an optimal matching between two sibling lists."""
        prefix_len, suffix_len = _common_prefix_suffix_lengths(left, right)
        left_inner, right_inner, inner_pairs = (
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
            [],
        )
        self._score_all(left_inner, right_inner)
        if (
            len(left_inner) == 1
            and (row := self._last_row(left_inner, right_inner))[-1]
        ):
            inner_pairs = [(0, int(row.argmax()) - 1)]
        elif right_inner and (mid := len(left_inner) // 2):
            forward = self._last_row(left_inner[:mid], right_inner)
            backward = self._last_row(left_inner[mid:][::-1], right_inner[::-1])
            split = int((forward + backward[::-1]).argmax())
            inner_pairs = self.pair_siblings(left_inner[:mid], right_inner[:split])
            inner_pairs += [
                (mid + i, split + j)
                for i, j in self.pair_siblings(left_inner[mid:], right_inner[split:])
            ]
        affix_pairs = [(i, i) for i in range(prefix_len)] + [
            (len(left) + ~n, len(right) + ~n) for n in range(suffix_len)
        ]
        return affix_pairs + [(prefix_len + i, prefix_len + j) for i, j in inner_pairs]


def match_trees(tree: Tree, seed: Tree) -> dict[int, int]:
    """Map each matched node of ``tree`` to the corresponding node of ``seed``."""
    matcher = _Matcher()
    tree_shapes = matcher.shapes_of(tree)
    seed_shapes = matcher.shapes_of(seed)
    pairs = [(0, 0)] if tree.labels[0] == seed.labels[0] else []
    for node, seed_node in pairs:
        children, seed_children = list(tree.children(node)), list(
            seed.children(seed_node)
        )
        if children and seed_children:
            shapes = tuple(tree_shapes[child] for child in children), tuple(
                seed_shapes[child] for child in seed_children
            )
            pairs += [
                (children[i], seed_children[j])
                for i, j in matcher.pair_siblings(*shapes)
            ]
    return dict(pairs)
