"""Jaccard similarity join within one tile of sets, using dual traversal of signature trees.

Each node stores the OR of its sets' token bitmaps and the range of their sizes. The intersection of
two nodes' bitmaps is an upper bound on the overlap between their sets, so a pair of nodes is pruned
if that bound is too low for even their smallest sets. Every token shared by two or more sets in the
tile gets its own bit, which makes the bound exact for a pair of leaves.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from mastbook.llm.batches import Ragged


@dataclass(slots=True, eq=False)
class Node:
    """A subtree. ``member`` is the index of a representative set, or of a leaf's only set."""

    bitmap: int
    smallest: int
    largest: int
    member: int
    children: tuple["Node", ...] = ()
    height: int = 0


def build_leaves(sets: Ragged) -> list[Node]:
    """Build one leaf node per set."""
    _, token_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    # Tokens that occur in only one set all map to bit 0, which is then cleared.
    token_to_bit = np.cumsum(is_shared) * is_shared
    n_bits, leaves = is_shared.sum() + 1, []
    for set_index, bits in enumerate(
        sets._replace(values=token_to_bit[token_ids]).rows()
    ):
        flags = np.zeros(n_bits, bool)
        flags[bits], flags[0] = True, False
        leaves.append(
            Node(int.from_bytes(np.packbits(flags)), len(bits), len(bits), set_index)
        )
    return leaves


def build_tree(nodes: Iterable[Node]) -> Node:
    """Build a balanced tree, grouping sets with the same first token as they are likely similar."""
    return _build_balanced_tree(
        sorted(nodes, key=lambda leaf: (leaf.bitmap.bit_length(), leaf.smallest))
    )


def find_similar_leaves(
    left_root: Node,
    right_root: Node,
    threshold_percent: int,
    should_prune: Callable[[Node, Node], bool] | None = None,
) -> Iterator[tuple[Node, Node, int]]:
    """Yield each leaf pair with at least ``threshold_percent`` Jaccard similarity, and its overlap.

    A self-join yields each pair once. ``should_prune`` may prune additional pairs of nodes; it is
    called only after all earlier results have been consumed.
    """
    stack = [(left_root, right_root)]
    while stack:
        left, right = stack.pop()
        if left is right:
            if left.children:
                first, second = left.children
                stack += [(first, second), (second, second), (first, first)]
            continue
        overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        min_union = max(
            left.smallest + right.smallest - overlap, left.smallest, right.smallest
        )
        if 100 * overlap < threshold_percent * min_union or (
            should_prune and should_prune(left, right)
        ):
            continue
        if left.height > right.height:
            stack += [(child, right) for child in left.children]
        elif right.children:
            stack += [(left, child) for child in right.children]
        else:
            yield left, right, overlap


class UnionFind:
    """Union-find over set labels that also caches which subtrees lie in a single component."""

    def __init__(self, labels: Sequence[int]):
        self._labels = labels
        self._parent = {label: label for label in labels}
        self._whole: set[Node] = set()

    def link(self, left: Node, right: Node) -> None:
        """Merge the components of two leaves."""
        min_root, max_root = sorted((self._of(left), self._of(right)))
        self._parent[max_root] = min_root

    def are_joined(self, left: Node, right: Node) -> bool:
        """Return whether all sets under both nodes share a component, making new edges redundant."""
        component = self._of(left)
        return component is not None and component == self._of(right)

    def merges(self) -> list[tuple[int, int]]:
        """Return each non-root label with its root, the minimum label in its component."""
        return [
            (label, root)
            for label in self._parent
            if (root := self._find(label)) != label
        ]

    def _of(self, node: Node) -> int | None:
        if node.children and node not in self._whole:
            if not self.are_joined(*node.children):
                return None
            self._whole.add(node)
        return self._find(self._labels[node.member])

    def _find(self, label: int) -> int:
        parent = self._parent
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label


def _build_balanced_tree(nodes: list[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    left = _build_balanced_tree(nodes[: len(nodes) // 2])
    right = _build_balanced_tree(nodes[len(nodes) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        left.member,
        (left, right),
        right.height + 1,
    )
