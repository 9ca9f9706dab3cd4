"""Store a Merkle subtree as a single array in van Emde Boas order (Prokop, 1999; Brodal et al., 2002).

The tree is split at half its height. The top half is stored first, then each subtree below it from left to right,
and the layout is applied recursively. A leaf-to-root path and its siblings therefore occupy only a few contiguous
ranges of the array, regardless of cache line or page size. There are no pointers or gaps: only the last subtree of
a split can be incomplete, so every address can be computed arithmetically.
"""

from __future__ import annotations

from binascii import hexlify
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
_HEX_DIGITS = 2 * DIGEST_DTYPE.itemsize

# The concatenated hex digests of a node's left siblings and of its right siblings.
ProofStep = tuple[bytes, bytes]


@dataclass(frozen=True)
class SubtreeLayout:
    """The layout of a subtree with ``leaves`` leaf nodes at level 0 and its root at level ``height``."""

    fanout: int
    height: int
    leaves: int

    def width(self, level: int) -> int:
        """Return the number of nodes at ``level``."""
        return -(-self.leaves // self.fanout**level)

    def addresses(self, level: int, indices: np.ndarray) -> np.ndarray:
        """Return the array positions of the nodes at the given ``indices`` within ``level``."""
        addresses = np.zeros_like(indices)
        n_levels = self.height + 1
        n_leaves = np.full_like(indices, self.leaves)
        while n_levels > 1:
            bottom_levels = (n_levels + 1) // 2
            top_leaves = -(-n_leaves // self.fanout**bottom_levels)
            if level >= bottom_levels:
                level = level - bottom_levels
                n_levels = n_levels - bottom_levels
                n_leaves = top_leaves
            else:
                max_leaves = self.fanout ** (bottom_levels - 1)
                subtree_idx, indices = np.divmod(
                    indices, max_leaves // self.fanout**level
                )
                addresses += self._size(
                    n_levels - bottom_levels, top_leaves
                ) + subtree_idx * self._size(bottom_levels, max_leaves)
                n_levels = bottom_levels
                n_leaves = np.minimum(n_leaves - subtree_idx * max_leaves, max_leaves)
        return addresses

    def build(self, leaf_digests: np.ndarray) -> np.ndarray:
        """Return all node digests, root first. Each parent is the SHA-256 of its children's concatenated hex digests."""
        nodes = np.empty(self._size(self.height + 1, self.leaves), DIGEST_DTYPE)
        children = self.addresses(0, np.arange(self.leaves))
        stride = self.fanout * _HEX_DIGITS
        nodes[children] = leaf_digests
        for level in range(1, self.height + 1):
            hex_digests, parents = hexlify(nodes[children]), self.addresses(
                level, np.arange(self.width(level))
            )
            nodes[parents] = [
                sha256(hex_digests[start : start + stride]).digest()
                for start in range(0, len(hex_digests), stride)
            ]
            children = parents
        return nodes

    def siblings(
        self, nodes: np.ndarray, leaf_indices: np.ndarray
    ) -> Iterator[list[ProofStep]]:
        """Yield the Merkle proof steps from each leaf to the root, reading only the sibling groups on those paths."""
        groups_by_level = [
            self._runs(nodes, level, leaf_indices // self.fanout ** (level + 1))
            for level in range(self.height)
        ]
        for index in leaf_indices.tolist():
            steps = []
            for children in groups_by_level:
                index, position = divmod(index, self.fanout)
                steps.append(
                    (
                        children[index][: position * _HEX_DIGITS],
                        children[index][(position + 1) * _HEX_DIGITS :],
                    )
                )
            yield steps

    def _runs(
        self, nodes: np.ndarray, level: int, parents: np.ndarray
    ) -> dict[int, bytes]:
        """Map each parent index to the concatenated hex digests of its children, which are at ``level``."""
        parents, stride = np.unique(parents), self.fanout * _HEX_DIGITS
        indices = (parents[:, None] * self.fanout + np.arange(self.fanout)).ravel()
        hex_digests = hexlify(
            nodes[self.addresses(level, indices[indices < self.width(level)])]
        )
        return {
            parent: hex_digests[i * stride : (i + 1) * stride]
            for i, parent in enumerate(parents.tolist())
        }

    def _size(self, n_levels: int, n_leaves: np.ndarray | int) -> np.ndarray | int:
        return sum(-(-n_leaves // self.fanout**level) for level in range(n_levels))
