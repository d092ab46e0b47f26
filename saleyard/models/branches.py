"""Count row overlaps between the leaves of many small trees using bitsets, 64 rows at a time."""

from collections.abc import Iterator

import numpy as np

from saleyard.models.trees import TreeStructure


class Branches:
    """The distinct high branches of the trees' splits, preceded by a root branch with all rows.

    A low branch equals its parent minus the high branch, so ``to_leaves`` can convert per-branch
    sums to per-leaf sums. Trees often share splits, so there are far fewer branches than leaves.
    """

    def __init__(self, structures: list[TreeStructure]):
        branch_ids = {(): 0}

        def iter_leaf_terms(
            node: TreeStructure, predicates: tuple, terms: list
        ) -> Iterator[list[tuple[int, int]]]:
            if isinstance(node, int):
                yield terms
                return
            low_path, high_path = (
                tuple(sorted({*predicates, (*node[:2], is_high)}))
                for is_high in (False, True)
            )
            branch = branch_ids.setdefault(high_path, len(branch_ids))
            yield from iter_leaf_terms(node.low, low_path, [*terms, (branch, -1)])
            yield from iter_leaf_terms(node.high, high_path, [(branch, 1)])

        self._terms = [
            terms
            for structure in structures
            for terms in iter_leaf_terms(structure, (), [(0, 1)])
        ]
        self._tests = list(branch_ids)

    def __len__(self) -> int:
        return len(self._tests)

    def to_leaves(self) -> np.ndarray:
        """Return the sign matrix that maps per-branch sums to per-leaf sums."""
        signs = np.zeros((len(self._terms), len(self)))
        for leaf, terms in enumerate(self._terms):
            for branch, sign in terms:
                signs[leaf, branch] += sign
        return signs

    def summarize(
        self, x: np.ndarray, weight: np.ndarray, residual: np.ndarray
    ) -> np.ndarray:
        """Return the lower triangle of the branch overlap matrix, followed by the residual sums.

        Weights must be whole numbers, as they are accumulated one bit plane at a time.
        """
        masks = np.ones((len(self), x.shape[1]), dtype=bool)
        for mask, predicates in zip(masks, self._tests):
            for feature, threshold, is_high in predicates:
                mask &= x[feature] >= threshold if is_high else x[feature] < threshold
        overlaps = np.zeros((len(self), len(self)))
        row_counts = weight.astype(np.int64)
        for bit in range(int(row_counts.max()).bit_length()):
            packed = np.packbits(masks.compress(row_counts >> bit & 1, axis=1), axis=1)
            padded = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
            bitsets = np.ascontiguousarray(padded).view(np.uint64)
            for branch, bitset in enumerate(bitsets):
                popcounts = np.bitwise_count(bitsets[: branch + 1] & bitset)
                overlaps[branch, : branch + 1] += (
                    popcounts.sum(axis=1, dtype=np.uint32) * 2.0**bit
                )
        weighted_residual = weight * residual
        return np.r_[
            overlaps[np.tri(len(self), dtype=bool)],
            [weighted_residual @ mask for mask in masks],
        ]
