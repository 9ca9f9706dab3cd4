"""Local gradient boosting operations that need only a single batch of rows or a single histogram.

Residuals are quantised to integer multiples of ``unit``, so histograms are exact integer sums. The totals, and
therefore the trees, do not depend on how rows are partitioned across batches and tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from basinrank.settings import BoostingParams

_MAX_STEPS_PER_CHUNK = 2**16
# From this row count up, evaluating trees one at a time is faster than vectorising across all trees.
_LARGE_ROW_COUNT = 2**11
# Maximum number of bin combinations for features bundled into one joint histogram.
_MAX_BUNDLE_CELLS = 2**10
# Minimum average run length at which pre-aggregating runs of rows pays off.
_MIN_ROWS_PER_RUN = 8

Sample = tuple[np.ndarray, np.ndarray]
FeatureBundle = dict[int, int]


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored one per array row, with splits in level order and leaf values in ``steps``.

    A row goes right if its feature value exceeds the threshold. A node that cannot be split sends all rows left.
    """

    features: np.ndarray
    thresholds: np.ndarray
    steps: np.ndarray

    @classmethod
    def blank(cls, params: BoostingParams) -> TreeEnsemble:
        """Allocate an untrained ensemble. During training, its thresholds are bin indices."""
        shape = (params.trees, 2**params.depth - 1)
        return cls(
            np.zeros(shape, np.intp),
            np.zeros(shape, np.uint8),
            np.zeros((params.trees, 2**params.depth)),
        )

    def __getitem__(self, key: slice) -> TreeEnsemble:
        return TreeEnsemble(self.features[key], self.thresholds[key], self.steps[key])

    def descend(self, inputs: np.ndarray, depth: int) -> np.ndarray:
        """Return the node each row of ``inputs`` reaches at ``depth`` in each tree, indexed within that level."""
        (n_trees, n_splits), nodes = self.features.shape, np.zeros(
            (len(inputs), len(self.features)), np.intp
        )
        row_offsets = np.arange(len(inputs))[:, None] * inputs.shape[1]
        for level in range(depth):
            indices = nodes + (np.arange(n_trees) * n_splits + 2**level - 1)
            nodes = 2 * nodes + (
                inputs.take(row_offsets + self.features.take(indices))
                > self.thresholds.take(indices)
            )
        return nodes

    def staged(
        self, inputs: np.ndarray, start: np.ndarray | float
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each chunk's row slice and staged predictions: ``start``, then the running total after each tree."""
        (n_trees, n_leaves), start = self.steps.shape, np.broadcast_to(
            start, len(inputs)
        )
        chunk_size = max(_MAX_STEPS_PER_CHUNK // (n_trees + 1), 1)
        for rows in (
            slice(offset, offset + chunk_size)
            for offset in range(0, len(inputs), chunk_size)
        ):
            leaf_values = self.steps.take(
                self.descend(inputs[rows], n_leaves.bit_length() - 1)
                + np.arange(n_trees) * n_leaves
            )
            yield rows, np.column_stack((start[rows], leaf_values)).cumsum(axis=1)

    def predict(self, inputs: np.ndarray, start: np.ndarray | float) -> np.ndarray:
        """Return ``start`` plus the leaf values of all trees, summed in tree order."""
        if len(inputs) >= _LARGE_ROW_COUNT:
            return self.added_to(start, np.ascontiguousarray(inputs.T))
        predictions = np.empty(len(inputs))
        for rows, stages in self.staged(inputs, start):
            predictions[rows] = stages[:, -1]
        return predictions

    def added_to(self, start: np.ndarray | float, lines: np.ndarray) -> np.ndarray:
        """Like ``predict``, but ``lines`` has shape (features, rows), so each split is one vectorised comparison."""
        predictions = np.full(lines.shape[1], start, float)
        for tree_index, leaf_values in enumerate(self.steps):
            leaf_indices = np.zeros(
                len(predictions), np.min_scalar_type(len(leaf_values))
            )
            for leaf, mask in enumerate(
                self.members(tree_index, lines, len(leaf_values).bit_length() - 1)
            ):
                leaf_indices += mask.view(np.uint8) * leaf_indices.dtype.type(leaf)
            predictions += leaf_values.take(leaf_indices)
        return predictions

    def members(self, number: int, lines: np.ndarray, level: int) -> list[np.ndarray]:
        """Return a boolean mask of the rows that reach each node at ``level`` of tree ``number``."""
        masks = [np.ones(lines.shape[1], bool)]
        for node in range(2**level - 1):
            right = masks[node] & (
                lines[self.features[number, node]] > self.thresholds[number, node]
            )
            masks += [masks[node] ^ right, right]
        return masks[2**level - 1 :]

    def split(
        self, number: int, histogram: np.ndarray, step_per_unit: float
    ) -> np.ndarray:
        """Choose the split that most reduces squared error for each node in the next level of tree ``number``.

        Ties go to the first candidate. Returns the left and right row counts of each node.
        """
        _, n_nodes, _, n_bins = histogram.shape
        left = histogram.cumsum(axis=3).reshape(2, n_nodes, -1)
        child_stats = np.stack((left, left[:, :, -1:] - left), axis=1)
        means = child_stats[1] / np.maximum(child_stats[0], 1)
        gains = (means[0] - means[1]) ** 2 * (
            1.0 * child_stats[0, 0] * child_stats[0, 1]
        )
        best = gains.argmax(axis=1)
        level = slice(n_nodes - 1, 2 * n_nodes - 1)
        best[gains.max(axis=1) == 0] = n_bins - 1
        self.features[number, level], self.thresholds[number, level] = np.divmod(
            best, n_bins
        )
        if 2 * n_nodes == self.steps.shape[1]:
            self.steps[number] = (
                means[:, np.arange(n_nodes), best].T.ravel() * step_per_unit
            )
        return child_stats[0][:, np.arange(n_nodes), best]


@dataclass
class BinnedRows:
    """One model's training rows: bin indices per feature, labels, random 64-bit sampling keys and predictions."""

    bins: np.ndarray
    labels: np.ndarray
    lots: np.ndarray
    predictions: np.ndarray

    def advance(self, trees: TreeEnsemble) -> None:
        """Update the predictions with the output of the given completed trees."""
        self.predictions = trees.added_to(self.predictions, self.bins)

    def sample(
        self, sampler: TreeSampler, unit: float, previous: Sample | None = None
    ) -> Sample:
        """Return the sample mask and each row's histogram contribution, overwriting ``previous``'s buffer if given."""
        mask = sampler.includes(self.lots)
        residuals = self.labels - self.predictions
        residuals /= unit
        # Pack the count (real) and residual (imaginary) into a complex number to accumulate both in one operation.
        amounts = previous[1] if previous else np.empty(len(mask), complex)
        amounts.real = mask
        np.multiply(np.rint(residuals, out=residuals), amounts.real, out=amounts.imag)
        return mask, amounts

    def histogram(
        self,
        sample: Sample,
        tree: TreeEnsemble,
        level: int,
        nodes: np.ndarray,
        bins: int,
    ) -> np.ndarray:
        """Return sampled row counts and residual sums by node, feature and bin, for ``nodes`` at ``level``."""
        (sample_mask, amounts), node_masks = sample, tree.members(0, self.bins, level)
        sums = np.zeros((len(nodes), len(self.bins), bins), complex)
        for node, cells in zip(nodes, sums):
            rows = np.flatnonzero(node_masks[node] & sample_mask) if level else None
            if rows is None or len(rows):
                self._count(rows, _take_rows(amounts, rows), cells)
        return np.array((sums.real, sums.imag), np.int64)

    def in_runs(self, block_rows: int) -> Iterator[RunGroupedRows]:
        """Sort the rows into runs and yield them in blocks, which speeds up training many trees on them."""
        run_features, run_ids = _select_run_features(self.bins)
        order = run_ids.argsort(kind="stable")
        for rows in np.split(order, range(block_rows, len(order), block_rows)):
            bins, *rest = (
                _take_rows(array, rows)
                for array in (self.bins, self.labels, self.lots, self.predictions)
            )
            by_run = _bundle_features(bins, run_features)
            by_row = _bundle_features(bins, set(range(len(bins))) - set(run_features))
            yield RunGroupedRows(bins, *rest, run_ids.take(rows), by_run, by_row)

    def _count(
        self, rows: np.ndarray | None, amounts: np.ndarray, cells: np.ndarray
    ) -> None:
        feature_bins = _take_rows(self.bins, rows)
        for bundle in _bundle_features(feature_bins, range(len(feature_bins))):
            _count_together(bundle, feature_bins, amounts, cells)


@dataclass
class RunGroupedRows(BinnedRows):
    """Rows grouped into ``runs`` with identical bins for the ``by_run`` features, which are aggregated once per run."""

    runs: np.ndarray
    by_run: list[FeatureBundle]
    by_row: list[FeatureBundle]

    def _count(
        self, rows: np.ndarray | None, amounts: np.ndarray, cells: np.ndarray
    ) -> None:
        for bundle in self.by_row:
            _count_together(
                bundle,
                {feature: _take_rows(self.bins[feature], rows) for feature in bundle},
                amounts,
                cells,
            )
        if self.by_run:
            run_starts = _find_run_starts(_take_rows(self.runs, rows))
            run_bins = _take_rows(
                self.bins, run_starts if rows is None else rows.take(run_starts)
            )
            run_totals = np.add.reduceat(amounts, run_starts)
            for bundle in self.by_run:
                _count_together(bundle, run_bins, run_totals, cells)


def _select_run_features(lines: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Select features with few distinct bin combinations, such as a value and its square.

    Returns the features and each row's run ID, which identifies its combination. The selection affects only
    performance, never the histogram totals.
    """
    selected, run_ids = [], np.zeros(lines.shape[1], np.int64)
    while candidates := [
        feature for feature in range(len(lines)) if feature not in selected
    ]:
        n_runs, feature = min(
            (len(_find_run_starts(np.sort(run_ids << 8 | lines[feature]))), feature)
            for feature in candidates
        )
        if n_runs * _MIN_ROWS_PER_RUN > len(run_ids):
            break
        selected, run_ids = [*selected, feature], np.unique(
            run_ids << 8 | lines[feature], return_inverse=True
        )[1]
    if len(_bundle_features(lines, selected)) < 2:
        return [], np.zeros(len(run_ids), np.uint8)
    return selected, run_ids.astype(np.min_scalar_type(run_ids.max()))


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None else values.take(rows, axis=-1)


def _bundle_features(lines: np.ndarray, inputs: Iterable[int]) -> list[FeatureBundle]:
    """Bundle features that can be aggregated in one pass over the rows, such as a flag and a continuous feature.

    Each bundle maps its feature indices to their bin counts.
    """
    bin_counts = [int(max_bin) + 1 for max_bin in lines.max(axis=1, initial=0)]
    bundles = []
    for feature in sorted(inputs, key=bin_counts.__getitem__):
        if (
            not bundles
            or math.prod(bundles[-1].values()) * bin_counts[feature] > _MAX_BUNDLE_CELLS
        ):
            bundles.append({})
        bundles[-1][feature] = bin_counts[feature]
    return bundles


def _count_together(
    bundle: FeatureBundle,
    lines: np.ndarray | Mapping,
    amounts: np.ndarray,
    cells: np.ndarray,
) -> None:
    """Build the bundle's joint histogram and write each feature's marginal histogram to ``cells``."""
    first, *rest = bundle
    if not rest:
        np.add.at(cells[first], lines[first].astype(np.intp), amounts)
        return
    joint_bins = lines[first].astype(np.uint16)
    joint_hist = np.zeros(math.prod(bundle.values()), complex)
    for feature in rest:
        joint_bins *= bundle[feature]
        joint_bins += lines[feature]
    np.add.at(joint_hist, joint_bins.astype(np.intp), amounts)
    for feature, n_bins in bundle.items():
        by_bin = joint_hist.reshape(n_bins, -1)
        cells[feature, :n_bins], joint_hist = by_bin.sum(axis=1), by_bin.sum(axis=0)


class TreeBuilder:
    """Grows one tree level by level using histogram subtraction.

    Only the smaller sibling's histogram is built from rows; the other is derived by subtracting it from the parent's.
    """

    def __init__(self, trees: TreeEnsemble, number: int, step_per_unit: float) -> None:
        self._trees = trees
        self._number = number
        self._step_per_unit = step_per_unit
        self._parents: np.ndarray | None = None
        self.to_count = np.array([0])

    def split(self, node_histograms: np.ndarray) -> None:
        """Grow one level, given the histograms of the nodes in ``to_count``."""
        histogram = node_histograms
        if self._parents is not None:
            histogram = (self._parents - node_histograms).repeat(2, axis=1)
            histogram[:, self.to_count] = node_histograms
        child_counts = self._trees.split(self._number, histogram, self._step_per_unit)
        self._parents, self.to_count = histogram, 2 * np.arange(
            histogram.shape[1]
        ) + child_counts.argmin(axis=0)


@dataclass(frozen=True)
class TreeSampler:
    """Deterministic row subsampler for one tree. A row's inclusion depends only on its own sampling key (``lot``)."""

    factor: np.uint64
    bound: int

    @classmethod
    def of(cls, number: int, params: BoostingParams) -> TreeSampler:
        """Create the sampler for tree ``number``."""
        factor = np.random.default_rng([params.seed, number]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return cls(factor, round(params.subsample * 2**32) << 32)

    def includes(self, lots: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sampling keys included in the sample."""
        return lots.view(np.uint64) * self.factor < self.bound


def compute_sample_mask(
    lots: np.ndarray, number: int, params: BoostingParams
) -> np.ndarray:
    """Return a boolean mask of the rows used to train tree ``number``."""
    return TreeSampler.of(number, params).includes(lots)
