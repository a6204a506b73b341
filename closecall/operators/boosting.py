"""NumPy implementation of per-symbol training: least-squares gradient boosting on binned features.

Spark builds, splits and partitions the rows; each task runs this code on its symbols. It follows
Friedman (2001) with MLlib's conventions, so per-symbol and pooled models are comparable: the first
tree fits the label with weight 1, and later trees fit twice the residual, weighted by the step size.

The models are small, so they are trained in batches to amortize NumPy's call overhead. A model's
results are independent of the other models in its batch.
"""

from collections.abc import Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np

# Derived features have rounding error, so values within this tolerance are treated as equal.
_RESOLUTION = 1e-9

_MODELS_AT_ONCE = 64
_CELLS_IN_CACHE = 2**16
_BUFFER_CELLS = 2**8


class Ensemble(NamedTuple):
    """A fitted ensemble of complete binary trees, stored in heap order."""

    split_input: np.ndarray  # (tree, internal node)
    threshold: np.ndarray  # (tree, internal node); greater values go right
    leaf_value: np.ndarray  # (tree, leaf), with the tree's weight applied
    gain: (
        np.ndarray
    )  # (feature,): reduction in squared error from splits on the feature

    def staged_predictions(self, inputs: np.ndarray) -> np.ndarray:
        """Return predictions for ``inputs`` (feature, row) after each tree, with shape (tree, row).

        For models stacked along a leading axis, the inputs and the result have the same leading axis.
        """
        (n_trees, n_internal), (n_inputs, n_rows) = (
            self.threshold.shape[-2:],
            inputs.shape[-2:],
        )
        tree = np.arange(self.threshold.size // n_internal).reshape(
            *self.threshold.shape[:-1], 1
        )
        values, rows = inputs.ravel(), np.arange(n_rows)
        input_offset = (tree // n_trees * n_inputs + self.split_input) * n_rows
        node = tree * n_internal
        left_child = node + 2 * np.arange(n_internal) + 1
        for _ in range(n_internal.bit_length()):
            goes_right = _take_unchecked(
                values, _take_unchecked(input_offset, node) + rows
            ) > _take_unchecked(self.threshold, node)
            node = _take_unchecked(left_child, node) + goes_right
        return _take_unchecked(self.leaf_value, node + (tree - n_internal)).cumsum(
            axis=-2
        )


def fit_ensembles(
    training_sets: Sequence[tuple[np.ndarray, np.ndarray]], **settings
) -> list[Ensemble]:
    """Fit one model per ``(inputs, label)`` pair, where ``inputs`` has shape (feature, row).

    Only the first ``len(label)`` rows are used. Consecutive pairs with the same input array share one sort.
    """
    # Batch models that have the same constant features, so those features can be skipped.
    varying_masks = [
        (inputs[:, : len(label)] != inputs[:, :1]).any(axis=1).tobytes()
        for inputs, label in training_sets
    ]
    models = {}
    for batch in batched(
        sorted(range(len(varying_masks)), key=varying_masks.__getitem__),
        _MODELS_AT_ONCE,
    ):
        models.update(
            zip(
                batch,
                _fit_ensemble_batch(
                    *zip(*(training_sets[i] for i in batch)), **settings
                ),
            )
        )
    return [models[i] for i in range(len(models))]


def _fit_ensemble_batch(inputs, labels, *, n_trees, max_depth, max_bins, step_size):
    n_models, n_inputs = len(inputs), len(inputs[0])
    edges, bins = zip(
        *(
            _bin_inputs(*sorted_inputs, max_bins)
            for sorted_inputs in _sort_inputs(inputs, labels)
        )
    )
    edges = np.stack(edges)
    model_idx = np.arange(n_models).repeat([len(label) for label in labels])

    # Skip constant features (often the flags). Always keep one so the histogram is never empty.
    active_inputs = np.union1d(np.isfinite(edges[:, :, 0]).any(axis=0).nonzero(), [0])
    bins = np.hstack(bins)[active_inputs]
    histograms = _Histograms(bins, model_idx, max_bins, max_depth)

    # Normalize the labels so single-precision histograms work at any price level.
    offset = np.array([label[0] for label in labels])
    scale = np.array([np.ptp(label) or 1.0 for label in labels])
    residual = (np.concatenate(labels) - offset[model_idx]) / scale[model_idx]

    trees, gain = [], np.zeros((n_models, n_inputs))
    batch_idx = np.arange(n_models)[:, None]
    heap_idx = np.hstack(
        [
            (n_models + batch_idx) * 2**level + np.arange(2**level)
            for level in range(max_depth)
        ]
    )
    for tree_idx in range(n_trees):
        split_input, split_bin, split_gain, leaf = _grow_trees(
            bins, model_idx, residual, histograms, max_depth
        )
        split_input = active_inputs[split_input[heap_idx]]
        weight = 2 * step_size if tree_idx else 1.0
        n_leaves = n_models * 2**max_depth
        leaf_value = weight * (
            np.bincount(leaf, residual, n_leaves)
            / np.bincount(leaf, None, n_leaves).clip(1)
        )
        residual -= _take_unchecked(leaf_value, leaf)
        # A tree applied at weight w removes w * (2 - w) of the error that its splits explain.
        np.add.at(
            gain, (batch_idx, split_input), split_gain[heap_idx] * weight * (2 - weight)
        )
        trees.append(
            (
                split_input,
                edges[batch_idx, split_input, split_bin[heap_idx]],
                leaf_value.reshape(n_models, -1),
            )
        )

    split_input, threshold, leaf_value = (
        np.stack(arrays, axis=1) for arrays in zip(*trees)
    )
    leaf_value *= scale[:, None, None]
    leaf_value[:, 0] += offset[:, None]
    return map(Ensemble, split_input, threshold, leaf_value, gain * scale[:, None] ** 2)


def _sort_inputs(inputs, labels):
    """Yield each model's sort indices (feature, rank) and its flattened, sorted feature values."""
    for _, pairs in groupby(
        zip(inputs, map(len, labels)), key=lambda pair: id(pair[0])
    ):
        (shared_inputs, *_), lengths = zip(*pairs)
        order = shared_inputs[:, : max(lengths)].argsort(axis=1)
        values = shared_inputs.take(
            order + shared_inputs.shape[1] * np.arange(len(shared_inputs))[:, None]
        )
        for length in lengths:
            train_mask = order < length
            yield order[train_mask].reshape(-1, length), values[train_mask]


def _bin_inputs(order, values, max_bins):
    """Return equal-frequency upper bin edges (feature, bin) and each value's bin index (feature, row)."""
    n_inputs, n_rows = order.shape
    offsets = n_rows * np.arange(n_inputs + 1)
    order = (order + offsets[:-1, None]).ravel()
    is_bin_start = np.empty(len(values) + 1, dtype=bool)
    is_bin_start[1:-1] = values[1:] > values[:-1] + _RESOLUTION
    is_bin_start[offsets] = True

    # For features with more distinct values than bins, keep only the first boundary in each quantile.
    (boundaries,) = is_bin_start.nonzero()
    first_boundary = boundaries.searchsorted(offsets)
    (high_cardinality,) = (
        first_boundary[1:] - first_boundary[:-1] > max_bins
    ).nonzero()
    quantiles = (
        offsets[high_cardinality, None]
        + (np.arange(max_bins) * n_rows + max_bins - 1) // max_bins
    )
    is_bin_start[:-1].reshape(n_inputs, n_rows)[high_cardinality] = False
    is_bin_start[boundaries[boundaries.searchsorted(quantiles)]] = True

    (starts,) = is_bin_start.nonzero()
    starts, ends = starts[:-1], starts[1:]
    input_idx = starts // n_rows
    bin_idx = np.arange(len(starts)) - starts.searchsorted(offsets)[input_idx]
    bins = np.empty(len(values), dtype=np.min_scalar_type(max_bins))
    bins[order] = bin_idx.astype(bins.dtype).repeat(ends - starts)
    edges, (upper_bins,) = np.full((n_inputs, max_bins), np.inf), bin_idx.nonzero()
    edges[input_idx[upper_bins], bin_idx[upper_bins] - 1] = (
        values[starts[upper_bins] - 1] + values[starts[upper_bins]]
    ) / 2
    return edges, bins.reshape(n_inputs, n_rows)


def _grow_trees(bins, model_idx, target, histograms, depth):
    """Grow one tree per model level-wise. Return each node's feature, bin and gain, and each row's leaf.

    The roots are numbered from ``n_models``, and node ``i`` has the children ``2i`` and ``2i + 1``.
    Only splittable nodes are evaluated. All other nodes route their rows to the left child.
    """
    n_models = model_idx[-1] + 1
    rows = np.arange(len(model_idx))
    first_leaf = n_models * 2**depth
    split_input = np.zeros(first_leaf, dtype=np.intp)
    split_gain = np.zeros(first_leaf)
    split_bin = np.full(first_leaf, histograms.n_bins - 1, dtype=bins.dtype)
    slot = np.full(first_leaf, -1)

    node = model_idx + n_models
    active_nodes = np.arange(n_models, 2 * n_models)
    histograms.count_roots(target)
    for level in range(depth):
        best_input, best_bin, gain, n_left, n_right = histograms.best_splits(
            len(active_nodes)
        )
        split_input[active_nodes], split_bin[active_nodes], split_gain[active_nodes] = (
            best_input,
            best_bin,
            gain,
        )
        goes_right = _take_unchecked(
            bins, _take_unchecked(split_input * len(rows), node) + rows
        ) > _take_unchecked(split_bin, node)
        node += node
        node += goes_right

        # Parents with two splittable children come first, then those where only the larger is splittable.
        n_smaller = np.minimum(n_left, n_right)
        (both_splittable,), (one_splittable,) = (n_smaller > 1).nonzero(), (
            (n_smaller == 1) & (n_left != n_right)
        ).nonzero()
        parents = np.concatenate([both_splittable, one_splittable])
        if level + 1 == depth or not len(parents):
            break
        smaller_children = (2 * active_nodes + (n_left >= n_right))[parents]
        slot[smaller_children] = np.arange(len(parents))
        row_slot = _take_unchecked(slot, node)
        (smaller_child_rows,) = (row_slot >= 0).nonzero()
        histograms.count_children(
            parents, smaller_child_rows, row_slot.take(smaller_child_rows)
        )
        active_nodes = np.concatenate(
            [smaller_children ^ 1, smaller_children[: len(both_splittable)]]
        )
    return (
        split_input,
        split_bin,
        split_gain,
        node * 2 ** (depth - level - 1) - first_leaf,
    )


def _take_unchecked(array, indices):
    """Call ``take`` in its fastest mode. The indices must already be in range."""
    return array.take(indices, mode="wrap")


class _Histograms:
    """Cumulative target sums and row counts for one tree level, with shape (node, feature, bin).

    The buffers are reused for every level of every tree, so they stay in the CPU cache.
    """

    def __init__(self, bins, model_idx, n_bins, depth):
        self.n_bins = n_bins
        self._n_inputs = len(bins)
        self._n_models = model_idx[-1] + 1
        max_parents = self._n_models * 2 ** max(depth - 2, 0)
        self._sums, self._sizes = np.empty(
            (2, 2 * max_parents, len(bins), n_bins), dtype=np.float32
        )
        self._scratch = np.empty(
            (2, 1 + _CELLS_IN_CACHE // self._sums[0].size, len(bins), n_bins),
            dtype=np.float32,
        )
        # Store each node's accumulators contiguously so its rows touch few cache lines.
        self._tallies = np.empty((max_parents, len(bins), n_bins), dtype=np.complex64)
        self._cells = bins.T.astype(np.intp, order="C") + n_bins * np.arange(len(bins))
        self._root_cells = self._cells.ravel() + (
            model_idx * self._tallies[0].size
        ).repeat(len(bins))
        self._tally = np.full(len(model_idx), 1j, dtype=np.complex64)

    def count_roots(self, target):
        """Build the root histograms for new trees from all of each model's rows."""
        self._tally.real = target
        histogram = self._count(self._n_models, self._root_cells, self._tally)
        self._sums[: self._n_models], self._sizes[: self._n_models] = (
            histogram.real,
            histogram.imag,
        )

    def count_children(self, parents, rows, slot):
        """Build histograms for the children of ``parents``, storing the larger children first.

        Only the smaller children's ``rows`` are aggregated; ``slot`` maps each row to its parent.
        The larger child's histogram is the parent's minus the smaller child's.
        """
        n = len(parents)
        cells = self._cells.take(rows, axis=0).ravel()
        cells += (slot * self._tallies[0].size).repeat(self._n_inputs)
        histogram = self._count(n, cells, self._tally.take(rows))
        for totals, smaller_totals in (
            (self._sums, histogram.real),
            (self._sizes, histogram.imag),
        ):
            parent_totals = totals.take(parents, axis=0)
            totals[n : 2 * n] = smaller_totals
            np.subtract(parent_totals, totals[n : 2 * n], out=totals[:n])

    def best_splits(self, n_nodes):
        """Return the best split (feature, bin, variance gain, left/right row counts) for the first ``n_nodes``."""
        sums = self._sums[:n_nodes]
        sizes = self._sizes[:n_nodes]
        node_size = sizes[:, :1, -1:].copy()
        nodes = np.arange(n_nodes)
        best_idx = np.empty_like(nodes)
        gain = np.empty(n_nodes, dtype=np.float32)
        with np.errstate(divide="ignore", invalid="ignore"):
            # Use a small buffer within this block to stop NumPy from copying broadcast operands.
            np.setbufsize(_BUFFER_CELLS)
            for start in range(0, n_nodes, self._scratch.shape[1]):
                chunk = slice(start, start + self._scratch.shape[1])
                n_left = sizes[chunk]
                score, size_product = (
                    self._scratch[0, : len(n_left)],
                    self._scratch[1, : len(n_left)],
                )
                # Copying a value along a short axis is faster than broadcasting it within the arithmetic.
                score[:] = sums[chunk, :, -1:] / node_size[chunk]
                score *= n_left
                score -= sums[chunk]
                score *= score
                np.subtract(node_size[chunk], n_left, out=size_product)
                size_product *= n_left
                # Valid splits have score < 1 and size_product >= 1, so fmin only zeroes splits with an empty child.
                score /= size_product
                score = np.fmin(score, size_product, out=score).reshape(len(n_left), -1)
                gain[chunk] = score[
                    nodes[: len(score)], score.argmax(axis=1, out=best_idx[chunk])
                ]

        best_idx[gain == 0] = self.n_bins - 1
        node_size = node_size.ravel()
        n_left = sizes.reshape(n_nodes, -1)[nodes, best_idx]
        return (
            *np.divmod(best_idx, self.n_bins),
            gain * node_size,
            n_left,
            node_size - n_left,
        )

    def _count(self, n_nodes, cells, weights):
        """Build cumulative histograms in one pass: real parts sum the target, imaginary parts count rows."""
        histogram = self._tallies[:n_nodes]
        histogram.view(np.uint8).fill(0)
        np.add.at(histogram.ravel(), cells, weights.repeat(self._n_inputs))
        return histogram.cumsum(axis=2, out=histogram)
