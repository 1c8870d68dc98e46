"""Level-wise decision tree training from label histograms.

Spark bins the examples once. Each level then takes one pass that counts labels per active node, feature and
bin; splits are chosen from these histograms, whose size is independent of the row count. High-cardinality
features show some gain even on random labels, so features are compared by bias-corrected gain.

`pyspark.ml`'s classifier is not used because it orders categories by positive count instead of positive
rate, which misses good splits when category frequencies are skewed, and because it rejects categorical
features whose cardinality exceeds `maxBins`.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridgeloom.functions.arrays import merged_batches, to_matrix
from ridgeloom.operators.categories import Dictionary
from ridgeloom.operators.examples import FeatureLayout, assemble_features
from ridgeloom.operators.partials import Blocks, cached_blocks
from ridgeloom.operators.splits import exact_cuts
from ridgeloom.operators.tree import Node, Tree
from ridgeloom.runtime import (
    broadcasted,
    run_in_parallel,
    memory_budget,
    require_memory_budget,
)

BLOCK_ROWS = 500_000

# Minimum gain for a split, set above the floating-point error in the impurity calculation.
MIN_GAIN = 1e-12


def _gini(rate: np.ndarray) -> np.ndarray:
    return 2 * rate * (1 - rate)


def _entropy(rate: np.ndarray) -> np.ndarray:
    return sum(
        prob * np.log2(1 / np.where(prob > 0, prob, 1.0)) for prob in (rate, 1 - rate)
    )


IMPURITIES = {"gini": _gini, "entropy": _entropy}


class TreeSettings(NamedTuple):
    """Tree hyperparameters: impurity ('gini' or 'entropy'), maximum depth, and bins per numeric feature.

    By default, the split search considers every category. A category with fewer than `min_category_rows`
    rows at a node is treated as unseen at that node, which reduces overfitting on small tables.
    """

    impurity: str = "gini"
    max_depth: int = 3
    max_bins: int = 500
    min_category_rows: int = 1


class _Binning(NamedTuple):
    """A feature's bins: one per category, or one per upper bound plus an overflow bin.

    `usable` is a mask of the `bounds` that a tree may split on.
    """

    name: str
    categories: Sequence[str] | None = None
    bounds: np.ndarray | None = None
    usable: np.ndarray | bool = True

    @property
    def size(self) -> int:
        return (
            max(len(self.categories), 1)
            if self.bounds is None
            else len(self.bounds) + 1
        )


@dataclass
class _Branch:
    """A node under construction. `route[bin]` is a row's next branch index, given its bin for feature `slot`."""

    node: Node
    slot: int
    route: np.ndarray


class _Routing(NamedTuple):
    """All branches as flat arrays, so a task can route its rows down a level in one vectorized step."""

    routes: np.ndarray
    route_starts: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, branches: Sequence[_Branch], active_indices: Sequence[int]
    ) -> "_Routing":
        positions = np.full(len(branches), -1)
        positions[active_indices] = range(len(active_indices))
        return cls(
            routes=np.concatenate(
                [branch.route for branch in branches], dtype=np.int32
            ),
            route_starts=np.cumsum([0, *(len(branch.route) for branch in branches)]),
            slots=np.array([branch.slot for branch in branches]),
            places=positions,
            depth=max(
                branches[index].node.node_id for index in active_indices
            ).bit_length()
            - 1,
        )

    def place_rows(self, bins: np.ndarray) -> np.ndarray:
        """Return the position of each row's branch among the active branches, or -1 if it is not active."""
        row_indices = np.arange(len(bins))
        branch_ids = np.zeros_like(row_indices)
        for _ in range(self.depth):
            branch_ids = self.routes[
                self.route_starts[branch_ids]
                + bins[row_indices, self.slots[branch_ids]]
            ]
        return self.places[branch_ids]


class _TreeBuilder:
    """Builds a single tree from blocks of `(bins, labels)`."""

    def __init__(
        self, blocks: Blocks, binnings: Sequence[_Binning], settings: TreeSettings
    ):
        self.blocks = blocks
        self.binnings = binnings
        self.settings = settings
        self.impurity = IMPURITIES[settings.impurity]
        self.starts = np.cumsum([0, *(binning.size for binning in binnings)])
        self.branches: list[_Branch] = []

    def grow(self) -> Tree:
        frontier = [self._add_leaf(1, np.zeros(2))]
        nodes_per_pass = max(
            1, memory_budget(self.blocks.frame.sparkSession) // (16 * self.starts[-1])
        )
        while frontier:
            active_indices = frontier[:nodes_per_pass]
            frontier = frontier[nodes_per_pass:]
            for branch_index, histogram in zip(
                active_indices, self._histograms(active_indices)
            ):
                frontier += filter(
                    self._can_split, self._split(self.branches[branch_index], histogram)
                )
        return Tree.of(branch.node for branch in self.branches)

    def _leaf(self, node_id: int, counts: np.ndarray) -> Node:
        row_count = int(counts.sum())
        positives = int(counts[1])
        impurity = float(self.impurity(np.float64(positives / max(row_count, 1))))
        majority = int(2 * positives > row_count)
        return Node(
            node_id,
            flight_count=row_count,
            delayed_count=positives,
            prediction=majority,
            impurity=impurity,
        )

    def _add_leaf(self, node_id: int, counts: np.ndarray) -> int:
        index = len(self.branches)
        self.branches.append(
            _Branch(
                self._leaf(node_id, counts), 0, np.full(self.binnings[0].size, index)
            )
        )
        return index

    def _can_split(self, branch_index: int) -> bool:
        node = self.branches[branch_index].node
        return node.impurity > 0 and node.node_id < 2**self.settings.max_depth

    def _histograms(self, active_indices: Sequence[int]) -> np.ndarray:
        """Count labels by active branch and bin in a single pass over the blocks."""
        spark = self.blocks.frame.sparkSession
        offsets = self.starts
        routing = _Routing.of(self.branches, active_indices)
        shape = (len(active_indices), int(offsets[-1]), 2)
        require_memory_budget(
            spark, routing.routes.nbytes, f"A tree of depth {routing.depth}"
        )
        with broadcasted(spark, tuple(routing)) as routing_bc:

            def count_labels(bins: np.ndarray, labels: np.ndarray) -> np.ndarray:
                positions = _Routing(*routing_bc.value).place_rows(bins)
                active = positions >= 0
                cells = (
                    positions[active, None] * offsets[-1] + offsets[:-1] + bins[active]
                ) * 2 + labels[active, None]
                return np.bincount(cells.ravel(), minlength=math.prod(shape)).astype(
                    np.float64
                )

            return self.blocks.sum(count_labels, math.prod(shape)).reshape(shape)

    def _weighted_impurity(self, counts: np.ndarray) -> np.ndarray:
        row_counts = counts.sum(axis=-1)
        return row_counts * self.impurity(counts[..., 1] / np.maximum(row_counts, 1))

    def _best_prefix(
        self, binning: _Binning, counts: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the gain and left-child bins of a feature's best split."""
        row_counts = counts.sum(axis=1)
        if binning.bounds is None:
            eligible_bins = np.flatnonzero(
                row_counts >= max(1, self.settings.min_category_rows)
            )
            order = eligible_bins[
                np.argsort(
                    -counts[eligible_bins, 1] / row_counts[eligible_bins], kind="stable"
                )
            ]
        else:
            order = np.arange(len(binning.bounds))
        if not len(order):
            return 0.0, order
        total = counts.sum(axis=0)
        left = counts[order].cumsum(axis=0)
        decrease = (
            self._weighted_impurity(total)
            - self._weighted_impurity(left)
            - self._weighted_impurity(total - left)
        )
        gains = np.where(binning.usable, decrease / total.sum(), 0.0)
        return gains.max(), order[: gains.argmax() + 1]

    @staticmethod
    def _luck(binning: _Binning, counts: np.ndarray, node: Node) -> float:
        """Estimate the overfitting bias in this feature's gain relative to a binary feature.

        The penalty is twice the expected gain of its extra categories on pure noise, as in Akaike's criterion (AIC).
        """
        cardinality = (
            np.count_nonzero(counts.sum(axis=1)) if binning.bounds is None else 2
        )
        return (
            4
            / math.pi
            * max(cardinality - 2, 0)
            * node.impurity
            / max(node.flight_count, 1)
        )

    def _split(self, branch: _Branch, histogram: np.ndarray) -> list[int]:
        """Apply the branch's best split, if any gain exceeds `MIN_GAIN`, and return the indices of the new leaves."""
        counts = np.split(histogram, self.starts[1:-1])
        node_id = branch.node.node_id
        total = counts[0].sum(axis=0)
        branch.node = self._leaf(node_id, total)
        gains, left_bins = zip(*map(self._best_prefix, self.binnings, counts))
        scores = [
            gain - self._luck(*feature, branch.node)
            for gain, *feature in zip(gains, self.binnings, counts)
        ]
        slot = int(np.argmax(np.where(np.array(gains) > MIN_GAIN, scores, -np.inf)))
        if gains[slot] <= MIN_GAIN or self.settings.max_depth == 0:
            return []

        binning = self.binnings[slot]
        left = np.sort(left_bins[slot])
        if binning.bounds is None:
            split_condition = {
                "left_values": [binning.categories[code] for code in left]
            }
        else:
            split_condition = {"threshold": float(binning.bounds[left[-1]])}
        left_counts = counts[slot][left].sum(axis=0)
        children = [
            self._add_leaf(2 * node_id, left_counts),
            self._add_leaf(2 * node_id + 1, total - left_counts),
        ]
        branch.node = branch.node._replace(feature=binning.name, **split_condition)
        branch.slot, branch.route = slot, np.full(binning.size, children[1])
        branch.route[left] = children[0]
        return children


def fit_trees(
    examples: DataFrame,
    layout: FeatureLayout,
    dictionary: Dictionary,
    grid: Sequence[TreeSettings],
) -> list[Tree]:
    """Fit one tree per entry of `grid`. `examples` must have a 0/1 `label` and the layout's columns, all non-null.

    A categorical split lists the values with the higher positive rate, so categories unseen during training
    go to the child with the lower positive rate.
    """
    for settings in grid:
        if (
            settings.impurity not in IMPURITIES
            or not 0 <= settings.max_depth <= 30
            or settings.max_bins < 2
        ):
            raise ValueError(f"Invalid tree settings: {settings}")
    spark = examples.sparkSession
    bin_counts = {settings.max_bins for settings in grid}
    find_cuts = partial(exact_cuts, examples, layout.numeric, bin_counts)
    cuts, categories = run_in_parallel(spark, [find_cuts, dictionary.values])
    categories |= {
        name: [str(value + 1) for value in range(arity)]
        for name, arity in layout.ranges.items()
    }
    bounds = {
        name: np.unique(np.concatenate([cuts[name, bins] for bins in bin_counts]))
        for name in layout.numeric
    }
    slot_bounds = [bounds.get(name) for name in layout.slots]
    bins_per_slot = [
        len(bounds[name]) + 1 if name in bounds else len(categories[name])
        for name in layout.slots
    ]

    def to_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in merged_batches(batches, BLOCK_ROWS):
            columns = zip(slot_bounds, to_matrix(batch["features"]).T)
            bins = np.column_stack(
                [
                    raw if edges is None else edges.searchsorted(raw)
                    for edges, raw in columns
                ]
            )
            if not ((bins >= 0) & (bins < bins_per_slot)).all():
                raise ValueError(
                    "An example has a category outside its range or dictionary"
                )
            yield bins.astype(np.min_scalar_type(max(bins_per_slot))), batch[
                "label"
            ].to_numpy().astype(np.uint8)

    def fit_tree(blocks: Blocks, settings: TreeSettings) -> Tree:
        binnings = [
            (
                _Binning(
                    name,
                    None,
                    bounds[name],
                    np.isin(bounds[name], cuts[name, settings.max_bins]),
                )
                if name in bounds
                else _Binning(name, categories[name])
            )
            for name in layout.slots
        ]
        return _TreeBuilder(blocks, binnings, settings).grow()

    assembled_df = assemble_features(examples, layout, dictionary).select(
        "label", "features"
    )
    with cached_blocks(assembled_df, to_blocks) as binned_blocks:
        return run_in_parallel(
            spark, (partial(fit_tree, binned_blocks, settings) for settings in grid)
        )
