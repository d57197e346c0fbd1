"""Scoring with an imported 4-class forest, and the ordinal state and score.

The forest comes as a node table (tree, node, feature, threshold, left_child, right_child,
value). Rows walk down all trees together, as numpy arrays inside Arrow batches, so a
forest of any size takes the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bitecast.config import SETTINGS

# Model input, feature index 0..12.
FOREST_FEATURES = [
    "n_rare", "n_trophy", "n_normal", "n_total", "consistency", "family_consistency",
    "trophy_ratio_max", "trophy_ratio_min", "trophy_ratio_avg",
    "rare_ratio_max", "rare_ratio_min", "rare_ratio_avg", "hours_since_reset",
]
N_CLASSES = 4
LEAF = -2


class Forest:
    """An imported or fitted forest, each tree as arrays over its nodes: feature, threshold, children and value."""

    def __init__(self, packed: list[tuple]):
        self.packed = packed

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Forest":
        """Load a node table (one job); repeated (tree, node) rows are copies and fill the same place."""
        import numpy as np

        table = nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "value").toArrow().combine_chunks()
        tree, *columns = (table.column(i).to_numpy() for i in range(6))
        value = table.column("value").combine_chunks().flatten().to_numpy().reshape(-1, N_CLASSES)
        order = np.argsort(tree, kind="stable")
        packed = []
        for rows in np.split(order, np.flatnonzero(np.diff(tree[order])) + 1) if len(order) else []:
            node, *filled = (c[rows] for c in columns)
            size = node.max() + 1
            arrays = np.full(size, LEAF), np.zeros(size), np.zeros(size, int), np.zeros(size, int), np.zeros((size, N_CLASSES))
            for array, own in zip(arrays, (*filled, value[rows])):
                array[node] = own
            packed.append(arrays)
        return cls(packed)

    @property
    def n_trees(self) -> int:
        return len(self.packed)

    @property
    def trees(self) -> dict[int, dict[int, tuple]]:
        """Feature, threshold, children and value by tree and node."""
        return {i: {node: row for node, row in enumerate(zip(*(a.tolist() for a in tree)))} for i, tree in enumerate(self.packed)}

    def score_arrow(self, df: DataFrame, feature_cols: list[str], out: str = "p") -> DataFrame:
        import sys

        import numpy as np
        import pyarrow as pa

        from bitecast.session import ship_by_value

        ship_by_value(sys.modules[__name__])

        packed = self.packed
        schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])

        def run(batches):
            trees = [_walkable(*tree) for tree in packed]
            for batch in batches:
                x = np.column_stack([
                    np.nan_to_num(batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False), nan=0.0)
                    for c in feature_cols]) if batch.num_rows else np.zeros((0, len(feature_cols)))
                probs = _votes(x, trees) / len(trees)
                ends = np.arange(0, probs.size + 1, N_CLASSES, dtype=np.int32)
                arr = pa.ListArray.from_arrays(pa.array(ends), pa.array(probs.ravel()))
                yield pa.RecordBatch.from_arrays(list(batch.columns) + [arr],
                                                 names=list(batch.schema.names) + [out])

        return df.mapInArrow(run, schema)


def _walkable(feature, threshold, left, right, value) -> tuple:
    """A tree whose leaves lead to themselves, so that all rows can take the same number of steps."""
    import numpy as np

    leaf, own = feature == LEAF, np.arange(len(feature))
    child = np.stack((np.where(leaf, own, left), np.where(leaf, own, right)), 1).ravel()
    return np.where(leaf, 0, feature), np.where(leaf, np.inf, threshold), child, value


def _votes(x, trees: list[tuple]):
    """Sum over the trees of the values of the leaves that the rows of ``x`` reach."""
    import numpy as np

    total = np.zeros((len(x), N_CLASSES))
    for first in range(0, len(x), 4096):  # few enough rows to stay in the processor's cache
        part = x[first:first + 4096]
        flat, start = part.ravel(), np.arange(0, part.size, part.shape[1])
        for feature, threshold, child, value in trees:
            node, before = np.zeros(len(part), np.int64), None
            while before is None or (node != before).any():
                before = node
                node = child.take(2 * node + (flat.take(start + feature.take(node)) > threshold.take(node)))
            total[first:first + 4096] += value.take(node, 0)
    return total


def with_probabilities(df: DataFrame, forest: Forest, out: str = "p") -> DataFrame:
    """Add the forest's class probabilities for the columns named in ``FOREST_FEATURES``."""
    return forest.score_arrow(df, FOREST_FEATURES, out)


def predicted_class(p: Column) -> Column:
    """First index of the largest probability (0..3)."""
    return (F.array_position(p, F.array_max(p)) - F.lit(1)).cast("int")


def state_name(idx: Column) -> Column:
    states = F.array(*[F.lit(s) for s in SETTINGS.states])
    return F.element_at(states, idx + F.lit(1))


def expected_score(p: Column) -> Column:
    """Expected class on a 0-100 scale, half to even to one place."""
    ev = p[1] + F.lit(2.0) * p[2] + F.lit(3.0) * p[3]
    return F.rint(ev / F.lit(3.0) * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)
