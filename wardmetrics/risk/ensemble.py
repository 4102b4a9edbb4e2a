"""Batch scoring with boosted trees over binned features. Trees are stored as plain lists."""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One (node, feature, last left bin) tuple per split. Nodes without a split route all rows left.
Level = list[tuple[int, int, int]]
# A tree's levels and each leaf's contribution to the margin.
Tree = tuple[list[Level], list[float]]


def bin_features(
    columns: Iterable[np.ndarray], edges: Sequence[list[float]]
) -> np.ndarray:
    """Return the bin index of each value as an array of shape (features, rows)."""
    return np.array([np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8)


def get_node_indices(bins: np.ndarray, levels: Sequence[Level]) -> np.ndarray:
    """Return each row's node index after traversing ``levels``, numbered left to right."""
    nodes = np.zeros(bins.shape[1], np.uint8)
    for level in levels:
        children = nodes + nodes
        for node, feature, split_bin in level:
            children += ((nodes == node) & (bins[feature] > split_bin)).view(np.uint8)
        nodes = children
    return nodes


def update_margins(
    margins: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    """Return a copy of ``margins`` with the predictions of ``trees`` added."""
    margins = margins.copy()
    for levels, leaf_values in trees:
        margins += np.array(leaf_values).take(get_node_indices(bins, levels))
    return margins


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble and the bin ``edges`` for each feature."""

    features: list[str]
    edges: list[list[float]]
    trees: list[Tree] = field(default_factory=list)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a readmission probability column. All features must be non-null."""
        edges, trees = self.edges, self.trees

        @arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            bins = bin_features((column.to_numpy() for column in columns), edges)
            return pa.array(
                1
                / (
                    1
                    + np.exp(-2 * update_margins(np.zeros(bins.shape[1]), bins, trees))
                )
            )

        return df.withColumn(output_col, predict_probability(*self.features))
