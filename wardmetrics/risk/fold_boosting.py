"""Train the boosted models for all folds and candidates in shared passes over the data.

MLlib runs one job per level, tree and model, and cross-validation trains many models. Here a
single job computes a level for all of them: each task builds histograms for its partition of a
training set, and splits are selected from the merged histograms. Binning, loss, splits and leaf
values follow MLlib, as in ``Boosting.fit``. Every round uses all training rows (no subsampling).
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from math import prod

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import array, posexplode

from wardmetrics.concurrency import map_concurrently
from wardmetrics.risk.ensemble import (
    Ensemble,
    Level,
    update_margins,
    bin_features,
    get_node_indices,
)
from wardmetrics.risk.features import TrainingSet
from wardmetrics.risk.models import MAX_BINS, Boosting, Learner

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Depth is limited because the node index and label are packed into one byte.
MAX_SHARED_DEPTH = 7
ROWS_PER_BLOCK = 25_000
# Task load is rows times models. Below the minimum, scheduling overhead outweighs the speedup.
MIN_TASK_LOAD = 250_000
MAX_TASK_LOAD = 5_000_000
# Rounds between refreshes of the cached margins. In between, each pass reapplies the newer trees.
ROUNDS_PER_CACHE = 10
# Keep each multi-feature joint histogram small enough to fit in the CPU cache.
MAX_JOINT_CELLS = 1 << 14
# Histogram size is independent of row count. If a pass produces at most this many bytes, merge
# its histograms on the driver. This avoids a shuffle in each of the hundreds of passes.
MAX_COLLECTED_BYTES = 16 << 20


def can_share_passes(learner: Learner) -> bool:
    """Return whether ``fit_ensembles`` supports this learner."""
    return isinstance(learner, Boosting) and 1 <= learner.max_depth <= MAX_SHARED_DEPTH


def _cuts(values: np.ndarray, weights: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints of sorted values: all if they fit ``max_bins``, else at weighted quantiles."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_weights = np.cumsum(weights)
    cut_indices = []
    target = stride = cumulative_weights[-1] / max_bins
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            cut_indices.append(i)
            target += stride
    return midpoints[cut_indices]


def _bin_edges(training_set: TrainingSet, seed: int) -> list[list[float]]:
    """Compute each feature's candidate split thresholds from a bounded sample, as MLlib does."""
    value_weights_df = (
        training_set.examples.sample(min(1.0, MAX_BINS**2 / training_set.size), seed)
        .select(
            posexplode(array(*training_set.features)),
            training_set.class_weight().alias("weight"),
        )
        .groupBy("pos", "col")
        .sum("weight")
    )
    feature_indices, values, weights = np.array(sorted(value_weights_df.collect())).T
    feature_masks = (feature_indices == i for i in range(len(training_set.features)))
    return [
        _cuts(values[mask], weights[mask], min(MAX_BINS, training_set.size)).tolist()
        for mask in feature_masks
    ]


def _build_blocks(
    edges: list[list[float]], models: list[int], rows: Iterable[Row]
) -> Iterator[tuple]:
    """Yield blocks of binned features, labels and zero-initialized margins for each model."""
    for batch in batched(rows, ROWS_PER_BLOCK):
        *features, labels = np.array(list(map(tuple, batch)), float).T
        margins = {model_id: np.zeros(len(batch)) for model_id in models}
        yield bin_features(features, edges), labels.astype(np.uint8), margins


def _update_block_margins(trees: Broadcast, block: tuple) -> tuple:
    bins, labels, margins = block
    return (
        bins,
        labels,
        {
            model_id: update_margins(model_margins, bins, trees.value[model_id])
            for model_id, model_margins in margins.items()
        },
    )


def _init_joint_histograms(
    bins_per_feature: Sequence[int], num_groups: int
) -> list[tuple[list[int], np.ndarray]]:
    """Bundle features and allocate a histogram per bundle, indexed by feature bins and group."""
    bundles: list[list[int]] = []
    for feature in sorted(
        range(len(bins_per_feature)), key=lambda i: -bins_per_feature[i]
    ):
        for bundle in bundles:
            if (
                prod(bins_per_feature[i] for i in (*bundle, feature)) * num_groups
                <= MAX_JOINT_CELLS
            ):
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return [
        (
            features,
            np.zeros([*(bins_per_feature[i] for i in features), num_groups], complex),
        )
        for features in bundles
    ]


def _update_joint_histograms(
    joint_histograms: list[tuple],
    bins: np.ndarray,
    group_ids: np.ndarray,
    residuals: np.ndarray,
) -> None:
    """Add each row to one cell per bundle. Real parts count rows; imaginary parts sum residuals."""
    increments = np.ones(len(group_ids), complex)
    increments.imag = residuals
    for bundle, histogram in joint_histograms:
        flat_indices = bins[bundle[0]].astype(np.uint16)
        for column, axis_size in zip(
            [*bins[bundle[1:]], group_ids], histogram.shape[1:]
        ):
            flat_indices *= axis_size
            flat_indices += column
        np.add.at(histogram.reshape(-1), flat_indices.astype(np.intp), increments)


def _marginalize_histograms(joint_histograms: list[tuple]) -> np.ndarray:
    """Reduce joint histograms to per-feature counts and residual sums by bin, node and label."""
    marginals = {}
    for bundle, histogram in joint_histograms:
        for feature in bundle:
            marginals[feature] = histogram.reshape(
                len(histogram), -1, histogram.shape[-1]
            ).sum(1)
            histogram = histogram.sum(0)
    cells = np.concatenate([marginals[feature] for feature in sorted(marginals)])
    return np.array([cells.real, cells.imag]).reshape(2, len(cells), -1, 2)


def _compute_histograms(
    is_first_round: bool, requests: Mapping, blocks: Iterable[tuple]
) -> Iterable:
    """Compute row counts and residual sums by bin, node and label for each requested model.

    Most features have few bins, so a single joint histogram update covers several features.
    """
    joint_histograms = {}
    for bins, labels, margins in blocks:
        for model_id in margins.keys() & requests.keys():
            uncached_trees, levels, bins_per_feature, *_ = requests[model_id]
            residuals = signed_labels = 2.0 * labels - 1
            if not is_first_round:
                current_margins = update_margins(
                    margins[model_id], bins, uncached_trees
                )
                residuals = (
                    4
                    * signed_labels
                    / (1 + np.exp(2 * signed_labels * current_margins))
                )
            if model_id not in joint_histograms:
                joint_histograms[model_id] = _init_joint_histograms(
                    bins_per_feature, 2 << len(levels)
                )
            _update_joint_histograms(
                joint_histograms[model_id],
                bins,
                2 * get_node_indices(bins, levels) + labels,
                residuals,
            )
    return [
        (model_id, _marginalize_histograms(histograms))
        for model_id, histograms in joint_histograms.items()
    ]


def _find_best_splits(requests: Mapping, total: tuple[int, np.ndarray]) -> tuple:
    """Find the splits that maximize weighted variance reduction, and each child's mean residual."""
    model_id, histogram = total
    *_, bins_per_feature, class_weights, min_leaf_stays = requests[model_id]
    feature_indices = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
    bin_offsets = np.searchsorted(feature_indices, feature_indices)
    bin_stats = np.array([histogram[0].sum(-1), *(histogram * class_weights).sum(-1)])
    left_stats = np.concatenate(
        [
            feature_stats.cumsum(1)
            for feature_stats in np.split(bin_stats, np.cumsum(bins_per_feature), 1)
        ],
        1,
    )
    counts, weights, sums = np.stack([left_stats, left_stats[:, -1:] - left_stats], 1)
    means = np.divide(sums, weights, out=np.zeros_like(sums), where=counts > 0)
    is_valid_split = counts.min(0) >= max(min_leaf_stays, 1)
    gains = np.where(is_valid_split, weights.prod(0) * (means[0] - means[1]) ** 2, 0)
    # Take the first split within rounding error of the best, so partitioning cannot affect ties.
    best_splits = (gains >= gains.max(0) * (1 - 1e-10)).argmax(0)

    level, child_means = [], []
    for node, split_idx in enumerate(best_splits):
        if should_split := gains[split_idx, node] > 0:
            level.append(
                (
                    node,
                    int(feature_indices[split_idx]),
                    int(split_idx - bin_offsets[split_idx]),
                )
            )
        child_means += means[:, split_idx if should_split else -1, node].tolist()
    return model_id, level, child_means


@dataclass
class _EnsembleBuilder:
    """Training state for one ensemble, including the ``levels`` of the tree being built."""

    training: TrainingSet
    learner: Boosting
    model: Ensemble
    levels: list[Level]
    slices: int

    @property
    def histogram_bytes(self) -> int:
        """Size of the next level's histograms: two doubles per partition, bin, node and label."""
        num_bins = sum(len(edges) + 1 for edges in self.model.edges)
        return self.slices * 16 * num_bins * (2 << len(self.levels))

    def request(self, cached_rounds: int) -> tuple:
        """Return the state tasks need, beyond their cached blocks, to compute the next level."""
        num_rows = self.training.size
        num_positives = self.training.positives
        class_weights = (
            num_rows / 2 / (num_rows - num_positives),
            num_rows / 2 / num_positives,
        )
        bins_per_feature = [len(edges) + 1 for edges in self.model.edges]
        uncached_trees = self.model.trees[cached_rounds:]
        return (
            uncached_trees,
            self.levels,
            bins_per_feature,
            class_weights,
            self.learner.min_leaf_stays,
        )

    def add_level(self, level: Level, child_means: list[float]) -> None:
        """Append a level to the current tree, adding the tree to the model at ``max_depth``."""
        self.levels.append(level)
        if len(self.levels) == self.learner.max_depth:
            step_size = self.learner.learning_rate if self.model.trees else 1.0
            self.model.trees.append(
                (self.levels, [step_size * mean for mean in child_means])
            )
            self.levels = []


def _compute_next_levels(
    histograms: RDD,
    requests: Mapping,
    builders: Sequence[_EnsembleBuilder],
    num_groups: int,
) -> list:
    """Merge each model's histograms and select its splits. Large merges run on the executors."""
    find_splits = partial(_find_best_splits, requests)
    if histograms.getNumPartitions() <= num_groups:
        return histograms.map(find_splits).collect()
    if (
        sum(builders[model_id].histogram_bytes for model_id in requests)
        > MAX_COLLECTED_BYTES
    ):
        return histograms.reduceByKey(np.add, num_groups).map(find_splits).collect()
    totals = {}
    for model_id, histogram in histograms.collect():
        totals[model_id] = totals.get(model_id, 0) + histogram
    return list(map(find_splits, totals.items()))


def _run_boosting_round(
    blocks: RDD, builders: Sequence[_EnsembleBuilder], num_groups: int, round_idx: int
) -> None:
    """Add one tree to each model that has not reached ``max_trees``, running one job per level."""
    while requests := {
        model_id: builder.request(round_idx - round_idx % ROUNDS_PER_CACHE)
        for model_id, builder in enumerate(builders)
        if len(builder.model.trees) == round_idx < builder.learner.max_trees
    }:
        histograms = blocks.mapPartitions(
            partial(_compute_histograms, round_idx == 0, requests)
        )
        for model_id, level, child_means in _compute_next_levels(
            histograms, requests, builders, num_groups
        ):
            builders[model_id].add_level(level, child_means)


def _run_boosting(
    blocks: RDD, builders: Sequence[_EnsembleBuilder], num_groups: int
) -> None:
    """Run all rounds. Lost blocks are recomputed from the stored rows and the broadcast trees."""
    cached_rdds: list[RDD] = []
    try:
        for start_round in range(
            0, max(builder.learner.max_trees for builder in builders), ROUNDS_PER_CACHE
        ):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            for round_idx in range(start_round, start_round + ROUNDS_PER_CACHE):
                _run_boosting_round(blocks, builders, num_groups, round_idx)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            broadcast_trees = blocks.context.broadcast(
                [builder.model.trees[start_round:] for builder in builders]
            )
            blocks = blocks.map(partial(_update_block_margins, broadcast_trees))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def fit_ensembles(
    training_sets: Iterable[TrainingSet], learners: Iterable[Learner]
) -> dict[tuple[TrainingSet, Learner], Ensemble]:
    """Fit each learner that satisfies ``can_share_passes`` on each training set with both labels."""
    training_sets = [
        training_set for training_set in training_sets if training_set.has_both_labels
    ]
    learners = list(dict.fromkeys(filter(can_share_passes, learners)))
    groups = list(
        product(training_sets, sorted({learner.seed for learner in learners}))
    )
    if not groups:
        return {}
    sc = SparkSession.active().sparkContext
    cores_per_group = max(sc.defaultParallelism // len(groups), 1)
    builders, block_rdds = [], []
    for (training_set, seed), edges in zip(
        groups, map_concurrently(lambda group: _bin_edges(*group), groups)
    ):
        group_learners = [learner for learner in learners if learner.seed == seed]
        model_ids = list(range(len(builders), len(builders) + len(group_learners)))
        load = training_set.size * len(group_learners)
        num_partitions = min(
            load // MIN_TASK_LOAD + 1,
            cores_per_group * (load // (MAX_TASK_LOAD * cores_per_group) + 1),
        )
        for group_learner in group_learners:
            builders.append(
                _EnsembleBuilder(
                    training_set,
                    group_learner,
                    Ensemble([*training_set.features], edges),
                    [],
                    num_partitions,
                )
            )
        examples_rdd = training_set.examples.repartition(num_partitions).rdd
        block_rdds.append(
            examples_rdd.mapPartitions(partial(_build_blocks, edges, model_ids))
        )
    _run_boosting(sc.union(block_rdds), builders, len(groups))
    return {(builder.training, builder.learner): builder.model for builder in builders}
