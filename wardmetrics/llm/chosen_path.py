"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

All documents start at the root of each tree. A node samples a few MinHash signature positions and
routes each document to one child per position, keyed by its token there. The mean branching factor
is 1 / threshold, so a pair at the threshold shares one node per level in expectation, while less
similar pairs are pruned. Branching stops once a node is small enough for all-pairs comparison.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wardmetrics.llm.batches import combine, expand_group_indices, map_batches, mix64
from wardmetrics.llm.components import find_local_roots
from wardmetrics.llm.shingles import SIGNATURE_TOKENS, to_byte_matrix, signature_tokens
from wardmetrics.llm.storage import materialize, stored_briefly
from wardmetrics.operators.frames import union_all


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the Chosen Path forest.

    ``recall`` is the probability of finding a pair at the threshold; it is higher for more similar
    pairs. Nodes of up to ``node_limit`` documents are considered small. Node sizes are computed up
    to ``passes`` times, once every ``levels_per_pass`` levels.
    """

    recall: float = 0.999
    node_limit: int = 32
    levels_per_pass: int = 4
    passes: int = 3
    seed: int = 0

    def plan(self, threshold: float) -> tuple[int, int]:
        """Return the number of trees and the minimum matching tokens for a pair in a small node."""
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        binomial_coeffs = np.array(
            [comb(SIGNATURE_TOKENS, k) for k in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        min_agreeing = int(
            np.searchsorted(np.cumsum(match_pmf), (1 - self.recall) / 10)
        )

        min_children, extra_child_prob = divmod(1 / threshold, 1)
        survival_prob = np.ones(len(match_counts))
        for _ in range(self.passes * self.levels_per_pass):
            child_miss_prob = 1 - survival_prob * match_counts / SIGNATURE_TOKENS
            survival_prob = 1 - child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        survival_prob[:min_agreeing] = 0
        num_trees = next(
            n
            for n in count(1)
            if match_pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )
        return num_trees, min_agreeing


def _descend(rows: pa.Array, threshold: float, levels: int) -> pa.Array:
    """Return each document's nodes after descending ``levels`` levels. Node ids are path hashes."""
    tokens = signature_tokens(rows.field("signature"))
    nodes = rows.field("nodes")
    doc_idx = expand_group_indices(nodes.value_lengths().to_numpy())[0]
    path_hashes = mix64(nodes.flatten().to_numpy().view(np.uint64))
    for _ in range(levels):
        parent_idx, child_idx = expand_group_indices(
            (1 / threshold + path_hashes / 2.0**64).astype(int)
        )
        doc_idx = doc_idx[parent_idx]
        branch_hashes = combine(path_hashes[parent_idx], child_idx + 1)
        path_hashes = combine(
            branch_hashes, tokens[doc_idx, branch_hashes % SIGNATURE_TOKENS]
        )
    offsets = np.searchsorted(doc_idx, np.arange(len(rows) + 1))
    return pa.ListArray.from_arrays(offsets, path_hashes.view(np.int64))


def _compare_sketches(nodes: pa.Array, min_agreeing: int) -> pa.Array:
    """Compare sketches pairwise within each node and return matched documents with their leader."""
    members = nodes.flatten()
    ids = members.field("doc_id").to_numpy()
    sketches = to_byte_matrix(members.field("sketch"))
    node_idx, member_idx = expand_group_indices(nodes.value_lengths().to_numpy())
    right_idx, gap = expand_group_indices(member_idx)
    left_idx = right_idx - gap - 1
    is_similar = (
        np.count_nonzero(sketches[left_idx] == sketches[right_idx], axis=1)
        >= min_agreeing
    )
    roots = find_local_roots(len(ids), left_idx[is_similar], right_idx[is_similar])
    has_match = np.bincount(roots)[roots] > 1
    candidates = pa.StructArray.from_arrays(
        [ids[roots[has_match]], ids[has_match]], ["leader", "doc_id"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(node_idx[has_match], np.arange(len(nodes) + 1)), candidates
    )


def _group_small_nodes(
    memberships: DataFrame, signatures: DataFrame, min_agreeing: int
) -> DataFrame:
    """Group similar documents within small nodes, deduplicating nodes with identical members."""
    node_members = memberships.groupBy("node").agg(
        sort_array(collect_set("doc_id")).alias("ids")
    )
    distinct_nodes = node_members.select(
        xxhash64("ids").alias("node"), "ids"
    ).distinct()
    sketch = substring("signature", 1, SIGNATURE_TOKENS).alias("sketch")
    compare = partial(_compare_sketches, min_agreeing=min_agreeing)
    groups = map_batches(
        compare, col("members"), "array<struct<leader: long, doc_id: long>>"
    )
    return (
        distinct_nodes.select("node", explode("ids").alias("doc_id"))
        .join(signatures.select("doc_id", sketch), "doc_id")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("doc_id", "sketch"))).alias("members"))
        .select(groups.alias("groups"))
        .select(inline("groups"))
    )


def _find_shared_nodes(
    active_docs: DataFrame, threshold: float, config: ForestConfig
) -> DataFrame:
    """Descend one pass and return the members of each node with at least two documents.

    Each row includes the node's ``size`` and its minimum document id as ``leader``.
    """
    descend = partial(_descend, threshold=threshold, levels=config.levels_per_pass)
    next_nodes = map_batches(descend, struct("signature", "nodes"), "array<long>")
    with stored_briefly(
        active_docs.select("doc_id", next_nodes.alias("nodes"))
    ) as doc_nodes:
        memberships = doc_nodes.select("doc_id", explode("nodes").alias("node"))
        node_stats = memberships.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("leader")
        )
        return materialize(
            memberships.join(materialize(node_stats.filter("size > 1")), "node")
        )


def find_candidate_groups(
    signatures: DataFrame, threshold: float, config: ForestConfig
) -> DataFrame:
    """Return ``leader`` and ``doc_id`` rows in which similar documents share a leader.

    ``signatures`` must have ``doc_id`` and ``signature`` columns. A node that is still large at the
    last level becomes a single group, as its documents are too similar for branching to separate.
    """
    num_trees, min_agreeing = config.plan(threshold)
    roots = array(
        *(xxhash64(lit(config.seed), lit(tree_idx)) for tree_idx in range(num_trees))
    )
    active_docs = signatures.withColumn("nodes", roots)
    small_node_dfs = []
    for _ in range(config.passes):
        memberships = _find_shared_nodes(active_docs, threshold, config)
        small_node_dfs.append(memberships.filter(col("size") <= config.node_limit))
        large_node_df = memberships.filter(col("size") > config.node_limit)
        if large_node_df.isEmpty():
            break
        doc_nodes = large_node_df.groupBy("doc_id").agg(
            collect_set("node").alias("nodes")
        )
        active_docs = signatures.join(doc_nodes, "doc_id")
    groups = _group_small_nodes(union_all(small_node_dfs), signatures, min_agreeing)
    return groups.unionByName(large_node_df.select("leader", "doc_id"))
