"""Resolve the terminal node of each path in a graph by pointer doubling."""

from pyspark.sql import DataFrame

from wardmetrics.operators.frames import union_all
from wardmetrics.operators.hot_keys import HotKeys
from wardmetrics.sources.tables import TableFolder


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each ``node``'s ``target`` to its terminal node, with the hop count in ``steps``.

    The graph must be acyclic with at most one outgoing edge per node; paths may merge. Each pass
    replaces a target with that target's own target, so a path of length n takes about log2(n)
    passes. A pass reads only the previous pass's output, which shrinks as nodes are resolved.
    ``edges`` should be materialized.
    """
    # Unlike checkpoints, tables do not propagate size estimates, which square with every join.
    pass_tables = TableFolder.temporary(edges.sparkSession, "paths")
    pointers = pending = edges.selectExpr(
        "node", "target", "1L AS steps", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = pointers.selectExpr(
            "node AS target", "struct(target, steps, arrived) AS onward"
        )
        # Merging paths can skew the join, with most nodes pointing at a single target.
        joined = HotKeys.find(pending, "target").join(
            pending, next_hops, "target", "left", "node"
        )
        persisted = pass_tables.add(f"pass_{len(resolved)}", joined)
        updated = persisted.selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.arrived, true) AS arrived",
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        if pending.isEmpty():
            return union_all(resolved).drop("arrived")
        # Of the nodes resolved in earlier passes, only this pass's targets can be looked up again.
        referenced = persisted.filter("onward.arrived").selectExpr(
            "target AS node", "onward.*"
        )
        pointers = updated.unionByName(referenced.distinct())
