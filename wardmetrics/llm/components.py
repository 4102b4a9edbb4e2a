"""Connected components for small in-memory graphs and distributed edge lists."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from wardmetrics.llm.storage import materialize


def find_local_roots(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex id in each vertex's connected component."""
    roots = np.arange(n_vertices)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any.

    A star centre may have most of the edges. Spark only splits the skewed join partition if both
    sides are materialized.
    """
    joined_df = edges.join(
        materialize(_min_neighbours(edges)).toDF("low", "least"), "low", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its lower neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = edges.join(_min_neighbours(edges), "high")
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every vertex is either a star centre or a leaf attached to one."""
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "vertex")
    )
    role_count = (F.sum("is_high") + F.max(1 - col("is_high"))).alias("roles")
    return endpoints_df.groupBy("vertex").agg(role_count).filter("roles > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the smallest id in its component.

    ``pairs_df`` is an edge list with two id columns. Alternating large-star and small-star steps
    (Kiveris et al., 2014) converge in a few iterations even on long chains, never increase the edge
    count, and never collect a vertex's neighbours into a list.
    """
    endpoints = greatest(*pairs_df.columns).alias("high"), least(
        *pairs_df.columns
    ).alias("low")
    edges = materialize(pairs_df.select(*endpoints).filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("vertex", "root")
