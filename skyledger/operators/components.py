"""Connected components of a graph."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from skyledger.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edge list ``a``-``b`` with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label with
    the lowest hash among itself and its neighbours, and nodes with the same label are merged.
    Reseeding the hash in each iteration shrinks even a long chain by a constant factor, so the
    number of iterations is logarithmic. The loop ends when no edges remain.
    """
    edges = checkpoint(edges.select("a", "b"))
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("component", col("node"))
    for seed in itertools.count():
        if edges.isEmpty():
            return labels
        label_mapping = checkpoint(_find_min_neighbour_labels(edges, seed))
        edges = checkpoint(
            _relabel_nodes(
                _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
            ).transform(_simplify_edges)
        )
        labels = _relabel_nodes(labels, "component", label_mapping)


def _find_min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_column: str):
        return struct(
            xxhash64(lit(seed), node_column).alias("hash"),
            col(node_column).alias("name"),
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("old"),
        least(build_sort_key("a"), build_sort_key("b")).alias("ticket"),
    )
    return candidates.groupBy("old").agg(F.min("ticket")["name"].alias("new"))


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()
