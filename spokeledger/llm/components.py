"""Connected components of an edge list, computed by iterative hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spokeledger.functions.columns import alias_columns
from spokeledger.llm.runtime import Step


def connected_components(input_edges: DataFrame, step: Step) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum id in its component.

    ``input_edges`` has two id columns. In each iteration, every node takes its smallest neighbour
    as its parent; its parent edge is redirected to the grandparent, and its other edges move to
    the parents of both endpoints. The edge count never grows, and the iteration count is
    logarithmic in the longest path. Edges of high-degree nodes are reduced before the shuffle or
    split by Spark's skew join.
    """
    edges = input_edges.select(
        *alias_columns(
            node=greatest(*input_edges.columns), root=least(*input_edges.columns)
        )
    )
    edges = step(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        parents = step(edges.groupBy("node").agg(F.min("root").alias("parent")))
        root_parents = parents.select(*alias_columns(root="node", above="parent"))
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        rewired_edges = (
            edges.join(parents, "node")
            .join(root_parents, "root", "left")
            .filter(src != dst)
        )
        ordered_endpoints = alias_columns(node=greatest(src, dst), root=least(src, dst))
        edges = step(rewired_edges.select(*ordered_endpoints).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        *alias_columns(side=F.min("side"), links=count("*"))
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
