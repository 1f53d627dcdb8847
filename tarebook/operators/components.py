"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the length of the longest path, the edge list never grows, and no
component has to be collected on a single machine.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tarebook.operators.joins import join_null_safe
from tarebook.operators.tasks import Rows, map_rows
from tarebook.storage.scratch import materialize

EDGES_PER_BATCH = 200_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node that it is connected to.

    ``edges`` must have two columns of the same orderable type. Component roots are omitted from the result.
    """
    parent_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("parent"))
        .distinct()
    )
    parent_edges = materialize(
        map_rows(
            parent_edges,
            lambda rows: _compress_paths(rows, batch_size),
            parent_edges.schema,
        )
    )
    while not _is_star_forest(parent_edges):
        parent_edges = _small_star(_large_star(parent_edges))
    return parent_edges.withColumnRenamed("parent", "component")


def _compress_paths(edges: Rows, batch_size: int) -> Rows:
    """Compress paths with union-find within each bounded batch of edges, to reduce the number of iterations."""
    for batch in batched(edges, batch_size):
        parents = {}
        for edge in batch:
            low, high = sorted(
                (_root(parents, edge["node"]), _root(parents, edge["parent"]))
            )
            if low != high:
                parents[high] = low
        for node in parents:
            yield {"node": node, "parent": _root(parents, node)}


def _root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node in its parent's neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return materialize(
        joined.select("node", coalesce("lowest", "parent").alias("parent")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_null_safe(edges, _min_parents(edges), ["node"])
    return materialize(
        joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("has_parent") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()
