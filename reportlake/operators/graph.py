"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, long chains shrink by a factor in each iteration, and no component is collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportlake.operators.grouping import attach
from reportlake.storage.scratch import iterate_until_converged


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("node").alias("centre"), F.col("parent").alias("neighbour")),
        F.struct(F.col("parent").alias("centre"), F.col("node").alias("neighbour")),
    )
    return edges.select(F.inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its parent, if there is one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = attach(edges, grandparents, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = attach(edges, min_parents, ["node"])
    return joined_df.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge. A star forest has none."""
    has_parent = F.min("neighbour") < F.col("centre")
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    return edges_by_node.agg((has_parent & (F.count("*") > 1)).alias("open")).filter(
        "open"
    )


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its smallest node, which has no row of its own in the result.
    """
    edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("node"),
        F.least(*node_pairs.columns).alias("parent"),
    )
    initial_edges = edges.filter(F.col("node") != F.col("parent")).distinct()
    star_edges = iterate_until_converged(
        initial_edges,
        lambda state: _small_star(_large_star(state)),
        _find_unconverged_nodes,
        "components",
    )
    return star_edges.withColumnRenamed("parent", "component")
