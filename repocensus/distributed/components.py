"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic, not linear, in path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.scratch import staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` rows for a two-column DataFrame of undirected edges.

    The root is the smallest node in its component and has no row of its own.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    directed_edges = staged(directed_edges.filter(F.col("node") != F.col("other")))
    while not _is_star_forest(directed_edges):
        directed_edges = staged(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("other").alias("smallest")
    )
    # The join key is skewed: the centre of a large star is the smaller endpoint of most edges.
    joined_df = spread_join(
        edges.withColumnRenamed("other", "via"), staged(min_neighbours), ["via"], "left"
    )
    return joined_df.select("node", F.coalesce("smallest", "via").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    source = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(source, "smallest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = edges_by_node.agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
    return degrees.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()
