"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path
of n nodes takes about log n iterations, and the number of edges never grows. Each step is a per-node
minimum and a join, so no task has to hold the adjacency list of a high-degree node in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import ScratchSpace


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each `node` to the smallest node in its component, as `root`.

    Root nodes, and therefore isolated nodes, are omitted from the result.
    """
    src_col, dst_col = edge_list_df.columns
    oriented_df = edge_list_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    with ScratchSpace() as scratch:
        edges_df = scratch.store(
            oriented_df.where(F.col("node") != F.col("root")).distinct()
        )
        while not _is_star_forest(edges_df):
            previous_df, edges_df = edges_df, scratch.store(
                _small_star(_large_star(edges_df), origin=edges_df)
            )
            scratch.discard(previous_df)
        return scratch.keep(edges_df)


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if it is smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    return lookup_join(edges_df, min_neighbours_df, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame, origin: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges_df, _find_min_neighbours(edges_df), "node", origin=origin)
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points_down").alias("down"), F.count("*").alias("n")
    )
    return degrees_df.where((F.col("down") == 1) & (F.col("n") > 1)).isEmpty()
