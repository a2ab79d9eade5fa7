"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Neither step adds
edges, and in practice the number of iterations is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.operators.slices import Slices
from kerbline.runtime.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted. Nodes may be of any orderable type.
    """
    endpoints = src_col, dst_col
    directed_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(links):
        root_slices = Slices.measure(links, ["root"], ["node"])
        node_slices = Slices.measure(links, ["node"], ["root"])
        links = materialize(
            _small_star(_large_star(links, root_slices), node_slices).distinct()
        )
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, root_slices: Slices) -> DataFrame:
    """Replace each link's root with that root's own smallest root, if it has one."""
    min_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    return root_slices.join(links, min_roots, "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame, node_slices: Slices) -> DataFrame:
    """Keep only each node's smallest root, and link its other roots to that root."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return node_slices.join(links, _min_root_per_node(links)).select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every linked node has exactly one root and is not itself a root."""
    occurrences = links.select("node").union(links.select("root").distinct())
    return occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
