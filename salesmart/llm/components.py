"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); two nodes share a root if a path joins them.

    Every round moves each node onto the neighbour that a fresh random order puts first, itself
    included, and redraws the links between the nodes that remain.  A constant share of the nodes
    goes each time, whether the graph is a long chain or one large hub.  An empty graph gives no rows.
    """
    links = links.where("a <> b").select("a", "b").distinct().transform(saved)
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), node.alias("node"))
        both = links.union(links.select("b", "a"))
        moves = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("first")).select(
            F.col("a").alias("root"), F.least("first", place(F.col("a")))["node"].alias("onto")
        )
        roots = roots.join(moves, "root", "left").select("node", F.coalesce("onto", "root").alias("root")).transform(saved)
        links = (
            links.join(moves.toDF("a", "new_a"), "a").join(moves.toDF("b", "new_b"), "b")
            .where("new_a <> new_b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct().transform(saved)
        )
        turn += 1
    return roots
