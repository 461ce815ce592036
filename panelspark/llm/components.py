"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import settle


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Each round takes the smallest root among a node's neighbours, then the root
    of that root, so long chains shorten quickly. Every round is written to the
    shared folder; only the number of changes reaches the driver.

    Both directions of a link come from one pass over ``links``: a job that
    returns just enough links to connect a group may choose others when it runs
    again, and links that are there in one direction only lose nodes.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = settle(links.select(ways.alias("way")).select("way.a", "way.b").distinct(), "links")
    roots = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near, roots.node == near.a) \
            .select("node", F.col("root").alias("old"), F.least("root", "near").alias("to"))
        above = roots.select(F.col("node").alias("to"), F.col("root").alias("further"))
        new = settle(closer.join(above, "to").select("node", "old", F.least("to", "further").alias("root")), "roots")
        if new.where("root != old").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")
