"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) from links ``a``, ``b``.

    Every round, each node takes the smallest root among its neighbours and
    then its root's own root, so paths shrink by half.  Rounds are written
    out, which keeps the plans short and splits the joins at hubs.  Nodes
    without a link don't appear; a table without links gives an empty result.
    """
    ways = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                   F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    edges = stage(links.where("a <> b").select(F.explode(ways).alias("way")).select("way.*").distinct(), "edges")
    lowest = F.min("other").alias("lowest")
    roots = stage(edges.groupBy("node").agg(lowest).select("node", F.least("node", "lowest").alias("root")), "roots")
    while True:
        root_of = roots.select(F.col("node").alias("other"), F.col("root").alias("lowest"))
        seen = edges.join(root_of, "other").groupBy("node").agg(F.min("lowest").alias("lowest"))
        closer = stage(roots.join(seen, "node").select("node", F.col("root").alias("old"),
                                                       F.least("root", "lowest").alias("root")), "closer")
        up = closer.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = stage(closer.join(up, "root").select("node", "old", F.col("above").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
