"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.llm.common import join_counted, stored


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for each node of `links` (a, b: long); equal roots are connected.

    A distributed union-find: in each round every node points to the neighbour that comes
    first in a random order, and links are redrawn between the nodes pointed to. A random
    order shortens even a long chain by a constant share each round, so the number of
    rounds grows with the logarithm of the longest path. Nodes without links get no row;
    NULL ends and links from a node to itself are ignored.
    """
    links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("node"))
    found = None
    while True:
        both = links.union(links.select("b", "a"))
        ahead = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        point = ahead.select(F.col("a").alias("node"), F.least(rank("a"), "first")["node"].alias("to"))
        point = stored(point, "pointers")
        if found is None:
            found = point.withColumnRenamed("to", "root")
        else:
            moved = join_counted(found, point.withColumnRenamed("node", "root"), "root")
            found = stored(moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        for end in ("a", "b"):
            links = join_counted(links, point.withColumnRenamed("node", end), end, "inner")
            links = links.drop(end).withColumnRenamed("to", end)
        links = stored(links.filter("a <> b").select("a", "b").distinct(), "links")
        if links.isEmpty():
            return found
