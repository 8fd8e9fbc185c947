"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.lineage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node with an edge to another, ``root`` being the
    smallest node that it reaches; roots have no row.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter.  In each turn, nodes link their larger and then all their
    neighbours to the smallest one they know.  The number of turns grows with
    the logarithm of the longest path, and no neighbourhood is ever gathered.
    """
    first, second = edges.columns
    links = saved(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("a", "b", "m")
        links = saved(
            small.select("a", F.col("m").alias("b")).union(small.select("b", "m")).where("a > b").distinct()
        )
