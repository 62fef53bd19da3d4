"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.packed import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for every node of `links`, two columns of ids.

    Every step links nodes to the smallest neighbour of one end, which keeps the
    components and flattens them to stars in a logarithmic number of steps. Each
    step's links are written to the shared scratch folder. Links of a node to
    itself and nulls are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull())
    edges = stored(edges.filter("a > b").distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        mark = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        edges = stored(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
