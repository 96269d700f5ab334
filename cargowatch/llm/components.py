"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach, as (node, root); roots themselves are left out.

    ``edges`` has two long columns ``a`` and ``b``; direction, order and repeats don't matter, and rows with a null
    are ignored.  Alternates two steps until nothing changes: link larger neighbours to the smallest one, then
    smaller neighbours.  Each pass is an aggregation and a join, so a node with many neighbours is no group of its own;
    passes are written to the shared folder, which keeps plans short and survives lost executors.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select("b", "m").unionByName(least.select(F.col("a").alias("b"), "m"))
        edges = materialize(small.toDF("a", "b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
