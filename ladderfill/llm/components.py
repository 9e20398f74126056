"""Connected components of a link table, by alternating star contraction.

Every round is two aggregations and two joins over the remaining links, and is written to shared
storage: no part of the graph reaches the driver, and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.sources.storage import materialize


def connected_components(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of the links ``a``-``b``; root is the smallest node reachable.

    Links may repeat, run in either direction or join a node to itself.  Nodes are longs; rows with
    a null end are no links.  A node without links has no row.
    """
    edges = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    edges, before = materialize(spark, edges, "components"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
        if now == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
                    .union(edges.select("v", "v")).distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours move to the smallest neighbour of each node, then smaller ones do.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(edges.where("u = v")).where("u > v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*"))
        edges = materialize(spark, small.where("u > v").distinct(), "components")
