"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.llm.work import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b); the root is its component's least node.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its least one, then its smaller ones. Every step leaves at most as many links as it
    found, so no hub collects its component, and the number of steps grows with the
    logarithm of the longest chain.
    """
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least.withColumn("least", F.least("a", "least")), "a").where("b > a")
        links = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(least.withColumnRenamed("least", "b").unionByName(smaller).distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
