"""Connected components of links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemtide.llm.store import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node of ``links (a, b)``; the root is the component's smallest node.

    In each pass every node tells its neighbours the smallest node that it
    knows; the number of passes grows with the logarithm of a component's
    diameter. Links are kept as written tables, so a lost executor costs one
    pass at most. Links with a null end, and those of a node to itself, do
    not count.
    """
    links = links.where("a < b or b < a").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn(
            "low", F.least("node", "low"))
        told = both.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = saved(told.unionByName(least.withColumnRenamed("low", "root"))
                      .where("node <> root").distinct(), "links")
