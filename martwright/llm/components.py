"""Connected components of a table of links, by alternating star steps.

Each step points nodes at the least node they know of, with one grouping and
one join, so neither a hub with millions of links nor a long chain meets in one
task, and no link reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import cut_lineage


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at its least neighbour: the larger ones, or the smaller ones and itself."""
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if both_ways:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = F.struct("a", F.col("least").alias("b"))
    smaller = F.when(F.col("b") > F.col("least"), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return joined.select(F.inline(F.array_compact(F.array(own, smaller)))).distinct()


def component_of(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is called by its least node."""
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = cut_lineage(_stars(_stars(links, both_ways=True), both_ways=False))
        # Done when every node points at one other, which points nowhere.
        end = lambda node, points: F.struct(F.col(node).alias("node"), F.lit(points).alias("points"), F.lit(1 - points).alias("aim"))
        ends = links.select(F.inline(F.array(end("a", 1), end("b", 0))))
        if ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("aim").alias("aim")).filter("points + aim > 1 and points > 0").isEmpty():
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
