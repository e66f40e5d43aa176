"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import stage


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang every node's neighbours from the smallest node it sees."""
    both = links.unionAll(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.where("a != b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node: ``root`` is the smallest node of its component.

    ``links`` has two columns of one type, in any direction, repeated or not.
    Each round is written to the shared folder, and rounds grow in number as
    the logarithm of the graph; no component is gathered in one place.
    """
    a, b = links.columns
    now = links.select(F.least(a, b).alias("b"), F.greatest(a, b).alias("a")).where("a != b").select("a", "b")
    sign = None
    while True:
        now = stage(_stars(now), "links")
        told = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(told) == sign:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
        sign = tuple(told)
