"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import written


def _to_least_neighbour(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the least node of its neighbourhood."""
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    joined = both.join(least, "node")
    if larger:
        kept = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        kept = joined.select("near", "least").union(least.select("node", "least")).toDF("a", "b")
    return kept.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every linked node but the roots; a root is the least node that the others reach.

    ``links`` has two columns of one orderable type.  Each turn relinks all
    nodes to the least node of their neighbourhoods, which halves long chains;
    it ends when every component is a star around its least node.
    """
    links = written(links.toDF("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        digest = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = digest
        links = written(_to_least_neighbour(_to_least_neighbour(links, larger=True), larger=False), "links")
