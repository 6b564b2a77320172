"""Connected components of a large graph, as joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import pinned


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long) that is not its component's smallest.

    Every node points to smaller ones. Each round a node keeps the smallest it points to,
    hands its other targets over to that one, and then points to where its target pointed.
    When a round changes nothing, each node points to the root. No step gathers a
    component: sums are partial minimums and joins can be split on a busy node."""
    state = pinned(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct())
    while True:
        nearest = state.groupBy("node").agg(F.min("root").alias("best"))
        others = (state.join(nearest, "node").where("root <> best")
                  .select(F.col("root").alias("node"), F.col("best").alias("root"), F.lit(True).alias("moved")))
        ahead = nearest.select(F.col("node").alias("best"), F.col("best").alias("next"))
        hopped = (nearest.join(ahead, "best", "left")
                  .select("node", F.coalesce("next", "best").alias("root"), F.col("next").isNotNull().alias("moved")))
        state = pinned(hopped.unionByName(others).groupBy("node", "root").agg(F.max("moved").alias("moved")))
        if state.where("moved").isEmpty():
            return state.select("node", "root")
        state = state.drop("moved")
