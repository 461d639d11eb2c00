"""Connected components of a link table, as rounds of joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import look_up, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``links(a, b)``; a component is its smallest node.

    Every node points at a smaller node of its component. A round offers each node, and the node
    that it points at, the smallest grandparent among its neighbours, and keeps the minimum. Paths
    halve from round to round, so a long chain of links takes a logarithmic number of rounds.
    Minima are combined before the shuffle, and pointers to a hot node are looked up from a
    broadcast, so a component of any size is spread over all tasks. The number of links per node
    must be bounded (near-duplicate links are).
    """
    links = links.where(F.col("a") != F.col("b"))
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    parents = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("parent")), "parents"
    )
    while True:
        grand = stored(
            look_up(parents, "parent", parents.select(F.col("node").alias("_p"), F.col("parent").alias("grand")), "_p"),
            "grandparents",
        )
        nearby = (
            both.join(grand, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("grand").alias("offer"))
        )
        offered = grand.join(nearby, F.col("node") == F.col("a"))
        offers = offered.select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.least("grand", "offer").alias("parent")),
                    F.struct(F.col("parent").alias("node"), F.col("offer").alias("parent")),
                )
            ).alias("o")
        ).select("o.*")
        after = stored(offers.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
        moved = after.join(parents.withColumnRenamed("parent", "before"), "node").where("parent < before")
        parents = after
        if moved.isEmpty():
            return parents.select("node", F.col("parent").alias("component"))
