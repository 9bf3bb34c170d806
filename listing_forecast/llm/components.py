"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_forecast.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then keeps only its smallest neighbour and hands it the others. Each step
    keeps the components and the number of links at most, and after a few rounds every node is
    linked to its component's smallest node. Rows are grouped only for minima.
    """

    def save(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = store(edges.where("up > low").distinct(), "links")
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("up", "low"))).first()
        return edges, tuple(mark)

    edges, mark = save(
        links.select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("low"))
    )
    while True:
        lowest = edges.groupBy("up").agg(F.min("low").alias("least"))
        # Larger neighbours move to the smallest neighbour of the node between.
        moved = edges.join(
            lowest.withColumnRenamed("up", "low"), "low", "left"
        ).select("up", F.coalesce("least", "low").alias("low")).distinct()
        lowest = moved.groupBy("up").agg(F.min("low").alias("least"))
        joined = moved.join(lowest, "up")
        new, now = save(
            joined.select("up", F.col("least").alias("low")).union(
                joined.select(F.greatest("low", "least"), F.least("low", "least"))
            )
        )
        if now == mark:
            break
        edges, mark = new, now
    return new.select(F.col("up").alias("node"), F.col("low").alias("component")).union(
        new.select("low", "low").distinct()
    )
