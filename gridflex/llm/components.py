"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflex.llm.tables import kept


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, ``component`` (its smallest node).

    ``links`` has two integer columns; direction, repeats, self-links and links
    with a null end don't matter. Each round shuffles the links a few times and
    never gathers a node's neighbours in one place: minima are pre-aggregated
    and a node with very many links is an ordinary skewed join. The rounds end
    when they change nothing; by then every node points at its component.
    """
    a, b = links.columns
    edges = kept(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        # Sums of 32-bit hashes can't overflow; equal sums and counts mean equal sets of links.
        now = edges.agg(
            F.count("*"), F.sum(F.hash("high", "low").cast("long")), F.sum(F.hash("low", "high").cast("long"))
        ).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        state = now
        edges = kept(_small_star(_large_star(edges)))
