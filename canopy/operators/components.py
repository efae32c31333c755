"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.sources.store import Store


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").filter("b > a").select("b", "least").toDF("a", "b")


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``a > b`` in every link)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select("b", "least").toDF("a", "b")
    return moved.union(least.toDF("a", "b"))


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (two columns of one type).

    Returns node and component; a node that is its own component's smallest is
    left out.  Each round replaces the links by links to smaller nodes until
    every node points at the smallest of its component, which takes a number
    of rounds that grows with the logarithm of the longest chain.  A round is
    written to ``store``, so a lost executor costs at most one round.
    """
    links = links.toDF("a", "b").filter("a != b")
    links = store.write("round0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark, number = None, 0
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            return links.toDF("node", "component")
        mark, number = found, number + 1
        links = store.write(f"round{number}", _small_star(_large_star(links).distinct()).distinct())
