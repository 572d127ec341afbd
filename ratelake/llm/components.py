"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links for which a checkpoint gets one more file.
LINKS = 100_000


def _smallest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of each node, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _relink(links: DataFrame, lows: DataFrame) -> DataFrame:
    """Link every node's neighbours to its smallest one. Sums come first, so a hub is never one group."""
    return (links.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``), root the smallest of its component.

    Alternates two steps until nothing changes: larger neighbours are linked to the
    smallest neighbour, then smaller ones. Each step keeps the components and flattens
    them towards stars; the links are checkpointed after each pair of steps, in as many
    files as there were links for before it, however many partitions a shuffle has.
    """
    def stars(step: DataFrame) -> DataFrame:
        both = step.union(step.select("b", "a"))
        larger = _relink(both, _smallest(both)).where("a > b")
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lows = _smallest(down)
        return _relink(down, lows).union(lows.select("a", F.col("low").alias("b"))).where("a <> b").distinct()

    def print_of(step: DataFrame):
        return step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint()
    mark = print_of(now)
    while True:
        after = stars(now).coalesce(1 + mark[0] // LINKS).checkpoint()
        before, mark, now = mark, print_of(after), after
        if mark == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b")).distinct()
