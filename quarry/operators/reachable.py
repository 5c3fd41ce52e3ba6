"""Connected groups of an undirected graph given as a table of links.

Alternates two rewrites until the links stop changing: every vertex first hangs its larger neighbours, then its
smaller ones, under the smallest vertex it knows. The number of rounds grows with the logarithm of the longest
path, and links never outnumber those given. Only minima are gathered per vertex, so a hub costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that a task is worth starting for. Most graphs soon need few tasks, which then write few files.
LINKS_PER_TASK = 50_000


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(vertex, smallest)`` for every vertex named in the two columns of ``links``.

    A vertex counts as reachable from itself. Each round is written with ``checkpoint()``. Links with a null end
    are ignored.
    """
    first, second = links.columns[:2]
    ends = links.select(F.col(first).alias("x"), F.col(second).alias("y")).where("x is not null and y is not null")
    links = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("smallest")).unionByName(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("smallest"))
            ).groupBy("vertex").agg(F.min("smallest").alias("smallest"))
        before, tasks = state, 1 + state[0] // LINKS_PER_TASK
        links = links.coalesce(tasks)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_smallest_neighbour(both), "a")
            .where("b >= a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        low = _smallest_neighbour(larger)
        smaller = larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = low.select("a", F.col("low").alias("b")).unionByName(smaller).distinct().coalesce(tasks).checkpoint()
