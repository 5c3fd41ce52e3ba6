"""Groups of vertices with more links among themselves than chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import stored


def _settle(links: DataFrame, total: float, folder: str, max_rounds: int) -> DataFrame:
    """``(vid, label)``: vertices join the neighbouring group in which they add most to the score, until none wants to move.

    About half of them may move in each round, chosen by a hash, so that neighbours do not swap places for ever."""
    degrees = stored(links.groupBy(F.col("a").alias("vid")).agg(F.sum("w").alias("degree")), folder)
    labels, still = degrees.select("vid", F.col("vid").alias("label"), "degree"), 0
    for number in range(max_rounds):
        sizes = labels.groupBy("label").agg(F.sum("degree").alias("size"))
        around = links.where("a != b").join(labels.select(F.col("vid").alias("b"), "label"), "b").groupBy(F.col("a").alias("vid"), "label").agg(F.sum("w").alias("w"))
        own = labels.select("vid", "label", F.lit(0.0).alias("w"))  # staying is a choice also without links to the own group
        choices = around.unionByName(own).groupBy("vid", "label").agg(F.sum("w").alias("w")).join(sizes, "label")
        current = labels.select("vid", F.col("label").alias("current"), "degree")
        others = F.col("size") - F.when(F.col("label") == F.col("current"), F.col("degree")).otherwise(0.0)
        # Rounded, so that the order of additions does not decide between equal gains.
        gain = F.round(F.col("w") - F.col("degree") * others / total, 9)
        ranked = choices.join(current, "vid").select("vid", "current", "degree", F.struct((-gain).alias("loss"), (F.col("label") != F.col("current")).alias("moves"), "label").alias("choice"))
        best = ranked.groupBy("vid").agg(F.min("choice").alias("best"), F.first("current").alias("current"), F.first("degree").alias("degree"))
        turn = F.pmod(F.xxhash64("vid", F.lit(number // 2)), F.lit(2)) == number % 2
        moved = best.select("vid", F.when(turn, F.col("best.label")).otherwise(F.col("current")).alias("label"), "degree", (turn & F.col("best.moves")).alias("moved"))
        moved = stored(moved, folder)
        still = still + 1 if moved.where("moved").isEmpty() else 0
        labels = moved.drop("moved")
        if still == 2:
            break
    return labels.select("vid", "label")


def link_communities(edges: DataFrame, folder: str, max_rounds: int = 12) -> tuple[DataFrame, float]:
    """``(vid, community)`` for every vertex with links, and the modularity of these groups.

    ``edges`` are ``(src, dst)``; directions and links to itself don't matter. Vertices are grouped, then the groups
    themselves, until nothing improves. Equal gains go to the smallest label, so a graph always gives the same groups.
    The modularity is the share of links within groups less what chance would give: 0 for no structure, at most 1. Rounds
    are written into the new folder ``folder``."""
    ends = edges.where("src != dst").select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")), F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("e"))
    links = stored(ends.groupBy("e.a", "e.b").agg(F.count(F.lit(1)).cast("double").alias("w")), folder)
    total = links.agg(F.sum("w")).first()[0]
    members = stored(links.select(F.col("a").alias("vid"), F.col("a").alias("community")).distinct(), folder)
    if not total:
        return members, 0.0
    while True:
        labels = _settle(links, total, folder, max_rounds)
        if labels.where("vid != label").isEmpty():
            break
        members = stored(members.join(labels.withColumnRenamed("vid", "community"), "community").select("vid", F.col("label").alias("community")), folder)
        first, second = (labels.select(F.col("vid").alias(c), F.col("label").alias(f"label_{c}")) for c in "ab")
        merged = links.join(first, "a").join(second, "b").groupBy(F.col("label_a").alias("a"), F.col("label_b").alias("b")).agg(F.sum("w").alias("w"))
        links = stored(merged, folder)
    by_group = links.groupBy("a").agg(F.sum("w").alias("all"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0.0)).alias("inside"))
    score = by_group.agg(F.sum(F.col("inside") / total - F.pow(F.col("all") / total, 2))).first()[0]
    return members, float(score)
