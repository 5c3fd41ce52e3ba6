"""Groups of vertices that can all reach each other along directed links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.storage import stored


def _reach(edges: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """For every vertex the smallest one that reaches it, ``source``, and the smallest one that it reaches, ``target``.

    Each round passes what the neighbours know along the edges. It also asks the smallest vertex found so far what it
    knows itself, which doubles the distance covered: long chains take rounds by the logarithm of their length."""
    forward = edges.select(F.col("src").alias("at"), F.col("dst").alias("to"), F.lit(True).alias("forward"))
    backward = edges.select(F.col("dst").alias("at"), F.col("src").alias("to"), F.lit(False).alias("forward"))
    links = stored(forward.unionByName(backward), folder)
    labels = labels.select("vid", F.col("vid").alias("source"), F.col("vid").alias("target"))
    while True:
        ask = labels.select(F.col("source").alias("at"), F.col("vid").alias("to"), F.lit(True).alias("forward")).where("at != to").unionByName(
            labels.select(F.col("target").alias("at"), F.col("vid").alias("to"), F.lit(False).alias("forward")).where("at != to")
        )
        known = labels.select(F.col("vid").alias("at"), "source", "target")
        heard = links.unionByName(ask).join(known, "at").groupBy(F.col("to").alias("vid")).agg(
            F.min(F.when(F.col("forward"), F.col("source"))).alias("heard_source"), F.min(F.when(~F.col("forward"), F.col("target"))).alias("heard_target")
        )
        better = labels.join(heard, "vid", "left").select(
            "vid",
            F.least("source", "heard_source").alias("source"),
            F.least("target", "heard_target").alias("target"),
            ((F.col("heard_source") < F.col("source")) | (F.col("heard_target") < F.col("target"))).alias("changed"),
        )
        labels = stored(better, folder)
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
        labels = labels.drop("changed")


def strongly_connected(edges: DataFrame, folder: str) -> DataFrame:
    """``(vid, component)`` for each vertex on a circle of the links ``(src, dst)``: the smallest vertex on its circles.

    Vertices with the same smallest source and target may belong together, and those for which both are one vertex do:
    they reach it and are reached from it. Links between other labels lie on no circle and go. What remains is labelled
    again until no links are left. Vertices on no circle are not returned. Rounds are written into the new folder ``folder``."""
    spark = edges.sparkSession
    edges = stored(edges.select("src", "dst").where("src != dst").distinct(), folder)
    found = spark.createDataFrame([], "vid long, component long")
    while not edges.isEmpty():
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()
        labels = _reach(edges, vertices, folder)
        found = found.unionByName(labels.where("source = target").select("vid", F.col("source").alias("component")))
        left = labels.where("source != target")
        edges = stored(
            edges.join(left.select(F.col("vid").alias("src"), "source", "target"), "src")
            .join(left.select(F.col("vid").alias("dst"), F.col("source").alias("s"), F.col("target").alias("t")), "dst")
            .where("source = s and target = t")
            .select("src", "dst"),
            folder,
        )
    return found
