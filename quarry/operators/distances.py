"""Distances in a directed graph, level by level."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fewest_steps(edges: DataFrame, start: DataFrame, folder: str) -> DataFrame:
    """``(vid, steps)``: the fewest edges to follow from the vertices in ``start`` to each
    vertex that can be reached.

    ``edges`` is ``(src, dst)`` and ``start`` is ``(vid)``. Every level is written into the new
    folder ``folder`` as the partition of its distance, so plans stay short and each vertex is
    expanded once. There are as many rounds as the longest of these distances.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "dst").repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        level, steps = start.select("vid").distinct(), 0
        while True:
            level.write.parquet(f"{folder}/steps={steps}")
            level = spark.read.parquet(f"{folder}/steps={steps}")
            reached = spark.read.parquet(folder)
            if level.isEmpty():
                return reached
            following = edges.join(level.withColumnRenamed("vid", "src"), "src", "left_semi").select(F.col("dst").alias("vid"))
            level, steps = following.distinct().join(reached, "vid", "left_anti"), steps + 1
    finally:
        edges.unpersist()
