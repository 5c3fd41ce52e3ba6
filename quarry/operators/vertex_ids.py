"""Dense 64-bit vertex ids for the iterative graph algorithms.

Vertices are sorted by name (a range-partitioned sort, no single task sees
all of them) and numbered with ``monotonically_increasing_id`` in that order,
so ids increase with the name: the smallest id of a set is its smallest name.
Rounds then shuffle and aggregate 8-byte keys instead of strings, and
``min``/``sum`` over them are hash aggregations. The ids are written once per
run, because the numbering depends on the partitioning of that one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def index_vertices(adjacency: DataFrame) -> DataFrame:
    """``(vid, page, dangling)``, ids increasing with the page name."""
    ordered = adjacency.select("page", (F.size("outlinks") == 0).alias("dangling")).orderBy("page")
    return ordered.select(F.monotonically_increasing_id().alias("vid"), "page", "dangling")


def indexed_entries(adjacency: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(src, dst, k, out)`` over vertex ids: each distinct list entry with its
    multiplicity ``k`` and the source's list length ``out``.

    Names are mapped to ids with two equi-joins on one row per vertex; a hub
    target makes its join key hot, which adaptive execution splits (skew join)
    when it is large."""
    ids = vertices.select("vid", "page")
    entries = adjacency.select(
        F.col("page").alias("src_page"), F.size("outlinks").cast("bigint").alias("out"), F.explode("outlinks").alias("dst_page")
    ).groupBy("src_page", "dst_page").agg(F.count(F.lit(1)).alias("k"), F.first("out").alias("out"))
    with_src = entries.join(ids.withColumnRenamed("page", "src_page").withColumnRenamed("vid", "src"), "src_page")
    with_dst = with_src.join(ids.withColumnRenamed("page", "dst_page").withColumnRenamed("vid", "dst"), "dst_page")
    return with_dst.select("src", "dst", "k", "out")
