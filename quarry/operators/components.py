"""Weakly connected components of the link graph, by page name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.reachable import smallest_reachable


def connected_components(adjacency: DataFrame) -> DataFrame:
    """``(page, component, size)``: the smallest page name of each vertex's weakly
    connected component and the component's vertex count. A vertex without links
    to others is a component of its own."""
    adjacency = adjacency.select("page", "outlinks").checkpoint()
    entries = adjacency.select("page", F.explode("outlinks").alias("target")).where("page != target")
    groups = smallest_reachable(entries).withColumnsRenamed({"vertex": "page", "smallest": "component"})
    labels = adjacency.select("page").join(groups, "page", "left").withColumn("component", F.coalesce("component", "page")).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("page", "component", "size")
