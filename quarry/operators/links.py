"""From raw wiki dump lines to a link graph.

``name:html`` dump lines become page records, records become lists of raw
anchors, anchors become distinct link targets, and records become one
adjacency row per vertex. Every step is a narrow projection except
:func:`build_adjacency`, which is one hash aggregation keyed by page name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.html import anchor_hrefs, link_targets
from quarry.operators.topk import top_k
from quarry.sources.text import split_keyed

# A page name is kept when it is non-empty and contains no '~'
# (talk and user pages are named 'Talk~...' and 'User~...').
PAGE_NAME_PATTERN = r"^[^~]+\z"


def page_records(dump: DataFrame, line_col: str = "line") -> DataFrame:
    """Split dump lines at the first colon: ``page`` before it, ``html`` after it,
    both byte for byte; lines without a colon are left out. Other columns of
    ``dump`` (such as ``line_id``) are kept."""
    keep = [c for c in dump.columns if c != line_col]
    split = split_keyed(dump, ":", line_col)
    return split.where("has_sep").select(*keep, F.col("key").alias("page"), F.col("payload").alias("html"))


def colonless_lines(dump: DataFrame, line_col: str = "line") -> DataFrame:
    """Dump lines without a colon: they hold no page name."""
    return dump.where(F.instr(F.col(line_col), ":") == 0)


def filter_page_names(pages: DataFrame, pattern: str = PAGE_NAME_PATTERN) -> DataFrame:
    """Keep records whose page name matches ``pattern`` (non-empty, no '~')."""
    return pages.where(F.col("page").rlike(pattern))


def extract_anchors(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``hrefs``: raw href values of anchors inside the
    article container, in document order."""
    return pages.withColumn("hrefs", anchor_hrefs(F.col("html"))).drop("html")


def resolve_links(anchors: DataFrame) -> DataFrame:
    """Replace ``hrefs`` by ``outlinks``: decoded, filtered, de-duplicated
    relative wiki link targets without self-links."""
    return anchors.withColumn("outlinks", link_targets(F.col("hrefs"), F.col("page"))).drop("hrefs")


def record_links(dump: DataFrame) -> DataFrame:
    """``(line_id, page, outlinks)`` for every kept record of a dump table."""
    return resolve_links(extract_anchors(filter_page_names(page_records(dump))))


def build_adjacency(links: DataFrame) -> DataFrame:
    """One row ``(page, outlinks)`` per vertex.

    Vertices are record names plus link targets. Records sharing a name have
    their lists concatenated; a target without a record gets an empty list.
    Each record emits, in one ``explode``, itself and one row per target with
    a null list, so the input is scanned and parsed once. ``collect_list``
    skips the null lists, so a hub linked from millions of pages adds nothing
    to its partial aggregation buffer: the single shuffle moves at most one
    row per (task, vertex) for targets.
    """
    no_list = F.lit(None).cast("array<string>")
    rows = F.concat(
        F.array(F.struct(F.col("page").alias("page"), F.col("outlinks").alias("outlinks"))),
        F.transform("outlinks", lambda t: F.struct(t.alias("page"), no_list.alias("outlinks"))),
    )
    vertex_rows = links.select(F.explode(rows).alias("v")).select("v.page", "v.outlinks")
    grouped = vertex_rows.groupBy("page").agg(F.collect_list("outlinks").alias("_lists"))
    return grouped.select("page", F.flatten("_lists").alias("outlinks"))


def link_rows(links: DataFrame) -> DataFrame:
    """``(page, src, out, is_record)`` from one ``explode`` per record: the record
    itself (``src`` null, ``out`` its list length) and each list entry (``page``
    the target, ``src`` the record's name). Link reports group these rows once
    by ``page`` instead of joining the graph with itself."""
    rows = F.concat(
        F.array(
            F.struct(
                F.col("page").alias("page"),
                F.lit(None).cast("string").alias("src"),
                F.size("outlinks").cast("bigint").alias("out"),
                F.lit(True).alias("is_record"),
            )
        ),
        F.transform(
            "outlinks",
            lambda t: F.struct(
                t.alias("page"), F.col("page").alias("src"), F.lit(0).cast("bigint").alias("out"), F.lit(False).alias("is_record")
            ),
        ),
    )
    return links.select(F.explode(rows).alias("r")).select("r.*")


def link_counts(links: DataFrame) -> DataFrame:
    """``(page, in_links, n_sources)`` per vertex: list entries naming it and distinct
    vertices listing it.

    One pass: every record and every list entry becomes a row keyed by the
    page it names, grouped once. The distinct count is planned as a two-level
    aggregation that first de-duplicates (page, source) pairs map-side, so a
    hub costs one row per task and source."""
    return link_rows(links).groupBy("page").agg(
        F.count_if(~F.col("is_record")).alias("in_links"), F.count_distinct("src").alias("n_sources")
    )


def hub_pages(links: DataFrame, top: int = 100) -> DataFrame:
    """``(pos, page, n_sources, in_links)``: the pages that most other vertices link to; ties go to the name."""
    linked = link_counts(links).where("in_links > 0").select("page", "n_sources", "in_links")
    return top_k(linked, top, [F.col("n_sources").desc(), F.col("page")])


def graph_stats(adjacency: DataFrame) -> DataFrame:
    """One row ``(n_pages, n_dangling)``: vertices and vertices without out-links."""
    return adjacency.agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(F.size("outlinks") == 0).alias("n_dangling")
    )
