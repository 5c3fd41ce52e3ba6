"""Wiki link-graph queries over the raw ``page_dump`` table.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Queries that iterate (PageRank variants, components) keep their rounds in a
state folder under the session's ``spark.checkpoint.dir``, keyed by the input's
file listing and the parameters, so an interrupted query resumes where it
stopped and a repeated one reuses its finished rounds.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.html import article_text
from quarry.operators import components as C
from quarry.operators import links as L
from quarry.operators import ranking as RK
from quarry.operators.circles import strongly_connected
from quarry.operators.communities import link_communities as find_communities
from quarry.operators.distances import fewest_steps
from quarry.operators.text import search_index
from quarry.operators.topk import top_k
from quarry.sources import storage
from quarry.sources.tables import read_table, table_path

MAIN_PAGE = "Main_Page"
log = logging.getLogger(__name__)


def _dump(spark: SparkSession, tables_dir: str, table: str = "page_dump") -> DataFrame:
    return read_table(spark, tables_dir, table)


def _links(spark: SparkSession, tables_dir: str, table: str = "page_dump") -> DataFrame:
    return L.record_links(_dump(spark, tables_dir, table).select("line_id", "line"))


def _adjacency(spark: SparkSession, tables_dir: str, table: str = "page_dump") -> DataFrame:
    return L.build_adjacency(_links(spark, tables_dir, table))


def _state(spark: SparkSession, tables_dir: str, job: str = "link_graph", table: str = "page_dump") -> str:
    """The state folder of one dump; all rank rules and component queries share its link graph."""
    return storage.state_dir(spark, job, storage.fingerprint(spark, table_path(tables_dir, table)))


def _graph(spark: SparkSession, tables_dir: str, table: str = "page_dump") -> str:
    """The folder of the stored link graph; the dump is parsed only if there is none yet."""
    return RK.prepare(spark, _adjacency(spark, tables_dir, table), _state(spark, tables_dir, table=table))


def _stored_adjacency(spark: SparkSession, tables_dir: str, table: str = "page_dump") -> DataFrame:
    return spark.read.parquet(f"{_graph(spark, tables_dir, table)}/adjacency")


# --------------------------------------------------------------------------
# Records and anchors


def filter_page_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, page)`` of records with a non-empty name without '~'."""
    return L.filter_page_names(L.page_records(_dump(spark, tables_dir).select("line_id", "line"))).select("line_id", "page")


FILTER_PAGE_NAMES_SQL = """
SELECT line_id, page FROM (SELECT line_id, split_part(line, ':', 1) AS page FROM page_dump WHERE strpos(line, ':') > 0)
WHERE page <> '' AND strpos(page, '~') = 0"""


def duplicate_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names in two or more dump records (all names, '~' and empty included).

    Distinct page texts are counted by their SHA-256 digest, so the shuffle
    carries 32 bytes per record instead of whole pages."""
    rec = L.page_records(_dump(spark, tables_dir).select("line_id", "line"))
    agg = rec.groupBy("page").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(F.sha2("html", 256)).alias("n_distinct_html"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
    )
    return agg.where(F.col("n_records") >= 2)


DUPLICATE_PAGE_RECORDS_SQL = """
SELECT page, count(*) AS n_records, count(DISTINCT html) AS n_distinct_html, list_sort(list(line_id)) AS line_ids
FROM (SELECT line_id, split_part(line, ':', 1) AS page, substr(line, strpos(line, ':') + 1) AS html
      FROM page_dump WHERE strpos(line, ':') > 0)
GROUP BY page HAVING count(*) >= 2"""


def extract_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, page, hrefs)``: raw hrefs inside the article container."""
    pages = L.filter_page_names(L.page_records(_dump(spark, tables_dir).select("line_id", "line")))
    return L.extract_anchors(pages).select("line_id", "page", "hrefs")


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, page, outlinks)``: distinct wiki link targets per record."""
    return _links(spark, tables_dir).select("line_id", "page", "outlinks")


def ingest_page_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dump into a page-record table plus a quarantine of colon-less
    lines (both written under the session's state folder), and return the
    page-record table."""
    from quarry.plans.ingest import ingest_page_records

    out = _state(spark, tables_dir, "ingest_page_dump")
    done = storage.finished_attempt(spark, out, ("pages", "quarantine"))
    if done:
        return spark.read.parquet(f"{done}/pages")
    run = storage.new_attempt(out)
    return ingest_page_records(spark, _dump(spark, tables_dir), f"{run}/pages", f"{run}/quarantine")


def wiki_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, page, count, n_pages, weight)`` over the article text of all pages: the index that a search reads."""
    pages = L.filter_page_names(L.page_records(_dump(spark, tables_dir).select("line")))
    return search_index(pages.select("page", article_text(F.col("html")).alias("text")))


# --------------------------------------------------------------------------
# Graph structure


def build_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, outlinks)``: one row per vertex."""
    return _adjacency(spark, tables_dir)


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_pages, n_dangling)``."""
    return L.graph_stats(_adjacency(spark, tables_dir))


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per out-degree (list length, repeats counted)."""
    adj = _adjacency(spark, tables_dir)
    return adj.groupBy(F.size("outlinks").cast("bigint").alias("out_degree")).agg(F.count(F.lit(1)).alias("n_vertices"))


def page_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex: list entries naming it and distinct vertices listing it."""
    return L.link_counts(_links(spark, tables_dir))


def hub_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred pages that most other pages link to, with their in-link counts."""
    return L.hub_pages(_links(spark, tables_dir))


def red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets without a record of their own and how many pages link them."""
    rows = L.link_rows(_links(spark, tables_dir))
    agg = rows.groupBy("page").agg(
        F.max(F.col("is_record").cast("int")).alias("_named"), F.count_distinct("src").alias("n_sources")
    )
    return agg.where(F.col("_named") == 0).select("page", "n_sources")


def pages_without_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record names that appear in no list, with their out-link count."""
    rows = L.link_rows(_links(spark, tables_dir))
    agg = rows.groupBy("page").agg(
        F.max(F.col("is_record").cast("int")).alias("_named"),
        F.count_if(~F.col("is_record")).alias("_in"),
        F.sum("out").alias("out_links"),
    )
    return agg.where((F.col("_named") == 1) & (F.col("_in") == 0)).select("page", "out_links")


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs of vertices listing each other (``page_a < page_b``).

    Each list entry becomes its unordered pair plus a direction bit; a pair is
    reciprocal when both bits occur. One aggregation keyed by the pair, no
    self-join, and the key spreads evenly even when single pages are hubs."""
    links = _links(spark, tables_dir)
    e = links.select(F.col("page").alias("src"), F.explode("outlinks").alias("dst")).where(F.col("src") != F.col("dst"))
    pairs = e.select(
        F.least("src", "dst").alias("page_a"), F.greatest("src", "dst").alias("page_b"), (F.col("src") < F.col("dst")).alias("fwd")
    )
    agg = pairs.groupBy("page_a", "page_b").agg(F.max(F.col("fwd").cast("int")).alias("_f"), F.min(F.col("fwd").cast("int")).alias("_b"))
    return agg.where((F.col("_f") == 1) & (F.col("_b") == 0)).select("page_a", "page_b")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, component, size)`` for weakly connected components."""
    return C.connected_components(_stored_adjacency(spark, tables_dir))


def clicks_from_main_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, clicks)``: the fewest links to follow from ``Main_Page`` to each page of a
    wiki farm, null where no way leads there."""
    graph = _graph(spark, tables_dir, "farm_dump")
    pages = spark.read.parquet(f"{graph}/vertices").select("vid", "page")
    start = pages.where(F.col("page") == MAIN_PAGE).select("vid")
    steps = fewest_steps(spark.read.parquet(f"{graph}/edges"), start, storage.new_attempt(f"{graph}/clicks"))
    return pages.join(steps, "vid", "left").select("page", F.col("steps").alias("clicks"))


def strongly_connected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, component, size)``: pages of a wiki farm between which a reader can click there and back. ``component`` is the
    smallest name of the group; a page on no circle of links is a group of its own."""
    graph = _graph(spark, tables_dir, "farm_dump")
    pages = spark.read.parquet(f"{graph}/vertices").select("vid", "page")
    groups = strongly_connected(spark.read.parquet(f"{graph}/edges"), storage.new_attempt(f"{graph}/circles"))
    placed = pages.join(groups, "vid", "left").select("page", F.coalesce("component", "vid").alias("first"))
    sizes = placed.groupBy("first").agg(F.count(F.lit(1)).alias("size"))
    named = sizes.join(pages.select(F.col("vid").alias("first"), F.col("page").alias("component")), "first")
    return placed.join(named, "first").select("page", "component", "size")


def link_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(page, community, size, modularity)``: topics of a wiki, found from who links to whom. ``community`` is a page of the
    group. ``modularity`` rates the whole grouping; a page without links is a group of its own."""
    graph = _graph(spark, tables_dir)
    pages = spark.read.parquet(f"{graph}/vertices").select("vid", "page")
    members, score = find_communities(spark.read.parquet(f"{graph}/edges"), storage.new_attempt(f"{graph}/communities"))
    placed = pages.join(members, "vid", "left").select("page", F.coalesce("community", "vid").alias("group"))
    groups = placed.groupBy("group").agg(F.min("page").alias("community"), F.count(F.lit(1)).alias("size"))
    return placed.join(groups, "group").select("page", "community", "size", F.lit(score).alias("modularity"))


# --------------------------------------------------------------------------
# Ranks


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflow per vertex from uniform ranks ``1 / N``: ``(1/N)`` times the sum of
    ``1/out(u)`` over the entries naming it. ``N`` is a scalar subquery over
    the stored adjacency, so the pages are parsed once."""
    adj = _stored_adjacency(spark, tables_dir)
    n = adj.agg(F.count(F.lit(1)).cast("double")).scalar()
    e = adj.select((F.lit(1.0) / F.size("outlinks")).alias("share"), F.explode("outlinks").alias("page"))
    return e.groupBy("page").agg((F.sum("share") / n).alias("inflow"))


def dangling_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform rank held by vertices without out-links: the dangling share of all
    vertices (``0.0`` if none, also for an empty graph)."""
    adj = _adjacency(spark, tables_dir)
    agg = adj.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("outlinks") == 0).alias("d"))
    return agg.select(F.when(F.col("n") > 0, F.col("d") / F.col("n")).otherwise(F.lit(0.0)).alias("mass"))


def pagerank_one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one round from uniform ranks (teleport 0.85)."""
    return RK.pagerank(spark, _adjacency(spark, tables_dir), _state(spark, tables_dir), iterations=1)


def pagerank_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of every vertex after ten rounds, dangling mass spread evenly."""
    return RK.pagerank(spark, _adjacency(spark, tables_dir), _state(spark, tables_dir))


def pagerank_textbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conventional PageRank: links carry 0.85, random jumps 0.15."""
    return RK.pagerank(
        spark, _adjacency(spark, tables_dir), _state(spark, tables_dir), teleport=0.15
    )


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks at the fixed point (change below 1e-12, at most 100 rounds); the
    number of rounds run is logged and returned by
    :func:`quarry.operators.ranking.pagerank_until_converged`."""
    ranks, rounds = RK.pagerank_until_converged(
        spark, _adjacency(spark, tables_dir), _state(spark, tables_dir)
    )
    log.warning("pagerank converged after %d rounds", rounds)
    return ranks


def personalized_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 pages by PageRank with every jump returning to ``Main_Page``."""
    ranks = RK.personalized_pagerank(
        spark, _adjacency(spark, tables_dir), _state(spark, tables_dir), MAIN_PAGE
    )
    return top_k(ranks.where(F.col("rank") > 0), 100, [F.col("rank").desc(), F.col("page")], pos_col=None)


def wiki_pagerank_top100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job: the hundred top pages after ten rounds."""
    return top_k(pagerank_ranks(spark, tables_dir), 100, [F.col("rank").desc(), F.col("page")], pos_col=None)


def wiki_pagerank_top100_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job as the classic code behaves (no dangling mass, vertices
    receiving nothing drop out)."""
    ranks = RK.pagerank(
        spark, _adjacency(spark, tables_dir), _state(spark, tables_dir), compat=True
    )
    return top_k(ranks, 100, [F.col("rank").desc(), F.col("page")], pos_col=None)


def pagerank_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(component, n_pages, mass)``: pages and summed rank of each weakly connected
    component of a wiki farm, after ten rounds. The masses sum to 1."""
    pages = _stored_adjacency(spark, tables_dir, "farm_dump")
    ranks = RK.pagerank(spark, pages, _state(spark, tables_dir, table="farm_dump"))
    members = C.connected_components(pages).select("page", "component")
    return members.join(ranks, "page").groupBy("component").agg(F.count(F.lit(1)).alias("n_pages"), F.sum("rank").alias("mass"))
