"""Link-graph queries against the plain-Python reference in ``brute.py``."""

from __future__ import annotations

import collections

import duckdb
import pytest

import brute
from quarry.plans import wiki


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    lines = duckdb.sql(f"SELECT line_id, line FROM '{folder}/page_dump.parquet'").fetchall()
    recs = brute.records(lines)
    return folder, recs, brute.adjacency(recs)


def test_resolve_links(spark, case):
    folder, recs, _ = case
    got = {r.line_id: list(r.outlinks) for r in wiki.resolve_links(spark, folder).collect()}
    assert got == {lid: outs for lid, _, outs in recs}


def test_extract_anchors(spark, case):
    folder, recs, _ = case
    lines = dict(duckdb.sql(f"SELECT line_id, line FROM '{folder}/page_dump.parquet'").fetchall())
    want = {lid: brute.anchor_hrefs(lines[lid].split(":", 1)[1]) for lid, _, _ in recs}
    got = {r.line_id: list(r.hrefs) for r in wiki.extract_anchors(spark, folder).collect()}
    assert got == want


def test_adjacency_and_stats(spark, case):
    folder, _, adj = case
    got = {r.page: sorted(r.outlinks) for r in wiki.build_adjacency(spark, folder).collect()}
    assert got == {v: sorted(o) for v, o in adj.items()}
    stats = wiki.graph_stats(spark, folder).first()
    assert (stats.n_pages, stats.n_dangling) == (len(adj), sum(1 for o in adj.values() if not o))
    hist = {r.out_degree: r.n_vertices for r in wiki.out_degree_histogram(spark, folder).collect()}
    assert hist == dict(collections.Counter(len(o) for o in adj.values()))


def test_link_reports(spark, case):
    folder, recs, adj = case
    names = {p for _, p, _ in recs}
    in_links = collections.Counter(t for o in adj.values() for t in o)
    sources = collections.defaultdict(set)
    for u, o in adj.items():
        for t in o:
            sources[t].add(u)
    got = {r.page: (r.in_links, r.n_sources) for r in wiki.page_in_degree(spark, folder).collect()}
    assert got == {v: (in_links[v], len(sources[v])) for v in adj}
    order = sorted((v for v in adj if in_links[v]), key=lambda v: (-len(sources[v]), v))[:100]
    hubs = [tuple(r) for r in wiki.hub_pages(spark, folder).orderBy("pos").collect()]
    assert hubs == [(k, v, len(sources[v]), in_links[v]) for k, v in enumerate(order, 1)]
    red = {r.page: r.n_sources for r in wiki.red_links(spark, folder).collect()}
    assert red == {v: len(sources[v]) for v in adj if v not in names}
    lonely = {r.page: r.out_links for r in wiki.pages_without_inlinks(spark, folder).collect()}
    assert lonely == {v: len(adj[v]) for v in names if not in_links[v]}
    pairs = {(r.page_a, r.page_b) for r in wiki.reciprocal_links(spark, folder).collect()}
    assert pairs == {(a, b) for a, o in adj.items() for b in o if a < b and a in adj.get(b, [])}


def test_ranks_and_components(spark, case):
    folder, _, adj = case
    want = brute.pagerank(adj, 10)
    got = {r.page: r.rank for r in wiki.pagerank_ranks(spark, folder).collect()}
    assert got == pytest.approx(want, abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)
    one = {r.page: r.rank for r in wiki.pagerank_one_round(spark, folder).collect()}
    assert one == pytest.approx(brute.pagerank(adj, 1), abs=1e-12)
    textbook = {r.page: r.rank for r in wiki.pagerank_textbook(spark, folder).collect()}
    assert textbook == pytest.approx(brute.pagerank(adj, 10, teleport=0.15), abs=1e-12)
    top = [r.page for r in wiki.wiki_pagerank_top100(spark, folder).collect()]
    assert top == sorted(got, key=lambda v: (-got[v], v))[:100]
    comp = brute.components(adj)
    sizes = collections.Counter(comp.values())
    got_c = {r.page: (r.component, r.size) for r in wiki.connected_components(spark, folder).collect()}
    assert got_c == {v: (c, sizes[c]) for v, c in comp.items()}


def test_contributions_and_mass(spark, case):
    folder, _, adj = case
    n = len(adj)
    inflow = collections.defaultdict(float)
    for u, o in adj.items():
        for v in o:
            inflow[v] += (1 / n) / len(o)
    got = {r.page: r.inflow for r in wiki.rank_contributions(spark, folder).collect()}
    assert got == pytest.approx(dict(inflow), abs=1e-15)
    mass = wiki.dangling_mass(spark, folder).first().mass
    assert mass == pytest.approx(sum(1 for o in adj.values() if not o) / n)


def test_farm_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    adj = brute.adjacency(brute.records(duckdb.sql(f"SELECT line_id, line FROM '{folder}/farm_dump.parquet'").fetchall()))
    clicks, level = {"Main_Page": 0}, ["Main_Page"]
    while level:
        level = sorted({t for v in level for t in adj[v]} - clicks.keys())
        clicks.update(dict.fromkeys(level, max(clicks.values()) + 1))
    assert {r.page: r.clicks for r in wiki.clicks_from_main_page(spark, folder).collect()} == {v: clicks.get(v) for v in adj}
    comp, ranks, mass = brute.components(adj), brute.pagerank(adj, 10), collections.defaultdict(float)
    for v, c in comp.items():
        mass[c] += ranks[v]
    got = {r.component: (r.n_pages, r.mass) for r in wiki.pagerank_by_component(spark, folder).collect()}
    assert {c: n for c, (n, _) in got.items()} == collections.Counter(comp.values())
    assert {c: m for c, (_, m) in got.items()} == pytest.approx(dict(mass), abs=1e-12)
