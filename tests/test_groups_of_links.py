"""Circles and communities of small made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

from quarry.operators.circles import strongly_connected
from quarry.operators.communities import link_communities

EDGES = "src long, dst long"


def circles(edges):
    """The smallest vertex that each one reaches and is reached from, by following all links from everywhere."""
    vertices = {v for e in edges for v in e}
    reach = {}
    for v in vertices:
        seen, todo = {v}, [v]
        while todo:
            at = todo.pop()
            new = {b for a, b in edges if a == at} - seen
            seen |= new
            todo += new
        reach[v] = seen
    return {v: min(u for u in reach[v] if v in reach[u]) for v in vertices}, reach


def test_circles_of_random_graphs(spark, scratch):
    rng = random.Random(4)
    edges = {(rng.randrange(60), rng.randrange(60)) for _ in range(75)}
    edges |= {(100 + k, 101 + k) for k in range(40)} | {(120, 110)} | {(7, 7)}  # a long chain with one way back
    want, _ = circles(edges)
    rows = spark.createDataFrame(sorted(edges) + sorted(edges)[:9], EDGES)
    got = {r.vid: r.component for r in strongly_connected(rows, f"{scratch}/c").collect()}
    assert {v: got.get(v, v) for v in want} == want
    assert len(set(want.values())) < len(want)


def test_no_links_no_circles(spark, scratch):
    assert strongly_connected(spark.createDataFrame([], EDGES), f"{scratch}/c").collect() == []
    members, score = link_communities(spark.createDataFrame([(3, 3)], EDGES), f"{scratch}/g")
    assert members.collect() == [] and score == 0


def test_planted_communities_are_found(spark, scratch):
    rng = random.Random(8)
    groups = [range(k * 20, k * 20 + 20) for k in range(4)]
    edges = [e for g in groups for e in combinations(g, 2) if rng.random() < 0.5]
    edges += [(rng.randrange(80), rng.randrange(80)) for _ in range(40)]
    rows = spark.createDataFrame(edges, EDGES)
    runs = [link_communities(rows.repartition(n), f"{scratch}/g{n}") for n in (2, 5)]
    first, second = ({r.vid: r.community for r in members.collect()} for members, _ in runs)
    assert first == second and len(first) == 80
    assert {frozenset(v for v in first if first[v] == c) for c in set(first.values())} == {frozenset(g) for g in groups}
    assert runs[0][1] > 0.6
