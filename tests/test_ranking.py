"""PageRank variants on the five-vertex graph A->B, A->C, B->C, C->A, C->D, E->A.

Expected ranks were computed with exact fractions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import ranking as RK
from quarry.operators.distances import fewest_steps

EDGES = {"A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "D": [], "E": ["A"]}


@pytest.fixture()
def adjacency(spark):
    return spark.createDataFrame(list(EDGES.items()), "page string, outlinks array<string>")


def _ranks(df):
    return {r.page: r.rank for r in df.collect()}


@pytest.mark.parametrize(
    "rounds,teleport,compat,expected",
    [
        (1, 0.85, False, {"A": 0.221, "B": 0.191, "C": 0.221, "D": 0.191, "E": 0.176}),
        (1, 0.85, True, {"A": 0.215, "B": 0.185, "C": 0.215, "D": 0.185}),
        (10, 0.85, False, {"A": 0.218710894, "B": 0.192173677, "C": 0.220999729, "D": 0.192345340, "E": 0.175770360}),
        (10, 0.85, True, {"A": 0.185864813, "B": 0.183939861, "C": 0.211530840, "D": 0.185864813}),
        (10, 0.15, False, {"A": 0.251919847, "B": 0.170800354, "C": 0.315761064, "D": 0.197866866, "E": 0.063651869}),
    ],
)
def test_pagerank_modes(spark, adjacency, scratch, rounds, teleport, compat, expected):
    got = _ranks(RK.pagerank(spark, adjacency, scratch, iterations=rounds, teleport=teleport, compat=compat))
    assert got == pytest.approx(expected, abs=1e-9)


def test_compat_mode_empties_a_short_chain(spark, scratch):
    chain = spark.createDataFrame([("A", ["B"]), ("B", ["C"]), ("C", [])], "page string, outlinks array<string>")
    assert RK.pagerank(spark, chain, scratch, compat=True).count() == 0


def test_resume_gives_the_same_ranks(spark, adjacency, scratch, tmp_path):
    RK.pagerank(spark, adjacency, scratch, iterations=3)  # a run stopped after three rounds
    resumed = _ranks(RK.pagerank(spark, adjacency, scratch, iterations=10))
    fresh = _ranks(RK.pagerank(spark, adjacency, str(tmp_path / "fresh"), iterations=10))
    assert resumed == pytest.approx(fresh, abs=1e-15)


def test_fixed_point_and_personalized(spark, adjacency, scratch, tmp_path):
    ranks, rounds = RK.pagerank_until_converged(spark, adjacency, scratch)
    got = _ranks(ranks)
    assert 1 < rounds <= 100 and sum(got.values()) == pytest.approx(1.0)
    # At the fixed point one more round changes nothing.
    again = _ranks(RK.pagerank(spark, adjacency, str(tmp_path / "more"), iterations=rounds + 1))
    assert again == pytest.approx(got, abs=1e-9)
    personal = _ranks(RK.personalized_pagerank(spark, adjacency, str(tmp_path / "p"), "A"))
    assert personal["A"] > 0.85 and sum(personal.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("mode", ["uniform", "compat"])
def test_rounds_broadcast_no_ranks(spark, adjacency, scratch, mode):
    run = RK.RankRun(spark, adjacency, scratch, RK.RankRule(mode=mode))
    round_ = run._named(run._step(run._initial()))
    assert "Broadcast" not in round_._jdf.queryExecution().executedPlan().toString()


def test_rules_share_one_graph(spark, adjacency, scratch):
    RK.pagerank(spark, adjacency, scratch, iterations=1)
    never_read = adjacency.withColumn("outlinks", F.raise_error(F.lit("parsed again")).cast("array<string>"))
    RK.pagerank(spark, never_read, scratch, iterations=1, compat=True)
    assert len(os.listdir(scratch)) == 1


def test_fewest_steps(spark, scratch):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (5, 1)], "src long, dst long")
    start = spark.createDataFrame([(1,)], "vid long")
    assert {tuple(r) for r in fewest_steps(edges, start, f"{scratch}/a").collect()} == {(1, 0), (2, 1), (3, 1), (4, 2)}
    assert fewest_steps(edges, start.where("vid = 0"), f"{scratch}/b").count() == 0
