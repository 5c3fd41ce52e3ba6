"""Sampling operators and approximate reading statistics: checked against
the exact values, the stated error bounds or binomial bounds."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import duckdb

from quarry.operators import sampling as S
from quarry.plans import samples, weather


def _within(k: int, n: int, p: float = 0.03) -> bool:
    return abs(k - p * n) <= 5 * math.sqrt(p * (1 - p) * n) + 1


def test_bernoulli_samples_are_subsets_of_the_right_size(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    src = {r.line_id: (r.key, r.payload) for r in samples.split_keyed_lines(spark, tables).collect()}
    qualifying = {k for k, (_, p) in src.items() if p}
    got = samples.sample_records(spark, tables).collect()
    ids = [r.line_id for r in got]
    assert len(ids) == len(set(ids)) and set(ids) <= qualifying
    assert all((r.key, r.payload) == src[r.line_id] for r in got)
    assert _within(len(ids), len(qualifying))
    n_lines = duckdb.sql(f"SELECT count(*) FROM '{tables}/doc_lines.parquet'").fetchall()[0][0]
    lines = samples.sample_doc_lines(spark, tables).collect()
    assert _within(len(lines), n_lines) and len({r.line_id for r in lines}) == len(lines)


def test_stratified_sample_respects_every_stratum(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    per_key = collections.Counter(r.key for r in samples.split_keyed_lines(spark, tables).collect() if r.payload)
    kept = collections.Counter(r.key for r in samples.stratified_station_sample(spark, tables).collect())
    assert set(kept) <= set(per_key)
    assert all(_within(kept[k], n) for k, n in per_key.items())


def test_hash_sample_is_repeatable_and_monotone(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    base = samples.split_keyed_lines(spark, tables).where("length(payload) > 0")
    a = {r.line_id for r in S.hash_sample(base, 0.03, 42, "line_id").collect()}
    b = {r.line_id for r in S.hash_sample(base.repartition(7), 0.03, 42, "line_id").collect()}
    c = {r.line_id for r in S.hash_sample(base, 0.05, 42, "line_id").collect()}
    assert a == b and a <= c
    assert a == {r.line_id for r in samples.sample_records_seeded(spark, tables).collect()}


def test_fixed_size_sample(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = samples.fixed_size_sample(spark, tables).collect()
    assert len(got) == 400  # the table has fewer than a thousand rows
    small = spark.range(5000).withColumnRenamed("id", "line_id")
    picked = [r.line_id for r in S.fixed_size_sample(small, 1000).collect()]
    assert len(picked) == 1000 == len(set(picked))


def test_approximate_quantiles_and_distinct_stations(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = duckdb.sql(f"SELECT line FROM '{tables}/obs_lines.parquet'").fetchall()
    values = collections.defaultdict(list)
    for (line,) in rows:
        f = line.split(",")
        if len(f) >= 4 and f[2] == "TMAX" and re.fullmatch(r"[+-]?[0-9]+", f[3]):
            v = int(f[3])
            if -(2**31) <= v < 2**31 and v != -9999:
                values[f[0]].append(v)
    for r in weather.tmax_quantiles_approx(spark, tables).collect():
        vs = values[r.station_id]
        assert r.n == len(vs)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= (p + 0.01) * len(vs)
            assert sum(x <= v for x in vs) >= (p - 0.01) * len(vs)
    exact = {y: (n, k) for y, n, k in duckdb.sql(
        f"""WITH {weather.STRICT_READINGS_CTE}
            SELECT CAST(year(obs_date) AS INTEGER), count(DISTINCT station_id), count(*) FROM readings GROUP BY 1"""
        .replace("FROM obs_lines", f"FROM '{tables}/obs_lines.parquet'")).fetchall()}
    for r in weather.distinct_stations_per_year_approx(spark, tables).collect():
        n, k = exact[r.year]
        assert abs(r.approx_stations - n) <= 0.05 * n and r.n_readings == k


def test_sample_copies_depends_on_text_alone(spark):
    lines = spark.createDataFrame([("k,a",)] * 300 + [("k,b",)] * 5 + [("k,",), ("k",), ("",)], "line string")
    rows = lambda df: sorted(map(tuple, df.collect()))
    third = rows(S.sample_copies(lines, 0.3, 42, block=7))
    want = [
        (line, i) for line, n in (("", 1), ("k", 1), ("k,", 1), ("k,a", 300), ("k,b", 5)) for i in range(1, n + 1)
        if int(hashlib.md5(f"42:{i}:{line}".encode()).hexdigest()[:8], 16) < int(0.3 * 2**32)
    ]
    assert third == want == rows(S.sample_copies(lines.repartition(3), 0.3, 42))
    assert set(third) <= set(rows(S.sample_copies(lines, 0.5, 42)))
    every = rows(S.sample_keyed_copies(lines, 1.0, 42))
    assert every == sorted([("k", "a", i) for i in range(1, 301)] + [("k", "b", i) for i in range(1, 6)])
