"""Tokenisation and word counts on hand-made lines, and the Unicode word
normaliser against the plain-Python reference."""

from __future__ import annotations

import collections

import duckdb
import pytest

import brute
from quarry.plans import words

LINES = ["a b", " a  b  ", "", "   ", "a\tb A"]


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, "d", i + 1, x) for i, x in enumerate(lines)],
                                 "line_id bigint, doc_name string, line_no int, line string")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalized_queries_match_reference(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = duckdb.sql(f"SELECT doc_name, line FROM '{tables}/doc_lines.parquet'").fetchall()
    counts = collections.Counter(w for _, line in rows for w in brute.normalized_words(line))
    assert {r.word: r["count"] for r in words.word_count_normalized(spark, tables).collect()} == dict(counts)
    pairs = collections.Counter(
        (ws[i], ws[i + 1]) for _, line in rows for ws in [brute.normalized_words(line)] for i in range(len(ws) - 1))
    got = {(r.first, r.second): r["count"] for r in words.bigram_count(spark, tables).collect()}
    assert got == dict(pairs)
    docs = collections.defaultdict(set)
    total = collections.Counter()
    for doc, line in rows:
        if doc is not None:
            for w in brute.normalized_words(line):
                docs[w].add(doc)
                total[w] += 1
    got_df = {r.word: (r.n_docs, r["count"]) for r in words.document_frequency(spark, tables).collect()}
    assert got_df == {w: (len(docs[w]), total[w]) for w in docs}


def test_approximate_word_statistics(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.word: r["count"] for r in words.word_count(spark, tables).collect()}
    total = sum(exact.values())
    row = words.distinct_words_approx(spark, tables).first()
    assert row.n_tokens == total and abs(row.approx_distinct - len(exact)) <= 0.05 * len(exact)
    hitters = {r.word: r.est_count for r in words.heavy_hitter_words_approx(spark, tables).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(hitters)
    assert all(exact.get(w, 0) >= 0.0005 * total for w in hitters)
    assert all(abs(c - exact[w]) <= 0.0005 * total for w, c in hitters.items())
