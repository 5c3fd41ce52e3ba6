"""Near-duplicates, contained windows and shared passages against plain comparisons of all texts."""

from __future__ import annotations

import random

from made_up import documents, prose, words

from quarry.llm.benchmark_decontamination import contained_windows
from quarry.llm.ngram_jaccard_join import near_duplicate_groups


def _shingles(text):
    w = words(text)
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())


def _groups(sets):
    """Smallest id that each one reaches, by comparing all pairs."""
    group = {k: k for k in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and a < b and 100 * len(x & y) >= 75 * len(x | y)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicate_groups(spark):
    docs = documents(spark)
    sets = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    group = _groups(sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_near_duplicates_of_different_lengths(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        whole = prose(rng, 100).split(" ")
        for _ in range(8):
            start = rng.randrange(40)
            texts.append(" ".join(whole[start : start + rng.randint(30, 60)]))
    group = _groups({k: _shingles(t) for k, t in enumerate(texts)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == group


def test_contained_windows(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    passage = words(texts[45], "letters")
    items = [(1, " ".join(passage[30:45])), (2, "TWO"), (3, None), (4, "..."), (5, " ".join(passage[32:42])), (None, "c d"), (5, "never seen")]
    found = contained_windows(docs, spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        w, spans, ids = words(texts[row.doc_id], "letters"), set(), set()
        for item, text in items:
            own = words(text, "letters")
            n = min(10, len(own))
            for window in {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else ():
                for k in range(len(w) - n + 1):
                    if tuple(w[k : k + n]) == window:
                        spans.add((k, n))
                        ids |= {str(item)} - {"None"}
        assert (row.n_words, {tuple(s) for s in row.spans}, row["items"]) == (len(w), spans, sorted(ids))
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contained_windows(docs, empty).where("size(spans) > 0").count() == 0
