"""Spelling groups against a comparison of all pairs. The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from quarry.llm import spelling_variants
from quarry.llm.spelling_variants import letter_runs, neighbours, spelling_groups


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def made_up_words(seed: int) -> Counter:
    rng = random.Random(seed)
    words = Counter()
    for _ in range(25):
        base = "".join(rng.choice("abeéüz") for _ in range(rng.choice([5, 6, 7, 9, 80])))
        words[base] += 4**rng.randint(1, 4)
        for _ in range(12):
            k, c = rng.randrange(len(base) or 1), rng.choice(["", "a", "é", "zz"])
            base = base[:k] + c + base[k + 1 :]
            words[base] += rng.randint(1, 12)
    return words


def test_groups_equal_a_comparison_of_all_pairs(spark):
    words = made_up_words(1)
    rows = spark.createDataFrame([(w, 1, "x") for w, n in words.items() for _ in range(n)] + [(None, 1, "x")] * 3, "word string, n long, form string")
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    forms, near = {}, {w: [v for v in kept if one_apart(w, v)] for w in kept}
    for w in kept:
        best = min(near[w], key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 2 * kept[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    want = {(w, forms.get(w), root(w), n, len(near[w]), kept.get(forms.get(w))) for w, n in kept.items()}
    assert {tuple(r) for r in spelling_groups(rows).collect()} == want
    assert any(root(w) != forms[w] for w in forms)


def test_a_full_filter_loses_nothing(spark):
    words = spark.createDataFrame(list(made_up_words(2).items()), "word string, n long").repartition(3)
    plenty, tight = ({tuple(r) for r in neighbours(words, size).collect()} for size in (1 << 20, 8))
    assert plenty == tight
    kept = [w for w in made_up_words(2) if w]
    assert {(a, b) for a, b, _ in plenty} == {(a, b) for a in kept for b in kept if one_apart(a, b)}


def test_runs_of_letters(spark):
    text = "Don't STOP, Émile! naïve×2 Ünder_score 大word " + "y" * 40_000
    got = letter_runs(spark.createDataFrame([(1, text, "w"), (2, None, ""), (3, "", "")], "doc_id long, text string, word string"))
    lower = str.maketrans(spelling_variants.UPPER, spelling_variants.LOWER)
    assert sorted(r.word for r in got.collect()) == sorted(w.translate(lower) for w in re.findall("[A-Za-zÀ-ÿ]+", text))


def test_no_words(spark):
    assert spelling_groups(spark.createDataFrame([], "word string")).collect() == []
