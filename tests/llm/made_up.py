"""Small invented texts for the tests; none of the names, numbers or addresses in them are real."""

from __future__ import annotations

import random
import re

SEPARATE = {"blanks": r"[^\x20\x09-\x0D]+", "letters": r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"}


def words(text: str | None, kind: str = "blanks") -> list[str]:
    return re.findall(SEPARATE[kind], re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "Ko", "ri", "té", "nu"]) for _ in range(rng.randint(2, 5))) for _ in range(n))


def documents(spark, seed: int = 3):
    """Near and exact copies, a passage shared by many, short, empty, null and long texts, with odd extra columns."""
    rng = random.Random(seed)
    base, passage = prose(rng, 120), prose(rng, 60)
    texts = [base, base, None, "", " \n\t", "one two", "One two", "a b c d e", prose(rng, 30_000)]
    for damage in range(0, 30):
        copy = base.split(" ")
        for _ in range(damage):
            copy[rng.randrange(len(copy))] = prose(rng, 1)
        texts.append(" ".join(copy))
    texts += [f"{prose(rng, 25)}\n{passage}\n{prose(rng, rng.randint(0, 90))}" for _ in range(25)]
    rows = [(k, t, None if k % 7 == 0 else f"src{k % 3}", "en", k, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, id long, row string, size int")
