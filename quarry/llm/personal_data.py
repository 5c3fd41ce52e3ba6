"""Find personal data in texts by weak supervision.

Patterns propose spans. Several labelers vote on each: its format, lists of known prefixes and endings, the words
before it, and whether it stands alone. Expectation-maximisation estimates from the votes alone how reliable each
labeler is for each kind of span, and so how likely each combination of votes means personal data. A logistic
regression learns these probabilities and decides on the spans. Only the counts of vote combinations leave the
cluster, a few hundred numbers at most.

Emails, IP addresses, card and phone numbers that pass their checks are always reported; the classifier decides on
everything else.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: What an email's local part may hold.
_LOCAL = "[A-Za-z0-9._%+-]"


class Kind(NamedTuple):
    """A kind of personal data: a pattern, a character all matches hold, the check, known forms and words before it.

    Patterns never try a start inside a run of characters that they have passed already, so long runs take no more
    than one pass.
    """

    pattern: str
    sign: str
    check: str
    known: str
    context: str
    reported: bool


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (total, k) -> total + (
    case when k % 2 = 1 then int(substr(reverse({_DIGITS}), k, 1))
         else 2 * int(substr(reverse({_DIGITS}), k, 1)) - if(int(substr(reverse({_DIGITS}), k, 1)) > 4, 9, 0) end)) % 10 = 0"""

KINDS = {
    "email": Kind(
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", "true", r"\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "mail|contact|write", True,
    ),
    "ip": Kind(
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".", r"forall(split(found, '[.]'), part -> length(ltrim('0', part)) <= 3 and coalesce(try_cast(part as decimal(38, 0)), 0) <= 255)",
        r"^(?!0|10\.|127\.|192\.168\.)", "address|host|server|login|from|ip", True,
    ),
    "card": Kind(
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "", f"length({_DIGITS}) between 13 and 19 and {_LUHN}", r"^(4|5[1-5]|3[47]|6011|2[2-7])", "card|visa|credit|pay|account", True,
    ),
    "phone": Kind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+", f"length({_DIGITS}) between 9 and 15", r"^\+(1|3[0-9]|4[0-9]|7|8[16]|9[0-58])", "phone|tel|call|mobile|fax|contact", True,
    ),
    "id": Kind(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-", "substr(found, 1, 3) not in ('000', '666') and found < '900'", r"^[0-7]", "ssn|social|security|insurance|id", False,
    ),
    "name": Kind(
        r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.\x20[A-Z][a-z]++(?:\x20[A-Z][a-z]++)?+",
        ".", r"found rlike '[.] [A-Z][a-z]{2,}'",
        r" (James|Mary|John|Linda|Robert|Anna|Michael|Sarah|David|Laura|Peter|Maria|Thomas|Julia|Paul|Emma)\b",
        "name|contact|dear|by|from|signed", False,
    ),
}
VOTES = ("format", "known", "context", "alone")
#: Characters before a span that are searched for context words.
CONTEXT = 40


def _matches(kind: Kind) -> Column:
    """Matches of the pattern, and the text between them."""
    text = F.col("text")
    has_sign = F.contains(text, F.lit(kind.sign)) if kind.sign else text.rlike("[0-9]{3}|[0-9][ -][0-9]")
    return F.when(has_sign, F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"), F.split(text, kind.pattern, -1).alias("between")))


def _spans(name: str) -> Column:
    """Each match with the length of the text since the one before, and the characters around it."""
    between = F.col(name)["between"]
    return F.transform(
        F.col(name)["found"],
        lambda match, k: F.struct(
            match.alias("found"),
            F.length(F.get(between, k)).alias("gap"),
            F.right(F.get(between, k), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(between, k + 1), F.lit(1)).alias("after"),
        ),
    )


def _votes(kind: Kind) -> dict[str, Column]:
    """1 for, 0 against; the words before a span can only speak for it."""
    return {
        "format": F.expr(kind.check).cast("int"),
        "known": F.col("found").rlike(kind.known).cast("int"),
        "context": F.lower("before").rlike(rf"\b({kind.context})").cast("int"),
        "alone": (~F.col("before").rlike("[A-Za-z0-9]$") & ~F.col("after").rlike("[A-Za-z0-9]")).cast("int"),
    }


def reliabilities(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """The probability that each combination ``(kind, *votes)`` is personal data, by expectation-maximisation.

    Labelers are taken to err independently, at rates of their own for each kind. It starts from the majority of votes.
    """
    chance = {c: (sum(c[1:]) + 0.5) / len(c) for c in counts}
    for _ in range(rounds):
        new = {}
        for kind in {c[0] for c in counts}:
            own = {c: n for c, n in counts.items() if c[0] == kind}
            yes = sum(n * chance[c] for c, n in own.items())
            no = sum(own.values()) - yes
            prior = math.log((yes + 1) / (no + 1))
            for c in own:
                odds = prior
                for v in range(1, len(c)):
                    for_yes = (sum(n * chance[o] for o, n in own.items() if o[v] == c[v]) + 1) / (yes + 2)
                    for_no = (sum(n * (1 - chance[o]) for o, n in own.items() if o[v] == c[v]) + 1) / (no + 2)
                    odds += math.log(for_yes / for_no)
                new[c] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        chance = new
    return chance


def fit_classifier(counts: dict[tuple, int], chance: dict[tuple, float], steps: int = 300) -> dict[tuple, float]:
    """Weights of a logistic regression on kind, and on votes for each kind, towards the estimated probabilities."""
    weights: dict[tuple, float] = {}
    total = sum(counts.values()) or 1
    features = {c: [(c[0],), *((c[0], v) for v, vote in zip(VOTES, c[1:], strict=True) if vote)] for c in counts}
    share = {c: (n / total) ** 0.5 for c, n in counts.items()}  # rare combinations count too
    for _ in range(steps):
        step: dict[tuple, float] = {}
        for c, names in features.items():
            score = sum(weights.get(f, 0.0) for f in names)
            error = chance[c] - 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
            for f in names:
                step[f] = step.get(f, 0.0) + share[c] * error
        for f, s in step.items():
            weights[f] = 0.999 * weights.get(f, 0.0) + 2.0 * s
    return weights


def personal_data(docs: DataFrame, threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)``, one row per row of ``docs``, with ``spans`` as ``(kind, start, end, found, sure)``.

    Spans are in the order of :data:`KINDS`, then by start. Places count characters from 0, the end exclusive. ``sure``
    marks spans that are reported for their form alone; the others have a probability of ``threshold`` or more. Null
    and empty texts have none. Rows may share an id; other columns are ignored.
    """
    found = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = found.select("id", *(_matches(kind).alias(f"of_{name}") for name, kind in KINDS.items()))
    found = found.select("id", *(_spans(f"of_{name}").alias(f"of_{name}") for name in KINDS))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # ids may repeat, rows do not
    spans = []
    for order, (name, kind) in enumerate(KINDS.items()):
        own = found.select("row", F.posexplode(f"of_{name}").alias("k", "span")).select("row", "k", "span.*")
        upto = Window.partitionBy("row").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
        end = F.sum(F.col("gap") + F.length("found")).over(upto)
        own = own.withColumn("end", end).withColumn("start", end - F.length("found"))
        own = own.select("row", F.lit(order).alias("order"), F.lit(name).alias("kind"), "start", "end", "found", *(v.alias(n) for n, v in _votes(kind).items()))
        spans.append(own.where("format = 1") if kind.reported else own)
    every = spans[0]
    for own in spans[1:]:
        every = every.unionByName(own)
    every = every.checkpoint()
    counts = {tuple(r)[:-1]: r["count"] for r in every.groupBy("kind", *VOTES).count().collect()}  # 16 for each kind at most
    weights = fit_classifier(counts, reliabilities(counts))
    score = F.lit(0.0)
    for feature, weight in weights.items():
        score = score + F.when((F.col("kind") == feature[0]) & (F.col(feature[1]) == 1 if len(feature) > 1 else F.lit(True)), weight).otherwise(0.0)
    sure = F.col("kind").isin([name for name, kind in KINDS.items() if kind.reported])
    kept = every.withColumn("sure", sure).where(sure | (score >= math.log(threshold / (1 - threshold))))
    kept = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("order", "start", "end", "kind", "found", "sure"))).alias("spans"))
    kept = kept.select("row", F.expr("transform(spans, s -> struct(s.kind, s.start, s.end, s.found, s.sure))").alias("spans"))
    none = F.expr("cast(array() as array<struct<kind: string, start: bigint, end: bigint, found: string, sure: boolean>>)")
    return found.select("row", "id").join(kept, "row", "left").select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of personal data in every document, a digest of the sure spans, and all spans."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind, k in KINDS.items() if k.reported),
        F.sha2(F.expr(listed.format("filter(spans, s -> s.sure)")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )
