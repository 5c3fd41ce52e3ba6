"""Judge documents by their words and by what is known of the sites they come from.

A logistic regression on hashed words and on the shares of capitals, digits and marks gives each document a
probability of being good. Summed up by site, and by section within a site, these become priors: a site with few
documents stays close to the global average, a section with few documents close to its site. How close is estimated
from how much sites differ (empirical Bayes). A document's final probability combines its own with its section's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shingles import PUNCTUATION, words_of
from quarry.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most. They are picked by a hash of their ids.
SAMPLE = 8000
WORD_BITS, MIN_DOCUMENTS = 18, 10
#: Words count whose share of good documents is this many standard deviations or more off the average.
SURPRISE = 5.0
#: Byte classes whose shares count: capitals, digits, and marks that prose seldom has.
_CLASSES = np.zeros(256, dtype=np.uint8)
_CLASSES[ord("A") : ord("Z") + 1] = 1
_CLASSES[ord("0") : ord("9") + 1] = 2
_CLASSES[[ord(c) for c in "#$%&*|!<>{}[]=_~^\\@+"]] = 3
SHARES = 4


class Classifier(NamedTuple):
    """Weights of words by hash, of the shares, and the constant."""

    words: np.ndarray
    shares: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log-odds of each text; a text without words gets minus infinity."""
        return np.array([
            self.constant + self.words[words].sum() + self.shares @ shares if len(words) else -np.inf for words, shares in features(texts)
        ], dtype=np.float64)


def features(texts: pa.Array):
    """For each text its distinct words, as hashes of few bits, and the shares of byte classes and of repeated words."""
    for block in words_of(texts, PUNCTUATION):
        hashes = (block.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        classes = _CLASSES[block.data]
        for low, high in zip(block.first[:-1], block.first[1:], strict=True):
            words = np.unique(hashes[low:high])
            if not len(words):
                yield words, np.zeros(SHARES)
                continue
            # Up to the next word's start, to include the marks that follow the last word.
            end = block.starts[high] if high < len(block.starts) else len(classes)
            counts = np.bincount(classes[block.starts[low] : end], minlength=4)[1:]
            yield words, np.minimum(1, 5 * np.append(counts / max(1, end - block.starts[low]), 0.2 * (1 - len(words) / (high - low))))


def fit(found: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 2000, penalty: float = 1e-5) -> Classifier:
    """Logistic regression by gradient descent with momentum, on words that tell good from bad. ``found`` has each text's features."""
    used = np.array([len(words) > 0 for words, _ in found], dtype=bool)
    found, good = [f for f, u in zip(found, used, strict=True) if u], good[used].astype(float)
    if not found:
        return Classifier(np.zeros(1 << WORD_BITS), np.zeros(SHARES), 0.0)
    column = np.concatenate([words for words, _ in found])
    row = np.repeat(np.arange(len(found)), [len(words) for words, _ in found])
    held = np.bincount(column, minlength=1 << WORD_BITS)
    expected = held * good.mean()
    surprise = np.abs(np.bincount(column, good[row], minlength=1 << WORD_BITS) - expected) / np.sqrt(expected * (1 - good.mean()) + 1e-9)
    telling = (held >= MIN_DOCUMENTS) & (surprise >= SURPRISE)
    row, column = row[telling[column]], column[telling[column]]
    names, column = np.unique(column, return_inverse=True)
    shares = np.stack([s for _, s in found])
    weight, of_shares, constant = np.zeros(len(names)), np.zeros(SHARES), 0.0
    squares = [np.zeros(len(names)), np.zeros(SHARES), 0.0]
    balance = np.where(good > 0, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    for _ in range(steps):
        score = np.bincount(row, weight[column], minlength=len(found)) + shares @ of_shares + constant
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) / len(found)
        steps_of = [np.bincount(column, error[row], minlength=len(names)) + penalty * weight, shares.T @ error + penalty * of_shares, error.sum()]
        squares = [0.99 * q + 0.01 * g * g for q, g in zip(squares, steps_of, strict=True)]
        weight, of_shares, constant = (
            w - 0.02 * g / (np.sqrt(q) + 1e-8) for w, g, q in zip((weight, of_shares, constant), steps_of, squares, strict=True)
        )
    words = np.zeros(1 << WORD_BITS)
    words[names] = weight
    return Classifier(words, of_shares, float(constant))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(features(batch.column("text")))
        columns = [pa.array([w.astype("<i4").tobytes() for w, _ in found], pa.binary()), pa.array([s.tolist() for _, s in found], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("good"), *columns], ["id", "good", "words", "shares"])


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, good = [], []
    for batch in batches:
        shares = (np.array(s) for s in batch.column("shares").to_pylist())
        found += zip((np.frombuffer(w, "<i4").astype(np.int64) for w in batch.column("words").to_pylist()), shares, strict=True)
        good += batch.column("good").to_pylist()
    fit_to = fit(found, np.array(good, dtype=bool))
    yield pa.RecordBatch.from_pydict({"words": [fit_to.words.tobytes()], "shares": [fit_to.shares.tolist()], "constant": [fit_to.constant]})


def fitted(docs: DataFrame, labels: DataFrame, good: str, id_column: str = "doc_id", text_column: str = "text") -> Classifier:
    """A classifier for the SQL condition ``good`` over ``labels``, fitted on :data:`SAMPLE` labelled documents at most.

    Texts are reduced to their features where they are read, and one task fits the classifier to those of the sample."""
    picked = labels.select(F.col(id_column).alias("id"), F.expr(good).alias("good")).where("id is not null and good is not null")
    picked = picked.groupBy("id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sample = texts.join(F.broadcast(picked), "id").mapInArrow(_sample_features, f"id {id_type}, good boolean, words binary, shares array<double>")
    model = sample.orderBy("id").limit(SAMPLE).coalesce(1).mapInArrow(_fit_sample, "words binary, shares array<double>, constant double").first()
    if model is None:  # no partition at all
        return Classifier(np.zeros(1 << WORD_BITS), np.zeros(SHARES), 0.0)
    return Classifier(np.frombuffer(model.words), np.array(model.shares), model.constant)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: float) -> float:
    """How many documents the prior counts for: many if groups differ no more than chance has it."""
    spread, chance = groups.agg(F.variance(F.col("good") / F.col("n")), F.avg(F.lit(mean * (1 - mean)) / F.col("n"))).first()
    between = (spread or 0.0) - (chance or 0.0)
    return min(1e4, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1e4


def site_priors(scored: DataFrame) -> tuple[DataFrame, float]:
    """``(site, section, prior)`` from rows ``(site, section, own)``, and the global mean."""
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("good")).checkpoint()
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = sites.agg(F.sum("n"), F.sum("good")).first()
    mean = min(1 - 1e-6, max(1e-6, (good or 0.0) / (total or 1)))
    k_site, k_section = _strength(sites, mean), _strength(sections, mean)
    sites = sites.select(F.col("site").alias("_site"), ((F.col("good") + k_site * mean) / (F.col("n") + k_site)).alias("of_site"))
    priors = sections.join(sites, F.col("site").eqNullSafe(F.col("_site")))
    return priors.select("site", "section", ((F.col("good") + k_section * F.col("of_site")) / (F.col("n") + k_section)).alias("prior")), mean


def with_quality(
    docs: DataFrame,
    classifier: Classifier,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
    site_column: str = "source",
    section_column: str = "lang",
) -> DataFrame:
    """``docs`` with ``evidence``, the text's own probability of being good, ``site_prior``, ``quality``, which combines
    both, and ``keep``: whether ``quality`` reaches ``threshold``.

    Null and wordless texts have evidence 0 and are not kept. A null site or section is one of its own. Columns of
    ``docs`` named like the new ones are replaced.
    """

    @F.arrow_udf("double")
    def own(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.maximum(classifier.score(texts), -700))))

    new = ("evidence", "site_prior", "quality", "keep")
    columns = [c for c in docs.columns if c not in new]
    names = {"site": F.col(site_column), "section": F.col(section_column), "own": own(F.col(text_column))}
    priors, mean = site_priors(docs.select(*(c.alias(n) for n, c in names.items())))
    priors = priors.select(F.struct("site", "section").alias("_of"), F.col("prior").alias("_prior"))
    rows = docs.select(F.struct(*columns).alias("_row"), F.struct(names["site"].alias("site"), names["section"].alias("section")).alias("_place"), names["own"].alias("_own"))
    quality = 1 / (1 + F.exp(-(_logit(F.col("_own")) + _logit(F.col("_prior")) - _logit(F.lit(mean)))))
    return rows.join(priors, F.col("_place").eqNullSafe(F.col("_of"))).select(
        "_row.*", F.col("_own").alias("evidence"), F.col("_prior").alias("site_prior"), quality.alias("quality"), ((quality >= threshold) & (F.col("_own") > 1e-9)).alias("keep")
    )


#: What counts as a good document in the table of labels.
GOOD = "quality = 1 and toxic = 0"


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a classifier trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    classifier = fitted(docs, read_table(spark, tables_dir, "labels"), GOOD)
    return with_quality(docs, classifier).select("doc_id", "evidence", "site_prior", "quality", "keep")
