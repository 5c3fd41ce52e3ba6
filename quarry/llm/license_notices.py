"""Find licence notices and name their families.

A multinomial logistic regression on words and word pairs learns from known notices and from the ordinary lines of the
texts. Only paragraphs that could share most of their words with a known notice are scored, see :func:`_telling`; of these,
all lines of texts without a licence term count as ordinary. The model learns from one half of them, and its probability
threshold is set so that at most one in a thousand of the other half passes. A prediction also has to share most of its
words with a known notice of the family. Anything else is unknown.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Sample notices by family.
NOTICES = {
    "AGPL": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL v3.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Released under the Apache 2.0 license.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD 3-Clause License.",
    ],
    "CC BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GPL v2.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL v3.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the MPL 2.0.",
    ],
    "public domain": [
        "This work has been dedicated to the public domain.",
        "Released into the public domain under the CC0 license.",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright 2020 Example Press. All rights reserved.",
        "No part of this publication may be reproduced without written permission.",
    ],
}
#: Ordinary sentences that have words of notices.
OTHERS = [
    "She renewed her driving license last week.",
    "The restaurant lost its license to sell wine.",
    "He asked for permission to leave the room.",
    "The copyright debate went on in parliament.",
    "The park is open to the public.",
    "A general election was held in the public hall.",
    "All seats in this row are reserved.",
    "They fought for equal rights.",
]
#: A line with one of these is listed even if its family is unknown.
TERMS = r"(?i)licen[sc]e|copyright|permission|permitted|rights reserved|public domain"
#: The end of a line that the next one does not go on from.
SENTENCE_END = r"[.!?:;][^\p{L}\p{N}]*$"
#: The weight of a known notice, the most that an ordinary line has, and the most that all ordinary lines have together.
KNOWN_WEIGHT, LINE_WEIGHT, ORDINARY_WEIGHT = 20.0, 0.1, 200.0
BITS = 13
#: The share of ordinary lines whose probability lies below the threshold.
BELOW = 0.999
#: Share of the words of a known notice that a paragraph must have.
OVERLAP = 0.6


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+"), F.lit(0))


def _grams(words: Column) -> Column:
    """Words and pairs of neighbours."""
    pairs = F.transform(F.slice(words, 2, 1 << 30), lambda word, k: F.concat(F.get(words, k), F.lit(" "), word))
    return F.concat(words, pairs)


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=1 << BITS, binary=True, inputCol="grams", outputCol="features").transform(
        rows.withColumn("words", _words(F.col("line"))).withColumn("grams", _grams(F.col("words")))
    )


def _counts(texts: DataFrame) -> Counter[str]:
    """In how many of all ``texts`` each word of the known notices occurs."""
    known = sorted({word for family in NOTICES.values() for t in family for word in re.findall("[a-z]+|[0-9]+", t.lower())})
    found = texts.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))).alias("word"))
    return Counter({row.word: row["count"] for row in found.groupBy("word").count().collect()})


def _telling(counts: Counter[str]) -> list[str]:
    """Words of which every paragraph has one that has :data:`OVERLAP` of the words of a known notice.

    Such a paragraph lacks so few words of the notice that it has one at least of any larger choice of them. The choice
    is of those with the smallest ``counts``.
    """
    telling = set()
    for notice in (t for family in NOTICES.values() for t in family):
        words = sorted(set(re.findall("[a-z]+|[0-9]+", notice.lower())), key=lambda word: (counts[word], -len(word), word))
        lacking = max(k for k in range(len(words)) if (len(words) - k) / len(words) >= OVERLAP)
        telling.update(words[: lacking + 1])
    return sorted(telling)


def _paragraphs(text: Column) -> Column:
    """``(start, lines)`` of each paragraph: lines that go on from one to the next, without an end of a sentence or an empty line between."""
    lines = F.split(text, "\n")

    def begins(k: Column) -> Column:
        line, before = F.get(lines, k), F.get(lines, k - 1)
        return (k == 0) | before.rlike(SENTENCE_END) | ~before.rlike(r"[\p{L}\p{N}]") | ~line.rlike(r"[\p{L}\p{N}]")

    starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), begins)
    return F.transform(
        F.arrays_zip(starts.alias("start"), F.concat(F.slice(starts, 2, 1 << 30), F.array(F.size(lines))).alias("end")),
        lambda x: F.struct(x["start"].alias("start"), F.slice(lines, x["start"] + 1, x["end"] - x["start"]).alias("lines")),
    )


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, line_number, line, family, probability, overlap)`` for every licence notice and every line with words of one.

    Lines end at line feeds and are numbered from 0. A notice that is only known from several wrapped lines together has
    one row, with all of them in ``line`` and the number of the first. ``family`` is ``unknown`` where the prediction is
    too weak or no known notice confirms it. Null and empty texts have no rows. Rows may share an id; other columns are
    ignored.
    """
    families = list(NOTICES)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    notices = F.array(*(F.array(*(_words(F.lit(t)) for t in NOTICES[f])) for f in families))

    def share(notice: Column, words: Column) -> Column:
        return F.size(F.array_intersect(notice, words)) / F.size(F.array_distinct(notice))

    telling = F.array(*map(F.lit, _telling(_counts(texts))))

    def hinted(text: Column) -> Column:
        return text.rlike(TERMS) | F.arrays_overlap(_words(text), telling)

    paragraphs = (
        texts.where(hinted(F.col("text")))
        .select("id", F.monotonically_increasing_id().alias("row"), (~F.col("text").rlike(TERMS)).alias("plain"), F.inline(_paragraphs(F.col("text"))))
        .withColumn("whole", F.concat_ws("\n", "lines"))
        .where(hinted(F.col("whole")))
    )
    single = F.transform("lines", lambda line, k: F.struct((F.col("start") + k).alias("line_number"), line.alias("line"), F.lit(False).alias("wrapped")))
    joined = F.array(F.struct(F.col("start").alias("line_number"), F.col("whole").alias("line"), F.lit(True).alias("wrapped")))
    pieces = paragraphs.select("id", "row", "plain", "start", F.inline(F.when(F.size("lines") > 1, F.concat(single, joined)).otherwise(single)))
    pieces = pieces.where(hinted(F.col("line"))).checkpoint()

    like_notice = F.exists(F.flatten(notices), lambda notice: share(notice, F.col("words")) >= OVERLAP)
    ordinary = pieces.where("plain and not wrapped").withColumn("words", _words(F.col("line"))).where(~like_notice)
    ordinary = ordinary.select("line", (F.xxhash64("line") % 2 == 0).alias("learnt")).checkpoint()
    known = F.array(*(F.struct(F.lit(k).cast("double").alias("label"), F.lit(t).alias("line")) for k, f in enumerate(families) for t in NOTICES[f]))
    others = F.array(*(F.struct(F.lit(float(len(families))).alias("label"), F.lit(t).alias("line")) for t in OTHERS))
    samples = docs.sparkSession.range(1).select(F.inline(F.concat(known, others))).withColumn("weight", F.lit(KNOWN_WEIGHT))
    weight = min(LINE_WEIGHT, ORDINARY_WEIGHT / max(1, ordinary.where("learnt").count()))
    learnt = ordinary.where("learnt").select(F.lit(float(len(families))).alias("label"), "line", F.lit(weight).alias("weight"))
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=2e-4, elasticNetParam=0.5, maxIter=60).fit(
        _vectors(samples.unionByName(learnt)).select("label", "features", "weight").checkpoint()
    )

    def scored(rows: DataFrame) -> DataFrame:
        chances = F.slice(vector_to_array("probability"), 1, len(families))
        out = model.transform(_vectors(rows)).withColumn("chances", chances).withColumn("probability", F.array_max("chances"))
        return out.withColumn("best", F.array_position("chances", F.col("probability")).cast("int"))

    held_out = scored(ordinary.where("not learnt"))
    threshold = max(0.5, held_out.agg(F.percentile_approx("probability", BELOW, 100_000)).first()[0] or 0.0)

    found = scored(pieces)
    found = found.withColumn("overlap", F.array_max(F.transform(F.get(notices, F.col("best") - 1), lambda notice: share(notice, F.col("words")))))
    found = found.withColumn("sure", (F.col("probability") > threshold) & (F.col("overlap") >= OVERLAP))
    found = found.where(F.col("sure") | (~F.col("wrapped") & F.col("line").rlike(TERMS)))
    # The lines of a notice stand for themselves if one is known alone, and as one notice if only all together are.
    paragraph = Window.partitionBy("row", "start")
    found = found.select("id", "row", "start", "line_number", "line", "wrapped", "best", "probability", "overlap", "sure").withColumns({
        "alone": F.max(F.col("sure") & ~F.col("wrapped")).over(paragraph), "together": F.max(F.col("sure") & F.col("wrapped")).over(paragraph)
    })
    found = found.where(F.col("wrapped") == (F.col("together") & ~F.col("alone")))
    family = F.when(F.col("sure"), F.get(F.array(*map(F.lit, families)), F.col("best") - 1)).otherwise("unknown")
    return found.select(F.col("id").alias(id_column), "line_number", "line", family.alias("family"), "probability", "overlap")


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with licence notices: for each notice its line, family and probability."""
    return license_notices(read_table(spark, tables_dir, "documents"))
