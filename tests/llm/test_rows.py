"""Sharding, packing, line runs, personal data, quality, notices and neighbours on small rows."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from made_up import documents, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import license_notices, line_run_dedup, mixture_packing, personal_data, projection_forest, site_quality, virtual_slots
from quarry.llm.tokens import encoding


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizers_library(vocabulary):
    own, other = encoding(vocabulary), Tokenizer.from_file(vocabulary)
    for text in ("", "a  b", " a \n b\n\n", "it's <|endoftext|> x", "é\xa0ñ\r\n😀", "a" * 3000, "\x1c a"):
        assert own.encode(text, allowed_special="all") == other.encode(text, add_special_tokens=False).ids


def test_packing_is_a_round_trip(spark, vocabulary):
    docs, encoder = documents(spark), encoding(vocabulary)
    texts = {r.doc_id: [*encoder.encode(r.text or ""), 1] for r in docs.collect()}
    pieces = mixture_packing.pack_mixture(docs, vocabulary).collect()
    back, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(back[p.doc_id])
        back[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert back == texts
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
    assert sorted(sum(n for _, n in s) for s in sequences.values())[1:] == [2048] * (len(sequences) - 1)
    assert mixture_packing.pack_mixture(docs.where("false"), vocabulary).count() == 0


def test_packed_tokens_are_handed_on_in_small_batches(vocabulary):
    texts, names = ["a b" * 5000] * 80, ["bucket", "source", "share", "owed", "id", "text"]
    rows = [(0, "s", 1.0, 0.0, None, None), *((0, "s", None, None, k, text) for k, text in enumerate(texts))]
    kinds = [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.string()]
    batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
    sizes = [sum(b.column("length").to_pylist()) for b in mixture_packing._pack(vocabulary, 1, 2048, [pa.int64(), pa.string()])(iter([batch]))]
    assert sum(sizes) == sum(len(encoding(vocabulary).encode(t)) + 1 for t in texts)
    assert len(sizes) > 1 and max(sizes) < mixture_packing.PACKED_TOKENS + 2048


def test_shards_have_no_gaps_and_grow_only_into_the_new_one(spark):
    docs = documents(spark).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id") % 40))
    now, grown = virtual_slots.slot_map(spark, 5), virtual_slots.slot_map(spark, 6)
    places = collections.defaultdict(list)
    for r in virtual_slots.assign(docs, now).collect():
        places[r.shard].append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and sum(map(len, places.values())) == docs.count()
    moved = now.join(grown.select("slot", F.col("shard").alias("to")), "slot").where("shard != to")
    assert {r.to for r in moved.select("to").distinct().collect()} == {5}


def test_rebalanced_map_is_stored_as_a_new_version(spark, scratch):
    loads = spark.range(virtual_slots.SLOTS).select(F.col("id").cast("int").alias("slot"), F.when(F.col("id") < 2000, 50).otherwise(1).alias("bytes"))
    first = virtual_slots.slot_map(spark, 4)
    second = virtual_slots.rebalanced(first, loads)
    for version in (first, second):
        virtual_slots.save_map(version, f"{scratch}/slots")
    stored = virtual_slots.load_map(spark, f"{scratch}/slots")
    assert stored.count() == virtual_slots.SLOTS and stored.first().version == 2
    held = [r.held for r in stored.join(loads, "slot").groupBy("shard").agg(F.sum("bytes").alias("held")).collect()]
    assert max(held) - min(held) <= 100


def test_shards_by_load(spark, scratch):
    docs = documents(spark).unionByName(documents(spark, 4).withColumn("doc_id", F.col("doc_id") + 100)).where("length(text) < 5000 or text is null")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    slots = virtual_slots.balanced_map(virtual_slots.slot_loads(docs), f"{scratch}/slots", 3)
    rows = virtual_slots.assign(docs, slots).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in texts.items()}
    held = collections.Counter()
    for r in rows:
        held[r.shard] += r.size
    assert len(rows) == len(texts) and len(held) == 3 and max(held.values()) - min(held.values()) <= max(map(len, texts.values()))
    again = virtual_slots.balanced_map(virtual_slots.slot_loads(docs.where("false")), f"{scratch}/slots", 3)
    assert sorted(again.collect()) == sorted(slots.collect())  # without rows there is nothing to move


def test_line_runs_against_all_runs(spark):
    rng = random.Random(5)
    pool = ["", "x", "short", "eight ch", *(prose(rng, 6) for _ in range(4))]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) for _ in range(40)] + [None, ""]
    for run in (["line one", "line two", "line 003"], [""] * 30 + ["a", "b"] * 10, list("abcdefghijklmnopqrstuvw")):
        texts += ["\n".join([f"own {k}", *run, f"end {k}"]) for k in range(3)]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, removed string, n_lines int")
    seen, want = set(), {}
    for k, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for at in range(len(lines) if text is not None else 0):
            for size in range(1, len(lines) - at + 1):
                run = tuple(lines[at : at + size])
                if run in seen and sum(map(len, run)) >= 20:
                    gone.update(range(at, at + size))
                seen.add(run)
        want[k] = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
    out = line_run_dedup.without_repeated_runs(docs)
    assert {r.doc_id: r.text for r in out.collect()} == want and "removed" in out.columns
    assert line_run_dedup.without_repeated_runs(docs.where("false")).count() == 0


def test_personal_data(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    texts = ["é a@b.co x@y +1 (555) 555-1212.", "1.2.3.4.5.6.7.8 1.2.3.256", "4111 1111 1111 1111, 4111 1111 1111 1112", None, "", "a" * 50_000, "9" * 9_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert got == {0: [("email", 2, 8), ("phone", 13, 30)], 1: [("ip", 0, 7), ("ip", 8, 15)], 2: [("card", 0, 19)], 3: [], 4: [], 5: [], 6: []}


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    classifier = site_quality.fitted(docs, labels.where("doc_id % 2 = 0"), site_quality.GOOD)
    judged = site_quality.with_quality(docs, classifier).join(labels.withColumnRenamed("quality", "label").where("doc_id % 2 = 1"), "doc_id")
    wrong, n = judged.agg(F.count_if(F.col("keep") != F.expr("label = 1 and toxic = 0")), F.count("*")).first()
    assert wrong <= 0.03 * n
    assert not site_quality.with_quality(documents(spark), classifier).where("keep and trim(text) = ''").count()


def test_license_notices(spark):
    lines = ["Some text.\nReleased under the MIT License.", "Licensed under the GNU General Public License, version 3.", "He has a driving licence.", None, ""]
    docs = documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame([(900 + k, t) for k, t in enumerate(lines)], "doc_id long, text string"))
    got = {r.doc_id: (r.line_number, r.family) for r in license_notices.license_notices(docs).collect()}
    assert got == {900: (1, "MIT"), 901: (0, "GPL"), 902: (0, "unknown")}


def test_license_notices_in_other_words_and_wrapped(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    )
    texts = ["Distributed under the GPL v3.", "Released under Apache 2.0.", "Available under CC BY-SA 4.0.", f"import os\n\n{header}\n\nprint(os.name)"]
    docs = documents(spark).select("doc_id", "text").unionByName(spark.createDataFrame([(900 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    got = [(r.doc_id, r.line_number, r.line, r.family) for r in license_notices.license_notices(docs).collect()]
    assert sorted(got) == [(900, 0, texts[0], "GPL"), (901, 0, texts[1], "Apache"), (902, 0, texts[2], "CC BY-SA"), (903, 2, header, "GPL")]


def test_license_notices_learn_from_every_ordinary_line(spark, monkeypatch):
    fitted = []
    fit = license_notices.LogisticRegression.fit
    monkeypatch.setattr(license_notices.LogisticRegression, "fit", lambda self, rows: fitted.append(rows.count()) or fit(self, rows))
    # Made-up lines, none of them first in its text, each with one word of a short notice; two of the three words are looked for.
    line = "'Number ', id, ' is ', array('all', 'rights', 'reserved')[id % 3], '.'"
    docs = spark.range(9000).selectExpr("id as doc_id", f"concat('Nothing.\\n', {line}) as text")
    assert license_notices.license_notices(docs).count() == 0
    assert 2800 < fitted[0] < 3300  # half of the lines with these words, and the known notices


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(700, 8)).tolist(), *([[1.0] * 8] * 60), None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in sorted(projection_forest.nearest(rows, "vec_id % 20 = 0", k=5).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append(r.vec_id)
    points, hits = np.array(vectors[:760]), 0
    for q in range(0, 760, 20):
        scores = (points @ points[q]).round(12)
        best = [k for k in np.lexsort((np.arange(760), -scores)).tolist() if k != q][:5]
        hits += len({*best} & {*got[q]})
    assert len(got) == 38 and hits >= 0.9 * 38 * 5


def test_neighbours_of_nothing(spark):
    for rows in ([], [(20, [0.0, 0.0], 1), (40, None, 1), (None, [1.0, 2.0], 1)], [(20, [1.0], 1)]):
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
        assert projection_forest.nearest(vectors, "vec_id % 20 = 0").collect() == []


def test_a_classifier_without_labels_keeps_to_even_odds(spark):
    docs, labels = documents(spark), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    classifier = site_quality.fitted(docs, labels, site_quality.GOOD)
    assert not classifier.words.any() and classifier.constant == 0
