"""Prepare the documents of a corpus for training: judge, clean, deduplicate, decontaminate and pack them.

Each stage takes all documents that the one before kept and returns those that it keeps, with the same columns; the
last returns packed token sequences. ``run`` writes every stage's result to the shared checkpoint folder, so that a
lost executor costs no more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import benchmark_decontamination, line_run_dedup, mixture_packing, ngram_jaccard_join, site_quality
from quarry.sources.storage import state_root
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; junk, toxic and wordless ones go."""
    classifier = site_quality.fitted(docs, read_table(spark, sf_dir, "labels"), site_quality.GOOD)
    return site_quality.with_quality(docs, classifier).where("keep").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated lines; a document of nothing else goes."""
    cleaned = line_run_dedup.without_repeated_runs(docs).where("n_removed = 0 or text rlike '[^ \\\\t\\\\r\\\\n]'")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, ``_row``; stored, so that it stays the same however often it is read."""
    folder = f"{state_root(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that of the smallest id, from each group of near-duplicates; ids may repeat or be null."""
    rows = _with_row_keys(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")
    groups = ngram_jaccard_join.near_duplicate_groups(rows.select(place.alias("place"), "text"), id_column="place")
    others = groups.where("place._row != component_id._row").select("place._row")
    return rows.join(others, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows without passages of benchmark items; ids may repeat or be null."""
    rows = _with_row_keys(spark, docs)
    found = benchmark_decontamination.contained_windows(rows, read_table(spark, sf_dir, "benchmark"), id_column="_row")
    return rows.join(found.where("size(spans) > 0").select("_row"), "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences with the sources mixed in each."""
    return mixture_packing.pack_mixture(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; the result is read from the folder of the last."""
    folder = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
