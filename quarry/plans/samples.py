"""Keyed-line splitting and sampling queries (``obs_lines`` and ``doc_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sampling as S
from quarry.sources.tables import read_table
from quarry.sources.text import split_keyed

FRACTION = 0.03
SEED = 42


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, key, payload, has_sep)`` of every obs_lines row, split at the
    first comma."""
    return split_keyed(read_table(spark, tables_dir, "obs_lines").select("line_id", "line"), ",").drop("line")


def split_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, key, payload)`` for every line with a comma."""
    return _keyed(spark, tables_dir).where("has_sep").select("line_id", "key", "payload")


SPLIT_KEYED_LINES_SQL = """
SELECT line_id, split_part(line, ',', 1) AS key, substr(line, strpos(line, ',') + 1) AS payload
FROM obs_lines WHERE strpos(line, ',') > 0"""


def keyed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(n_rejected)``: lines without a comma."""
    return _keyed(spark, tables_dir).agg(F.count_if(~F.col("has_sep")).alias("n_rejected"))


def _qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_keyed_lines(spark, tables_dir).where(F.length("payload") > 0)


def sample_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampler job: an unseeded 3% Bernoulli sample of keyed lines with a
    non-empty payload."""
    return S.bernoulli_sample(_qualifying(spark, tables_dir), FRACTION)


def sample_records_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 3% sample chosen by the hash of seed 42 and the line id."""
    return S.hash_sample(_qualifying(spark, tables_dir), FRACTION, SEED, "line_id")


SAMPLE_RECORDS_SEEDED_SQL = """
SELECT line_id, key, payload FROM (
  SELECT line_id, split_part(line, ',', 1) AS key, substr(line, strpos(line, ',') + 1) AS payload
  FROM obs_lines WHERE strpos(line, ',') > 0)
WHERE length(payload) > 0 AND ('0x' || left(md5('42:' || CAST(line_id AS VARCHAR)), 8))::BIGINT < 128849018"""


def stratified_station_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 3% of the keyed lines of every key (station) separately."""
    return S.stratified_sample(_qualifying(spark, tables_dir), "key", FRACTION)


def sample_doc_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 3% Bernoulli sample of text lines, all columns kept."""
    return S.bernoulli_sample(read_table(spark, tables_dir, "doc_lines"), FRACTION)


def fixed_size_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1000 uniformly chosen text lines (all of them if fewer)."""
    return S.fixed_size_sample(read_table(spark, tables_dir, "doc_lines"), 1000)
