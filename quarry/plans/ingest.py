"""Loading raw line tables into typed tables with a quarantine for bad lines.

The readings loader parses the input once: the parse result is written to a
staging folder with a ``reason`` column and then split into the accepted table
and the quarantine by two cheap scans of that output, so no line is parsed
twice and none is lost between the two outputs. Targets are written once: a
rerun finds the finished tables (Spark's ``_SUCCESS`` marker) and leaves them
as they are; nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import links as L
from quarry.operators import readings as R
from quarry.sources import storage

READING_COLUMNS = [
    "line_id", "station_id", "obs_date", "element", "value",
    "mflag", "qflag", "sflag", "obs_time", "src_file", "received_at",
]


def ingest_observations(
    spark: SparkSession, obs_lines: DataFrame, table_path: str, quarantine_path: str, staging_path: str
) -> DataFrame:
    """Write accepted readings to ``table_path`` partitioned by ``year`` of
    ``obs_date`` and rejected lines ``(line_id, line, reason)`` to
    ``quarantine_path``; return the accepted readings.

    Accepted: after dropping one trailing carriage return, at least four
    fields, a non-empty station id, a real ``yyyyMMdd`` date and a 32-bit
    integer value. Repeated lines are all kept."""
    parsed = R.parse_lines(obs_lines, drop_cr=True, keep_line=True)
    reason = F.when((F.col("reason") == "ok") & (F.col("station_id") == ""), "no_station").otherwise(F.col("reason"))
    staged_df = parsed.select(*READING_COLUMNS, reason.alias("reason"), "line")
    storage.write_once(spark, staging_path, lambda p: staged_df.write.parquet(p))
    staged = spark.read.parquet(staging_path)
    accepted = staged.where(F.col("reason") == "ok").select(*READING_COLUMNS)
    storage.write_once(
        spark,
        table_path,
        lambda p: accepted.withColumn("year", F.year("obs_date")).write.partitionBy("year").parquet(p),
    )
    rejected = staged.where(F.col("reason") != "ok").select("line_id", "line", "reason")
    storage.write_once(spark, quarantine_path, lambda p: rejected.write.parquet(p))
    return spark.read.parquet(table_path).select(*READING_COLUMNS)


def ingest_page_records(spark: SparkSession, dump: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write ``(line_id, page, html, dump_file)`` for every dump line with a colon
    to ``table_path`` and colon-less lines ``(line_id, line)`` to
    ``quarantine_path``; return the page records."""
    records = L.page_records(dump.select("line_id", "dump_file", "line")).select("line_id", "page", "html", "dump_file")
    storage.write_once(spark, table_path, lambda p: records.write.parquet(p))
    quarantine = L.colonless_lines(dump).select("line_id", "line")
    storage.write_once(spark, quarantine_path, lambda p: quarantine.write.parquet(p))
    return spark.read.parquet(table_path)


def ingest_observations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ``<tables_dir>/obs_lines.parquet`` into tables under the session's
    state folder and return the accepted readings. A finished earlier run over
    the same input is reused; an interrupted one is left aside and redone."""
    from quarry.sources.tables import read_table, table_path

    src = table_path(tables_dir, "obs_lines")
    out = storage.state_dir(spark, "ingest_observations", storage.fingerprint(spark, src))
    done = storage.finished_attempt(spark, out, ("readings", "quarantine"))
    if done:
        return spark.read.parquet(f"{done}/readings").select(*READING_COLUMNS)
    run = storage.new_attempt(out)
    return ingest_observations(
        spark, read_table(spark, tables_dir, "obs_lines"), f"{run}/readings", f"{run}/quarantine", f"{run}/staging"
    )
