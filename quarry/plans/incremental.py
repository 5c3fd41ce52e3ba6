"""Per-station TMAX means that grow with the files submitted.

The files that are new are reduced to sums per station in one pass and added to the sums held so far. Every merge writes
the new sums and the names of all merged files as plain Parquet folders; the newest finished pair counts. Submitting a
file again changes nothing, and files can arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import readings as R
from quarry.sources import storage
from quarry.sources.tables import read_table, table_path

SUMS, FILES = "station_id string, n bigint, total bigint, n_rejected bigint", "src_file string"


def _held(spark: SparkSession, table: str, output: str, schema: str) -> DataFrame:
    newest = storage.newest_result(spark, table, ("sums", "files"))
    return spark.read.schema(schema).parquet(f"{newest}/{output}") if newest else spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, table: str) -> DataFrame:
    """``(src_file)``: the files merged so far, those without readings included."""
    return _held(spark, table, "files", FILES)


def merge_files(lines: DataFrame, table: str, element: str = "TMAX") -> bool:
    """Merge the rows ``(src_file, line_id, line)`` of all files that the table does not have yet; False if there are none.

    A file has to be submitted whole. Rows without a file name count as one file with an empty name. A merge that stops
    halfway changes nothing. A table has one writer at a time; earlier results are left to those who may still read them.
    """
    spark = lines.sparkSession
    done = merged_files(spark, table)
    new = lines.withColumn("src_file", F.coalesce("src_file", F.lit(""))).join(done, "src_file", "left_anti")
    if new.isEmpty():
        return False
    sums = R.station_means_with_rejects(new, element).select("station_id", "n", "total", "n_rejected")
    both = sums.unionByName(_held(spark, table, "sums", SUMS)).groupBy("station_id")
    result = storage.next_result(table, len(storage.list_names(spark, table)))
    both.agg(*(F.sum(c).alias(c) for c in ("n", "total", "n_rejected"))).write.parquet(f"{result}/sums")
    done.unionByName(new.select("src_file").distinct()).write.parquet(f"{result}/files")
    return True


def current_means(spark: SparkSession, table: str) -> DataFrame:
    """``(station_id, n, total, avg_value)`` over every merged file."""
    held = _held(spark, table, "sums", SUMS).where(F.col("n") > 0)
    return held.select("station_id", "n", "total", (F.col("total") / F.col("n")).alias("avg_value"))


def incremental_station_means_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the yearly files of ``obs_lines`` that are new and return the means over all merged ones."""
    state = storage.state_dir(
        spark, "station_means_by_file", storage.fingerprint(spark, table_path(tables_dir, "obs_lines"))
    )
    merge_files(read_table(spark, tables_dir, "obs_lines").select("src_file", "line_id", "line"), state)
    return current_means(spark, state)
