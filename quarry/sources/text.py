"""Line-oriented text sources and sinks.

* :func:`read_lines` scans a text file, folder or glob, one row per line.
* :func:`split_keyed` / :func:`read_keyed_lines` split lines at the first
  delimiter into ``key`` and ``payload``.
* :func:`write_tuples` writes rows as unescaped ``(a,b,...)`` text into a new
  folder of part files, the output format of the classic RDD jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class MalformedInputError(ValueError):
    """Raised in strict mode when an input line cannot be read."""


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str | None = "\n") -> DataFrame:
    """One row ``(line)`` per line of every file under ``path``.

    Only ``\\n`` ends a line (``lineSep``), so a carriage return or any other
    character stays inside the line exactly as written. With ``line_sep=None`` a
    carriage return, alone or before ``\\n``, ends a line too. Compressed files are
    decompressed by the Hadoop codecs and large files are split across tasks.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def split_keyed(df: DataFrame, sep: str, line_col: str = "line") -> DataFrame:
    """Add ``key`` (text before the first ``sep``) and ``payload`` (text after it,
    without the separator) and ``has_sep``. Lines without the separator get null
    key and payload. Both parts are kept byte for byte."""
    line = F.col(line_col)
    pos = F.instr(line, sep)
    has = pos > 0
    return df.select(
        "*",
        has.alias("has_sep"),
        F.when(has, F.substring_index(line, sep, 1)).alias("key"),
        F.when(has, F.expr(f"substr({line_col}, instr({line_col}, '{sep}') + {len(sep)})")).alias("payload"),
    )


def read_keyed_lines(spark: SparkSession, path: str, sep: str, strict: bool = True, seen: Observation | None = None) -> DataFrame:
    """Read ``key<sep>payload`` lines. With ``strict`` a line without the separator
    fails the job (as the classic job did); otherwise such lines are dropped. ``seen``
    gets the numbers of lines with and without it, ``kept`` and ``rejected``."""
    df = split_keyed(read_lines(spark, path), sep)
    if seen:
        df = df.observe(seen, F.count_if("has_sep").alias("kept"), F.count_if(~F.col("has_sep")).alias("rejected"))
    if strict:
        df = df.withColumn(
            "has_sep",
            F.when(F.col("has_sep"), F.col("has_sep")).otherwise(
                F.raise_error(F.concat(F.lit("line without separator: "), F.col("line")))
            ),
        )
    return df.where("has_sep").select("key", "payload")


def tuple_text(*cols: Column | str) -> Column:
    """``(a,b,...)`` with the fields' text joined by commas, unescaped; a null
    field is written as ``null`` (``concat_ws`` alone would skip it)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_lines(df: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row into a folder of part files. The default mode
    refuses an existing folder."""
    df.select(F.col(col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def write_tuples(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every row as ``(c1,c2,...)`` text into a new folder of part files."""
    write_lines(df.select(tuple_text(*df.columns).alias("line")), path, mode=mode)
