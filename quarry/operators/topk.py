"""Top-k operators that never sort a whole table or a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], pos_col: str | None = "pos") -> DataFrame:
    """The first ``k`` rows by ``order``. ``orderBy().limit()`` is planned as
    ``TakeOrderedAndProject``: every task keeps its own k best rows and only
    those are merged, so no full sort or full shuffle happens. With
    ``pos_col`` the rows are numbered 1..k (over at most k rows)."""
    top = df.orderBy(*order).limit(k)
    if pos_col is None:
        return top
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(pos_col), *df.columns)


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[Column], k: int, pos_col: str = "pos", salt_buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1.

    A group may be large (every station-day of a year), so the selection runs in
    two rounds: first per ``(group, salt)`` where the salt is a hash bucket of
    the whole row, which splits a large group over ``salt_buckets`` tasks and
    keeps at most ``k`` rows of each bucket; then per group over at most
    ``k * salt_buckets`` survivors. Both windows also get Spark's
    window-group-limit, which trims rows before each shuffle.
    """
    salt = (F.abs(F.xxhash64(*df.columns)) % salt_buckets).alias("_salt")
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    first = df.select("*", salt).withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*groups).orderBy(*order)
    second = first.drop("_salt", "_r1").withColumn(pos_col, F.row_number().over(w2)).where(F.col(pos_col) <= k)
    return second.withColumn(pos_col, F.col(pos_col).cast("int"))
