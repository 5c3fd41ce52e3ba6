"""Row sampling operators. None of them moves rows to the driver or into one
task: Bernoulli draws are per row, and the fixed-size sample keeps at most
``n`` rows per task before a merge of those candidates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.text import split_keyed


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``. With a seed
    the draw repeats only under the same partitioning of ``df``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_draw(seed: int, id_col: Column | str) -> Column:
    """A uniform 32-bit number per row from the first eight hexadecimal digits of
    ``md5("<seed>:<id>")``; the same for a row under any partitioning."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_sample(df: DataFrame, fraction: float, seed: int, id_col: str) -> DataFrame:
    """Keep rows whose hash draw is below ``floor(fraction * 2^32)``: repeatable
    under any partitioning, and a larger fraction gives a superset."""
    return df.where(hash_draw(seed, id_col) < F.lit(math.floor(fraction * 2**32)))


def sample_copies(lines: DataFrame, fraction: float, seed: int, block: int = 1 << 16) -> DataFrame:
    """``(line, copy)``: a sample of text lines that depends on nothing but their text.

    The copies of each line are numbered from 1, and copy ``i`` is kept by the hash of
    ``<seed>:<i>:<line>``. So neither files nor the order of lines matter, and a larger
    fraction gives a superset. Lines are counted before they are numbered; numbers beyond
    ``block`` are dealt out in blocks, so that no task has to number a very common line alone.
    """
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    common = counted.where(F.col("n") > block).withColumn("block", F.explode(F.expr(f"sequence(0L, (n - 1) div {block})")))
    blocks = counted.where(F.col("n") <= block).withColumn("block", F.lit(0).cast("bigint")).unionByName(common.repartition("line", "block"))
    copies = blocks.select("line", F.explode(F.expr(f"sequence(block * {block} + 1, least(n, (block + 1) * {block}))")).alias("copy"))
    draw = hash_draw(seed, F.concat(F.col("copy").cast("string"), F.lit(":"), F.col("line")))
    return copies.where(draw < F.lit(math.floor(fraction * 2**32)))


def sample_keyed_copies(lines: DataFrame, fraction: float, seed: int) -> DataFrame:
    """``(key, payload, copy)`` of the sampled lines that have text after their first comma."""
    kept = sample_copies(lines.where(F.expr("instr(line, ',') between 1 and length(line) - 1")), fraction, seed)
    return split_keyed(kept, ",").select("key", "payload", "copy")


def stratified_sample(
    df: DataFrame, key: str, fraction: float | Column, seed: int | None = None
) -> DataFrame:
    """Within every value of ``key``, keep each row independently with the
    stratum's probability (``fraction`` may be a column computed per row, for
    example from a join with a table of per-key rates).

    Draws are independent per row, so no stratum is ever gathered in one task:
    a key holding a third of all rows costs no more than any other."""
    rate = fraction if isinstance(fraction, Column) else F.lit(fraction)
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.where(draw < rate)


def fixed_size_sample(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, every subset of that size equally
    likely: each row gets an independent uniform key and the ``n`` smallest
    keys win. Planned as ``TakeOrderedAndProject`` (a per-task top-n, then a
    merge of at most ``n`` rows per task), never as a full sort."""
    draw = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("_draw", draw).orderBy("_draw").limit(n).drop("_draw")
