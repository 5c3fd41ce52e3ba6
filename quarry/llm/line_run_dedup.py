"""Delete later copies of repeated runs of lines, found by prefix doubling.

Every line gets a name by its text. Each round names the stretches of twice as many lines by the names of their two
halves, so that after k rounds equal names mean equal stretches of 2**k lines. Such a group of positions is what a
suffix array of the corpus holds next to each other with a common prefix of that length. Only positions whose stretch
occurs again go into the next round. Two overlapping stretches of 2**k lines name a run of any length in between.

A maximal repeated run that is long enough is the union of the shortest runs in it that are long enough, one from each
of its lines on and one up to each of its lines. So only those are named and compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def _repeated(stretches: DataFrame) -> DataFrame:
    """Stretches whose name occurs again, with ``later``: whether an equal one stands before."""
    place = F.struct("id", "text_key", "at")
    groups = stretches.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1")
    return stretches.join(groups.drop("n"), "name").withColumn("later", ~place.eqNullSafe(F.col("first"))).drop("first")


def _with_shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """``lines`` with ``upto``, the end of the shortest run of ``min_chars`` characters from a line on, and ``since``, the
    start of the shortest one that ends with it; null where the text is too short for one."""
    document = Window.partitionBy("id", "text_key")
    ends = F.sum("chars").over(document.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("ends", ends).withColumn("starts", F.col("ends") - F.col("chars"))
    # Places rise with the characters before them, so the lines up to a sum of characters are counted, not searched.
    upto = F.count(F.lit(1)).over(document.orderBy("starts").rangeBetween(Window.unboundedPreceding, min_chars - 1))
    since = F.count(F.lit(1)).over(document.orderBy("ends").rangeBetween(Window.unboundedPreceding, -min_chars))
    enough = F.max("ends").over(document) - F.col("starts") >= min_chars
    return lines.select(
        "id", "text_key", "at", "name",
        F.when(enough, F.greatest(upto, F.col("at") + 1)).cast("int").alias("upto"),
        F.when(F.col("ends") >= min_chars, F.least(since, "at")).cast("int").alias("since"),
    )


def _named(runs: DataFrame, level: DataFrame, size: int) -> DataFrame:
    """Runs of ``size`` lines or more, but less than twice as many, by the names of their first and last ``size`` lines."""
    for side, at in (("head", F.col("at")), ("tail", F.col("upto") - size)):
        names = level.select(F.struct("id", "text_key", "at").alias("place"), F.col("name").alias(side))
        runs = runs.join(names, F.struct("id", "text_key", at.alias("at")).eqNullSafe(F.col("place"))).drop("place")
    return runs.withColumn("name", F.xxhash64("head", "tail", F.col("upto") - F.col("at"))).drop("head", "tail")


def repeated_line_runs(docs: DataFrame, min_chars: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, text_key, removed)``: the sorted line numbers, from 0, that repeat an earlier run of lines.

    A line is listed if it lies in a run of lines, of ``min_chars`` characters or more together, that also stands
    earlier: in a document of smaller id, or further up. The first copy of a line is never listed. ``text_key`` is the
    hash of the text; rows equal in id and text count as one document.
    """
    text, key = F.col(text_column), F.xxhash64(text_column)
    texts = docs.select(F.col(id_column).alias("id"), key.alias("text_key"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = texts.select("id", "text_key", "at", F.xxhash64("line").alias("name"), F.length("line").alias("chars"))
    lines = lines.repartition("id", "text_key").distinct()
    level = singles = _repeated(_with_shortest_runs(lines, min_chars)).checkpoint()
    # Every line of a repeated run is repeated, so the runs to compare are among those of repeated lines.
    runs = level.select("id", "text_key", "at", "upto").unionByName(level.select("id", "text_key", F.col("since").alias("at"), (F.col("at") + 1).alias("upto")))
    runs = runs.where("upto - at > 1").distinct().checkpoint()
    longest = runs.agg(F.max(F.col("upto") - F.col("at"))).first()[0] or 1
    in_document = Window.partitionBy("id", "text_key").orderBy("at")
    size, covers = 1, [singles.where("later and upto = at + 1").select("id", "text_key", "at", "upto")]
    while 2 * size <= longest:
        nexts = level.select("id", "text_key", "at", "name", *(F.lead(c, size).over(in_document).alias(f"next_{c}") for c in ("at", "name")))
        doubled = nexts.where(F.col("next_at") == F.col("at") + size).select("id", "text_key", "at", F.xxhash64("name", "next_name").alias("name"))
        level, size = _repeated(doubled).checkpoint(), size * 2
        named = _named(runs.where(f"upto - at >= {size} and upto - at < {2 * size}"), level, size)
        covers.append(_repeated(named).where("later").select("id", "text_key", "at", "upto"))
    reach = reduce(DataFrame.unionByName, covers, singles.select("id", "text_key", "at", F.col("at").alias("upto")))
    reach = reach.groupBy("id", "text_key", "at").agg(F.max("upto").alias("upto"))
    covered = F.max("upto").over(in_document.rowsBetween(Window.unboundedPreceding, 0)) > F.col("at")
    return reach.withColumn("covered", covered).where("covered").groupBy("id", "text_key").agg(F.sort_array(F.collect_list("at")).alias("removed"))


def _kept_lines(lines: Column, removed: Column) -> Column:
    """The lines between the removed ones, joined again."""
    edges = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))
    gaps = F.transform(F.slice(edges, 1, F.size(removed) + 1), lambda start, k: F.slice(lines, start + 2, F.get(edges, k + 1) - start - 1))
    return F.concat_ws("\n", F.flatten(gaps))


def without_repeated_runs(docs: DataFrame, min_chars: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and two columns more: ``n_lines`` and ``n_removed``.

    See :func:`repeated_line_runs` for what counts. A null text stays null and has no lines; an empty text is one empty
    line. Columns of ``docs`` named like the two new ones are replaced.
    """
    removed = repeated_line_runs(docs, min_chars, id_column, text_column).select(F.struct("id", "text_key").alias("_of"), F.col("removed").alias("_removed"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.struct(F.col(id_column), F.xxhash64(text_column)).alias("_key"))
    joined = rows.join(removed, F.col("_key").eqNullSafe(F.col("_of")), "left")
    return joined.select("_row.*", "_removed").select(
        *(F.col(c) for c in docs.columns if c not in (text_column, "n_lines", "n_removed")),
        F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(_kept_lines(F.split(text_column, "\n"), F.col("_removed"))).alias(text_column),
        F.when(F.col(text_column).isNull(), 0).otherwise(F.size(F.split(text_column, "\n"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return without_repeated_runs(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")
