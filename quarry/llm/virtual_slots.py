"""Deal records to shards through a fixed number of virtual slots.

A record's slot depends on its id alone, and a small table with versions says which shard holds which slot. Adding a
shard or evening out loads edits that table, so only the records of the slots that moved change places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources import storage
from quarry.sources.tables import read_table

SLOTS = 1 << 14
#: Numbering splits each slot into lanes by content, for the case that very many rows share one id.
LANES = 8


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_map(spark: SparkSession, shards: int, version: int = 1) -> DataFrame:
    """``(version, slot, shard)`` for ``shards`` shards, dealt evenly and the same in every run.

    With one shard more, a slot keeps its shard or goes to the new one: the k-th shard, when it came, took every k-th
    slot by a hash of both.
    """
    last = F.array_max(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: F.pmod(F.xxhash64("slot", k), k + 1) == 0))
    return spark.range(SLOTS).select(F.lit(version).alias("version"), F.col("id").cast("int").alias("slot")).withColumn("shard", last)


def slot_loads(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(slot, n_rows, bytes)``: what each slot holds; a record counts its text's UTF-8 bytes and eight more."""
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8
    return docs.groupBy(slot_of(F.col(id_column)).alias("slot")).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(size).alias("bytes"))


def rebalanced(current: DataFrame, loads: DataFrame) -> DataFrame:
    """The next version of the map: shards above the mean load give their smallest slots to those below it.

    Only slots that must move do. All tables here have a row for each slot or shard at most.
    """
    loaded = current.join(loads.select("slot", "bytes"), "slot", "left").na.fill(0, ["bytes"])
    shards = loaded.groupBy("shard").agg(F.sum("bytes").alias("held"))
    mean = F.lit(float(shards.agg(F.avg("held")).first()[0] or 0))
    by_size = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    placed = loaded.withColumn("upto", F.sum("bytes").over(by_size)).withColumn("moves", (F.col("upto") > mean) & (F.col("bytes") > 0))
    # Lay the moving slots and the free space of the other shards side by side; a slot goes where its middle falls.
    line = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    moving = placed.where("moves").select("slot", "bytes", F.col("slot").alias("key"))
    moving = moving.select("slot", (F.coalesce(F.sum("bytes").over(line), F.lit(0)) + F.col("bytes") / 2).alias("at"))
    kept = placed.groupBy("shard").agg(F.sum(F.when(F.col("moves"), 0).otherwise(F.col("bytes"))).alias("kept"))
    space = kept.select(F.col("shard").alias("target"), F.col("shard").alias("key"), (mean - F.col("kept")).alias("free")).where("free > 0")
    space = space.select("target", F.coalesce(F.sum("free").over(line), F.lit(0.0)).alias("at"))
    both = moving.select("slot", F.lit(None).cast("int").alias("target"), "at").unionByName(space.select(F.lit(None).cast("int").alias("slot"), "target", "at"))
    found = both.withColumn("to", F.last("target", ignorenulls=True).over(Window.orderBy("at", F.col("slot").isNotNull())))
    moves = found.where("slot is not null").select("slot", "to")
    return current.join(moves, "slot", "left").select((F.col("version") + 1).alias("version"), "slot", F.coalesce("to", "shard").alias("shard"))


def save_map(slots: DataFrame, folder: str) -> None:
    """Add a version of the map to those stored in ``folder``, which the caller names; none is replaced."""
    slots.coalesce(1).write.mode("append").parquet(folder)


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the latest by default."""
    stored = spark.read.parquet(folder)
    return stored.where(F.col("version") == (version if version is not None else stored.agg(F.max("version")).first()[0]))


def assign(docs: DataFrame, slots: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, size, text_crc32, virtual_slot, shard, place)`` for every row of ``docs``.

    ``place`` numbers the rows of a shard from 0 without gaps, in the order of virtual slots. Rows with one id, null
    included, share a slot. A null text has no bytes and the checksum of an empty one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col(id_column)).alias("virtual_slot"),
    )
    rows = rows.withColumn("lane", F.col("text_crc32") % LANES).checkpoint()
    order = Window.partitionBy("shard").orderBy("virtual_slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("virtual_slot", "lane")
        .agg(F.count(F.lit(1)).alias("held"))
        .join(slots.select(F.col("slot").alias("virtual_slot"), "shard"), "virtual_slot")
        .withColumn("start", F.coalesce(F.sum("held").over(order), F.lit(0)))
        .drop("held")
    )
    own = F.row_number().over(Window.partitionBy("virtual_slot", "lane").orderBy("id", "text_crc32", "size")).cast("long")
    return (
        rows.withColumn("own", own)
        .join(starts, ["virtual_slot", "lane"])
        .select(F.col("id").alias(id_column), "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("own") - 1).alias("place"))
    )


def balanced_map(loads: DataFrame, folder: str, shards: int, tolerance: float = 0.001, edits: int = 6) -> DataFrame:
    """The latest map in ``folder``, edited until no shard holds over ``tolerance`` more than the mean.

    A folder without a map gets an even one for ``shards`` shards first; a stored map keeps its number of shards. Every edit
    is stored as a new version. After ``edits`` of them the map stays as it is: a slot is never split, so very few or very
    uneven records can leave a larger difference.
    """
    spark = loads.sparkSession
    if not storage.exists(spark, f"{folder}/_SUCCESS"):
        save_map(slot_map(spark, shards), folder)
    for _ in range(edits):
        current = load_map(spark, folder)
        held = current.join(loads, "slot", "left").groupBy("shard").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("held"))
        most, mean = held.agg(F.max("held"), F.avg("held")).first()
        if most <= (1 + tolerance) * mean:
            break
        save_map(rebalanced(current, loads), folder)
    return load_map(spark, folder)


def documents_sharded(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, where the shards hold nearly the same number of bytes."""
    docs = read_table(spark, tables_dir, "documents")
    slots = balanced_map(slot_loads(docs).checkpoint(), storage.new_attempt(f"{storage.state_root(spark)}/slot-maps"), shards)
    return assign(docs, slots).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
