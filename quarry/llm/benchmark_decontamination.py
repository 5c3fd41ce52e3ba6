"""Find passages of benchmark items in documents by a prefix-filtered containment join.

Every run of ten consecutive words of an item is a window. A document contains a window only if it contains all of
its three-word shingles, so the rarest one is enough to look for. Rarity is counted over all documents. Where a
document has such a shingle, its place fixes where the window would have to start and end; the words there are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import bit_filter
from quarry.llm.shingles import PUNCTUATION, Words, shingle_hashes, words_of
from quarry.sources.tables import read_table

SHINGLE = 3
FILTER_BITS = 22


def _words(block: Words, low: int, high: int) -> list[str]:
    """The lower-cased words from ``low`` to ``high`` of a block."""
    return [block.data[s:e].tobytes().lower().decode("utf-8", "replace") for s, e in zip(block.starts[low:high], block.ends[low:high], strict=True)]


def _windows(length: int):
    """Windows of each item with the hashes of their shingles; ``size`` is the number of words in a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"item": [], "words": [], "size": [], "shingles": []}
            for block in words_of(batch.column(1), PUNCTUATION):
                for k, (low, high) in enumerate(zip(block.first[:-1], block.first[1:], strict=True)):
                    n = min(length, int(high - low))
                    size = min(SHINGLE, n)
                    for start in range(low, high - n + 1) if n else ():
                        out["item"].append(batch.column(0)[block.row + k].as_py())
                        out["words"].append(_words(block, start, start + n))
                        out["size"].append(size)
                        out["shingles"].append(shingle_hashes(block.hashes[start : start + n], size).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out["item"], batch.column(0).type),
                    pa.array(out["words"], pa.list_(pa.string())),
                    pa.array(out["size"], pa.int32()),
                    pa.array(out["shingles"], pa.list_(pa.int64())),
                ],
                names=list(out),
            )

    return run


def _found(block: Words, sizes: list[int], wanted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shingle size, the places in the block whose shingle passes the filter, and their hashes."""
    row = np.repeat(np.arange(len(block.first) - 1), np.diff(block.first))
    for size in sizes:
        hashes = shingle_hashes(block.hashes, size)
        at = np.flatnonzero(wanted[hashes >> np.uint64(64 - FILTER_BITS)])
        at = at[row[at] == row[at + size - 1]]
        yield size, at, hashes[at].view(np.int64)


def _counts(sizes: list[int], wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [h for block in words_of(batch.column(0), PUNCTUATION) for _, _, h in _found(block, sizes, wanted)]
            hashes, counts = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"shingle": hashes, "n": counts.astype(np.int64)})

    return run


def _hits(length: int, sizes: list[int], wanted: np.ndarray):
    """Each document's word count and the places of wanted shingles, with the words that a window there could span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("words", pa.list_(pa.string()))]))
        for batch in batches:
            counts: list[int] = []
            hits: list[list[dict]] = [[] for _ in range(len(batch))]
            for block in words_of(batch.column(1), PUNCTUATION):
                counts.extend(np.diff(block.first).tolist())
                for size, at, hashes in _found(block, sizes, wanted):
                    rows = np.searchsorted(block.first, at, side="right") - 1
                    for place, row, shingle in zip(at.tolist(), rows.tolist(), hashes.tolist(), strict=True):
                        first, end = int(block.first[row]), int(block.first[row + 1])
                        low, high = max(first, place + size - length), min(end, place + length)
                        hits[block.row + row].append(
                            {"shingle": shingle, "at": place - first, "before": place - low, "words": _words(block, low, high)}
                        )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(hits, kind)], names=["id", "n_words", "hits"]
            )

    return run


def contained_windows(
    docs: DataFrame,
    items: DataFrame,
    *,
    length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(id, n_words, spans, items)``, one row per row of ``docs``: where windows of items occur, and of which items.

    ``spans`` holds ``(start, length)`` in words, sorted; ``items`` the distinct item ids as sorted strings. An item of
    fewer than ``length`` words is one window; null and wordless texts have none. A-Z count as a-z, and words are runs
    of ASCII letters, digits and any other characters beyond ASCII. The passages of an item with a null id count, but
    it has no entry in ``items``. Rows may repeat; other columns are ignored.
    """
    item_type = items.schema[item_column].dataType.simpleString()
    windows = (
        items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
        .mapInArrow(_windows(length), f"item {item_type}, words array<string>, size int, shingles array<long>")
        .distinct()
        .checkpoint()
    )
    sizes = sorted(size for (size,) in windows.select("size").distinct().collect())  # 1 to SHINGLE
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)

    parts = windows.select("words", F.posexplode("shingles").alias("offset", "shingle")).distinct()
    counts = texts.select("text").mapInArrow(_counts(sizes, bit_filter(parts.select(place), FILTER_BITS)), "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = (  # a shingle without a count occurs nowhere, and neither does its window
        parts.join(counts, "shingle", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rare"))
        .where("rare.n > 0")
        .select(F.col("words").alias("window"), "rare.shingle", "rare.offset")
        .checkpoint()
    )
    found = texts.mapInArrow(
        _hits(length, sizes, bit_filter(rarest.select(place), FILTER_BITS)),
        f"id {id_type}, n_words long, hits array<struct<shingle: long, at: int, before: int, words: array<string>>>",
    )
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # ids may repeat, rows do not
    matches = (
        found.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.*")
        .join(rarest, "shingle")
        .where("before >= offset and before - offset + size(window) <= size(words)")
        .where("slice(words, before - offset + 1, size(window)) = window")
        .select("row", (F.col("at") - F.col("offset")).alias("start"), F.size("window").alias("length"), "window")
    )
    matches = matches.join(windows.select(F.col("words").alias("window"), "item"), "window")
    per_row = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    return (
        found.select("row", "id", "n_words")
        .join(per_row, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, length: int>>)")).alias("spans"),
            F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        )
    )


#: Words covered by sorted spans, each word once.
COVERED = """aggregate(spans, struct(0L as upto, 0L as n),
    (a, s) -> struct(greatest(a.upto, cast(s.start + s.length as long)) as upto,
                     a.n + greatest(0L, s.start + s.length - greatest(a.upto, cast(s.start as long))) as n),
    a -> a.n)"""


def documents_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and a digest of the items' ids."""
    found = contained_windows(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.expr(COVERED).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
