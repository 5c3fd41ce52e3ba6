"""Token ids of a corpus in compact binary files.

Ids are replaced by their rank among all ids of the corpus, the most frequent first, and a rank takes as many bytes as it
needs: mostly one. How many stands apart, in control bytes of four ids each, so that numpy can read a whole document with
table lookups and no loop over its ids. ``vocabulary`` beside the files gives the id of each rank.

A file is a series of records in ascending order of document ids, and files follow each other by the number in their
names. A record is ``HEADER`` (whether there is a document id, that id, the number of token ids, the bytes of their ranks), the
control bytes (two bits for each id, the lowest first: the bytes of its rank less one), the ranks in little-endian order,
and a line feed.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoding
from quarry.sources.storage import remove_own, state_root
from quarry.sources.tables import read_table

HEADER = "<?qQQ"
#: By control byte: the bytes of each of its four ranks. By the bytes of a rank: the bits that belong to it.
RANK_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
RANK_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the bytes of unsigned 32-bit ``ranks``."""
    sizes = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    fours[: len(ranks)] = sizes - 1
    control = fours.reshape(-1, 4) @ np.array([1, 4, 16, 64], dtype=np.uint8)
    wide = np.dtype("<u2" if sizes.max(initial=1) <= 2 else "<u4")
    each = ranks.astype(wide).view(np.uint8).reshape(-1, wide.itemsize)
    return control.tobytes(), each[np.arange(wide.itemsize) < sizes[:, None]].tobytes()


def unpack_ranks(control: np.ndarray, ranks: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks from arrays of their bytes."""
    sizes = RANK_BYTES[control].reshape(-1)[:n]
    first = np.cumsum(sizes) - sizes
    padded = np.append(ranks, np.zeros(4, dtype=np.uint8))
    from_each_byte = np.ndarray(len(ranks) + 1, dtype="<u4", buffer=padded, strides=(1,))
    return from_each_byte[first] & RANK_BITS[sizes]


def _id_type(path: str, end_id: int) -> str:
    """The narrowest type that holds every id of the tokenizer."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    return "<u2" if max(end_id, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])) < 1 << 16 else "<u4"


def _encode(path: str, end_id: int, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k in range(0, len(texts), 500):
                ids = [np.append(encoder.encode_to_numpy(t or "", allowed_special="all"), end_id).astype(id_type).tobytes() for t in texts[k : k + 500]]
                yield batch.slice(k, 500).drop_columns(["text"]).append_column("ids", pa.array(ids, pa.binary()))

    return run


def _count(id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            joined = b"".join(batch.column("ids").to_pylist())
            more = np.bincount(np.frombuffer(joined, dtype=id_type), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        (seen,) = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    return run


def _records(ranks, id_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = ranks.value
        for batch in batches:
            records = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                packed = rank_of[np.frombuffer(ids.as_buffer(), dtype=id_type)]
                control, data = pack_ranks(packed)
                records.append(struct.pack(HEADER, doc_id is not None, doc_id or 0, len(packed), len(data)) + control + data)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    return run


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, *, end_id: int = 2, tokens_per_file: int = 16 << 20, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the token ids of every text, each followed by ``end_id``, into the new folder ``folder``.

    Document ids are whole numbers; rows without one come first, and rows may share one. A null or empty text has the end
    id alone. Other columns are ignored. Texts are encoded once: their ids are kept in the shared checkpoint folder until
    their frequencies are known. ``tokenizer_path`` must be readable on every executor.
    """
    spark = docs.sparkSession
    staged = f"{state_root(spark)}/token-ids-{uuid.uuid4().hex}"
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    id_type = _id_type(tokenizer_path, end_id)
    rows.mapInArrow(_encode(tokenizer_path, end_id, id_type), "doc_id long, row long, ids binary").write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)
    counts = encoded.select("ids").mapInArrow(_count(id_type), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # No more rows than the tokenizer has ids.
    vocabulary = counts.orderBy(F.desc("n"), "id").toPandas()
    vocabulary.insert(0, "rank", np.arange(len(vocabulary), dtype=np.int64))
    spark.createDataFrame(vocabulary, "rank long, id long, n long").coalesce(1).write.parquet(f"{folder}/vocabulary")
    rank_of = np.zeros(int(vocabulary["id"].max()) + 1 if len(vocabulary) else 0, dtype=np.uint32)
    rank_of[vocabulary["id"]] = vocabulary["rank"]
    files = 1 + int(vocabulary["n"].sum()) // tokens_per_file
    by_id = [F.col("doc_id").asc_nulls_first(), "row"]
    in_order = encoded.repartitionByRange(files, *by_id).sortWithinPartitions(*by_id).select("doc_id", "ids")
    records = in_order.mapInArrow(_records(spark.sparkContext.broadcast(rank_of), id_type), "record binary")
    # The text writer puts a string's bytes into the file as they are.
    records.select(F.col("record").cast("string")).write.text(f"{folder}/tokens", lineSep="\n")
    remove_own(spark, staged)


def _headers(content: memoryview) -> Iterator[tuple[int | None, int, int, int]]:
    """For each record in a file: the document's id, where its control bytes start, its number of ids and the bytes of their ranks."""
    at = 0
    while at < len(content):
        known, doc_id, n, size = struct.unpack_from(HEADER, content, at)
        at += struct.calcsize(HEADER)
        yield doc_id if known else None, at, n, size
        at += -(-n // 4) + size + 1


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = [sum(n for _, _, n, _ in _headers(memoryview(c.as_buffer()))) for c in batch.column("content")]
        yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(totals, pa.int64())], ["part", "total"])


def _decode(ids):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_of, names = ids.value, ["part", "doc_id", "before", "n_tokens", "ids"]
        kinds = [*[pa.int64()] * 4, pa.binary()]
        for batch in batches:
            for part, content in zip(batch.column("part").to_pylist(), batch.column("content"), strict=True):
                bytes_, before, out = np.frombuffer(content.as_buffer(), dtype=np.uint8), 0, []
                for doc_id, at, n, size in _headers(memoryview(bytes_)):
                    data = at + -(-n // 4)
                    found = id_of[unpack_ranks(bytes_[at:data], bytes_[data : data + size], n)]
                    out.append((part, doc_id, before, n, found.tobytes()))
                    before += n
                    if len(out) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for every document in ``folder``; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").select("rank", "id").toPandas()
    id_of = np.zeros(len(vocabulary), dtype="<u4")
    id_of[vocabulary["rank"]] = vocabulary["id"]
    files = spark.read.format("binaryFile").load(f"{folder}/tokens")
    files = files.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("part"), "content")
    totals = files.mapInArrow(_total, "part long, total long")  # a row for each file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    docs = files.mapInArrow(_decode(spark.sparkContext.broadcast(id_of)), "part long, doc_id long, before long, n_tokens long, ids binary")
    return docs.join(F.broadcast(totals), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def documents_as_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give a checksum in place of each document's ids."""
    folder = f"{state_root(spark)}/token-files-{uuid.uuid4().hex}"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), path, folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
