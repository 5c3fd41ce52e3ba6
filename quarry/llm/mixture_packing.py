"""Pack token sequences so that every window holds the sources in their target proportions.

Documents are dealt to buckets by a hash, so that each bucket holds a fair share of every source. Within a bucket,
each source has a queue of documents and a credit in tokens. Every window adds to the credits by the sources' shares;
a source with enough credit gives a piece of its next document, and what it could not give stays as credit for later
windows. What a bucket starts with is owed to it by the buckets before: the difference between a source's share and
what those buckets hold of it, known beforehand from the sizes of the texts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoding
from quarry.sources.tables import read_table

#: Text bytes in a bucket on average.
BUCKET_BYTES = 32 << 20
#: Tokens a task holds before it packs some, and the smallest piece a source gives while it has more.
BUFFER_TOKENS, PIECE = 4 << 20, 64
#: Rows that a task turns into Python objects at once, and tokens that it packs before it hands them on.
ROWS, PACKED_TOKENS = 64, 256 << 10

PIECES = "sequence_id long, offset long, start long, length long, doc_tokens long, ids binary"


class _Packer:
    """The queues and credits of one bucket, and the pieces packed so far."""

    def __init__(self, bucket: int, window: int) -> None:
        self.window, self.next_id = window, bucket << 32
        self.queues: dict[str | None, deque] = {}
        self.share: dict[str | None, float] = {}
        self.credit: dict[str | None, float] = {}
        self.held, self.out = 0, []

    def owe(self, source: str | None, share: float, tokens: float) -> None:
        self.queues[source], self.share[source], self.credit[source] = deque(), share, tokens

    def add(self, source: str | None, doc_id: object, ids: np.ndarray) -> None:
        self.queues[source].append([doc_id, ids, 0])
        self.held += len(ids)

    def _give(self, source: str | None, most: int, offset: int) -> int:
        """Move up to ``most`` tokens of one document from the queue's head to the current window."""
        entry = self.queues[source][0]
        doc_id, ids, start = entry
        n = min(most, len(ids) - start)
        self.out.append((self.next_id, offset, start, n, len(ids), ids[start : start + n].tobytes(), doc_id, source))
        self.credit[source] -= n
        self.held -= n
        entry[2] += n
        if entry[2] == len(ids):
            self.queues[source].popleft()
        return n

    def pack(self, leave: int) -> None:
        """Fill windows until at most ``leave`` tokens are held."""
        while self.held > leave:
            waiting = [s for s, queue in self.queues.items() if queue]
            for s in self.share:
                self.credit[s] += self.share[s] * self.window
            offset, size = 0, min(self.window, self.held)
            for s in sorted(waiting, key=self.credit.__getitem__, reverse=True):
                while offset < size and self.queues[s] and self.credit[s] >= PIECE:
                    offset += self._give(s, min(size - offset, int(self.credit[s])), offset)
            while offset < size:  # credits are used up: whoever is owed most, in advance
                s = max((s for s in waiting if self.queues[s]), key=self.credit.__getitem__)
                offset += self._give(s, min(size - offset, PIECE), offset)
            self.next_id += 1


def _pack(path: str, end_id: int, window: int, types: list[pa.DataType]):
    """Rows come by bucket: first what each source is owed, then the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, bucket = encoding(path), None, None

        def packed(leave: int) -> Iterator[pa.RecordBatch]:
            while packer.held > leave:
                packer.pack(max(leave, packer.held - PACKED_TOKENS))
                kinds = [*[pa.int64()] * 5, pa.binary(), *types]
                names = ["sequence_id", "offset", "start", "length", "doc_tokens", "ids", "id", "source"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packer.out, strict=True), kinds, strict=True)], names)
                packer.out = []

        for batch in batches:
            rows = (row for k in range(0, len(batch), ROWS) for row in zip(*(c.to_pylist() for c in batch.slice(k, ROWS).columns), strict=True))
            for row_bucket, source, share, owed, doc_id, text in rows:
                if row_bucket != bucket:
                    if packer:
                        yield from packed(0)
                    bucket, packer = row_bucket, _Packer(row_bucket, window)
                if share is not None:
                    packer.owe(source, share, owed)
                    continue
                ids = encoder.encode_to_numpy(text or "", allowed_special="all")
                packer.add(source, doc_id, np.append(ids, end_id).astype("<u4"))
                if packer.held > BUFFER_TOKENS:
                    yield from packed(BUFFER_TOKENS // 2)
        if packer:
            yield from packed(0)

    return run


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    targets: Mapping[str, float] | None = None,
    end_id: int = 1,
    window: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Every token of every document in exactly one piece: ``(id, source, sequence_id, offset, start, length,
    doc_tokens, ids)``, with ``ids`` as little-endian unsigned 32-bit numbers.

    Each document ends in ``end_id``; a null or empty text is that id alone. Sequences are full but for the last one
    of each bucket. ``targets`` gives sources their shares of a window, as far as their documents last; without it,
    sources count by the size of their texts. A null source is a source of its own. Other columns are ignored, and
    rows may share an id. ``tokenizer_path`` must be readable on every executor.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(4)
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    docs = docs.withColumn("order", F.xxhash64("id", F.crc32(F.encode("text", "UTF-8")))).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    held = docs.groupBy("bucket", "source").agg(F.sum(size).cast("double").alias("bytes")).checkpoint()
    source_total = held.groupBy("source").agg(F.sum("bytes").alias("share"))
    share = F.col("share") / F.lit(float(total or 1))
    if targets is not None:
        given = F.create_map(*(F.lit(x) for pair in targets.items() for x in pair)) if targets else F.lit(None)
        share = F.coalesce(given[F.col("source")] if targets else given, F.lit(0.0)) / F.lit(sum(targets.values()) or 1.0)
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    all_before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_total = held.groupBy("bucket").agg(F.sum("bytes").alias("in_bucket"))
    bucket_total = bucket_total.select("bucket", F.coalesce(F.sum("in_bucket").over(all_before), F.lit(0.0)).alias("earlier"))
    owed = (
        held.withColumn("own", F.coalesce(F.sum("bytes").over(before), F.lit(0.0)))
        .join(source_total.select(F.col("source").alias("_s"), share.alias("share")), F.col("source").eqNullSafe(F.col("_s")))
        .join(bucket_total, "bucket")
        # A text has roughly a token for every four bytes; later windows even out the rest.
        .select("bucket", "source", "share", ((F.col("share") * F.col("earlier") - F.col("own")) / 4).alias("owed"))
    )
    kinds = {f.name: f.dataType for f in docs.schema}
    rows = owed.withColumns({"id": F.lit(None).cast(kinds["id"]), "text": F.lit(None).cast("string"), "order": F.lit(None).cast("long")}).unionByName(
        docs.withColumns({"share": F.lit(None).cast("double"), "owed": F.lit(None).cast("double")})
    )
    columns = ["bucket", "source", "share", "owed", "id", "text"]
    types = [pa.int64() if kinds[c].simpleString() == "bigint" else pa.int32() if kinds[c].simpleString() == "int" else pa.string() for c in ("id", "source")]
    return (
        rows.repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", F.col("share").isNull(), "order", "source")
        .select(columns)
        .mapInArrow(
            _pack(tokenizer_path, end_id, window, types),
            f"{PIECES}, id {kinds['id'].simpleString()}, source {kinds['source'].simpleString()}",
        )
        .withColumnsRenamed({"id": id_column, "source": source_column})
    )


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens mixed by source, with a checksum in place of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_mixture(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
