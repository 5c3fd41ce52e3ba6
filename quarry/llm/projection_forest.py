"""Nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a sample of bounded size and then sort every vector into one leaf per tree. A query walks all
trees at once: one priority queue holds the open branches of the whole forest, ordered by how far the query lies on
their side of the splits, and gives the leaves to search. Their vectors are compared with the query exactly.

Equal vectors are searched once. Of each distinct vector, as many rows as a result can hold are kept, those of the
smallest ids, so that no number of copies fills a leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Distinct vectors that the trees are fitted on, at most, and of how many of them a leaf holds.
SAMPLE, LEAF = 8192, 64
TREES = 4
#: Vectors or queries compared at once.
BLOCK = 4096


class Forest(NamedTuple):
    """Splits and leaves of all trees. Node k sends a vector to ``low[k]`` or ``high[k]``; a negative number -1-j is leaf j."""

    normals: np.ndarray
    offsets: np.ndarray
    low: np.ndarray
    high: np.ndarray
    roots: list[int]
    leaves: int
    norm: float


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Add a component that gives all vectors one length: the nearest by angle then has the largest inner product."""
    rest = np.sqrt(np.maximum(norm * norm - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def fit(sample: np.ndarray, norm: float, trees: int = TREES, leaf: int = LEAF, seed: int = 7) -> Forest:
    """Split the sample, tree by tree, between pairs of random points until ``leaf`` points at most are together."""
    rng, points = np.random.default_rng(seed), _lifted(sample, norm)
    normals, offsets, low, high, leaves = [], [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) <= leaf:
            leaves += 1
            return -leaves
        a, b = points[rng.choice(rows, (2, 8))].mean(axis=1)
        side = points[rows] @ (a - b)
        middle = float(np.median(side))
        if not (side <= middle).any() or (side <= middle).all():
            leaves += 1
            return -leaves
        node = len(normals)
        scale = float(np.linalg.norm(a - b)) or 1.0
        normals.append((a - b) / scale)
        offsets.append(middle / scale)
        low.append(0), high.append(0)
        low[node], high[node] = grow(rows[side <= middle]), grow(rows[side > middle])
        return node

    roots = [grow(np.arange(len(points))) for _ in range(trees)]
    shape = (len(normals), points.shape[1])
    return Forest(np.array(normals).reshape(shape), np.array(offsets), np.array(low, int), np.array(high, int), roots, leaves, norm)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _leaves_of(forest: Forest):
    """The leaf of each vector in each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _lifted(_matrix(batch["vector"]), forest.norm)
            for root in forest.roots:
                node = np.full(len(points), root)
                while (rows := np.flatnonzero(node >= 0)).size:
                    at = node[rows]
                    side = np.einsum("ij,ij->i", points[rows], forest.normals[at]) > forest.offsets[at]
                    node[rows] = np.where(side, forest.high[at], forest.low[at])
                yield pa.RecordBatch.from_arrays([pa.array(-1 - node, pa.int32()), *batch.columns], ["leaf", *batch.schema.names])

    return run


def _search(forest: Forest, probes: int):
    """The ``probes`` leaves of the whole forest that lie nearest to each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(k, BLOCK) for part in batches for k in range(0, len(part), BLOCK)):
            points = _matrix(batch["vector"])
            margins = points @ forest.normals[:, :-1].T - forest.offsets
            rows, found = [], []
            for row, margin in enumerate(margins):
                queue = [(-np.inf, root) for root in forest.roots]  # the smallest margin on the way, negated
                left = probes
                while queue and left:
                    worst, node = heapq.heappop(queue)
                    if node < 0:
                        rows.append(row)
                        found.append(-1 - node)
                        left -= 1
                        continue
                    side = margin[node]
                    heapq.heappush(queue, (max(worst, side), int(forest.low[node])))
                    heapq.heappush(queue, (max(worst, -side), int(forest.high[node])))
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *taken.columns], ["leaf", *batch.schema.names])

    return run


def _compare(k: int):
    """The ``k`` nearest vectors of a block for each query; equal scores go to the smaller id."""

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(vectors) and len(queries):
            vectors = vectors.sort_by("first_id")
            keys, own = np.asarray(vectors["key"]), np.asarray(queries["key"])
            scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
            for row, score in enumerate(scores):
                best = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
                best = best[np.argsort(-score[best], kind="stable")[:k]]
                for column, values in zip(out, (np.full(len(best), own[row]), keys[best], score[best]), strict=True):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([np.concatenate([np.zeros(0, t), *c]) for c, t in zip(out, kinds, strict=True)], ["key", "other", "score"])

    return run


def nearest(
    vectors: DataFrame, queries: str, k: int = 20, probes: int = 160, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row that fulfils the SQL condition ``queries``, the ``k`` rows found
    with the largest inner product, in double precision, without the row itself.

    Ties go to the smaller id. Vectors that are null, empty, zero or hold null or non-finite components take no part,
    nor do those of another length than the most common one (the longest of equally common ones) or with a null id.
    Rows may repeat. Other columns are ignored.
    """
    usable = f"""size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(vector, x -> x != 0) and id is not null"""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.expr(queries).alias("asks")).where(usable)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    width = common["n"] if common else 0
    rows = rows.where(F.size("vector") == width).withColumn("key", F.xxhash64("vector"))

    copies = rows.select("id", "key", F.row_number().over(Window.partitionBy("key").orderBy("id")).alias("copy"))
    copies = copies.where(F.col("copy") <= k + 1).select(F.col("key").alias("other"), "id")
    distinct = rows.groupBy("key").agg(F.min("id").alias("first_id"), F.max("asks").alias("asks"), F.first("vector").alias("vector")).checkpoint()
    norm = distinct.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)"))).first()[0] or 0.0
    sample = distinct.orderBy(F.xxhash64("key")).select("vector").limit(SAMPLE).collect()
    forest = fit(np.array([r.vector for r in sample], dtype=np.float64).reshape(len(sample), width), float(norm) ** 0.5)

    kind = distinct.schema["vector"].dataType.simpleString()
    id_kind = distinct.schema["first_id"].dataType.simpleString()
    stored = distinct.select("key", "first_id", "vector").mapInArrow(_leaves_of(forest), f"leaf int, key long, first_id {id_kind}, vector {kind}")
    asked = distinct.where("asks").select("key", "vector").mapInArrow(_search(forest, probes), f"leaf int, key long, vector {kind}").checkpoint()
    # Large leaves are cut into blocks on both sides, and each block of queries meets each block of vectors.
    blocks = (
        stored.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("v"))
        .join(asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("q")), "leaf")
    )
    blocks = F.broadcast(blocks)  # a row for each leaf: SAMPLE * TREES at most
    stored = stored.join(blocks, "leaf").select(
        "leaf", F.pmod("key", "v").cast("int").alias("v"), F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("q"), "key", "first_id", "vector"
    )
    asked = asked.join(blocks, "leaf").select(
        "leaf", F.explode(F.sequence(F.lit(0), F.col("v") - 1)).alias("v"), F.pmod("key", "q").cast("int").alias("q"), "key", "vector"
    )
    found = (
        stored.groupBy("leaf", "v", "q")
        .cogroup(asked.groupBy("leaf", "v", "q"))
        .applyInArrow(_compare(k + 1), "key long, other long, score double")
        .groupBy("key", "other")  # found in several trees
        .agg(F.max("score").alias("score"))
        .join(distinct.select(F.col("key").alias("other"), "first_id"), "other")
    )
    best = Window.partitionBy("key").orderBy(F.desc("score"), "first_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "key")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asking.join(found.select("key", "other", "score"), "key")
        .join(copies, "other")
        .where("id != query_id")
        .select("query_id", "id", "score")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def embeddings_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth of the embeddings."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
