"""PageRank over an adjacency table, as resumable rounds of DataFrame plans.

Layout of one graph (an attempt folder in the shared checkpoint area, see :func:`prepare`):

* ``adjacency``: ``(page, outlinks)``, so that the input is parsed once for all rules;
* ``vertices``: ``(vid, page, dangling)``, one row per vertex with a
  dense 64-bit id (see :mod:`quarry.operators.vertex_ids`);
* ``edges``: ``(src, dst, w)`` over ids, with ``w`` the share of
  ``src``'s rank sent to ``dst`` (an entry repeated k times gives
  ``k / out(src)``);
* ``ranks-<rule>/round-<k>-<id>``: ``(vid, rank, dangling)`` after round ``k``. Rounds
  lie beside the ids that they use, so rounds of different numberings never mix.

A folder counts only once Spark's committer has written its ``_SUCCESS`` marker,
so a run stopped at any point restarts from the last finished round and gives
the same ranks. Each round reads the previous ranks from storage, which cuts
the lineage (one round's plan never grows with the number of rounds).

Per round there is one join of the edge table with the previous ranks (the
edges are hash-partitioned on ``src`` once per run and kept in that layout, so
only the vertex-sized rank table moves), one aggregation by ``dst`` whose
map-side partial sums absorb hub pages, and one join of the sums with the
vertex table. These are merge joins: a broadcast would pass the ranks through
Spark's driver in every round. The dangling mass is a scalar computed from the rank table.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.vertex_ids import index_vertices, indexed_entries
from quarry.sources import storage

TELEPORT = 0.85  # probability of a random jump in the classic job
ITERATIONS = 10


@dataclass(frozen=True)
class RankRule:
    """``r'(v) = jump(v) + (1 - teleport) * (inflow(v) + share(v) * D)``.

    ``mode``: ``uniform`` jumps to every vertex (``jump = teleport / N``,
    ``share = 1 / N``); ``personal`` jumps to ``source`` only (``jump = teleport``
    and ``share = 1`` at the source, 0 elsewhere); ``compat`` is the classic
    code as it behaves: no dangling mass, and only vertices that received a
    contribution stay ranked, at ``teleport / N + (1 - teleport) * inflow``.
    """

    teleport: float = TELEPORT
    mode: str = "uniform"
    source: str | None = None


def _ok(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS")


def prepare(spark: SparkSession, adjacency: DataFrame, state: str) -> str:
    """The folder under ``state`` with the stored graph; writes it if no finished one is there."""
    outputs = ("adjacency", "vertices", "edges")
    done = storage.finished_attempt(spark, state, outputs)
    if done:
        return done
    path = storage.new_attempt(state)
    adjacency.write.parquet(f"{path}/adjacency")
    stored = spark.read.parquet(f"{path}/adjacency")
    index_vertices(stored).write.parquet(f"{path}/vertices")
    entries = indexed_entries(stored, spark.read.parquet(f"{path}/vertices"))
    entries.select("src", "dst", (F.col("k") / F.col("out")).alias("w")).write.parquet(f"{path}/edges")
    return path


class RankRun:
    """One resumable PageRank computation stored under ``state``."""

    def __init__(self, spark: SparkSession, adjacency: DataFrame, state: str, rule: RankRule):
        self.spark, self.rule = spark, rule
        self.prep = prepare(spark, adjacency, state.rstrip("/"))
        self.rounds = f"{self.prep}/ranks-{hashlib.sha1(repr(rule).encode()).hexdigest()[:12]}"
        stored = spark.read.parquet(f"{self.prep}/vertices")
        self.names = stored.select("vid", "page")
        # Edges laid out and sorted by source, and vertices by id. While rounds run they are kept
        # (recomputable from storage if an executor is lost): per round only
        # the rank table and the summed inflow move.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.vertices = stored.select("vid", "dangling").repartition(parts, "vid").sortWithinPartitions("vid")
        self.edges = spark.read.parquet(f"{self.prep}/edges").repartition(parts, "src").sortWithinPartitions("src")
        self.n = stored.count()
        self.source = None
        if rule.mode == "personal":
            hit = self.names.where(F.col("page") == F.lit(rule.source)).select("vid").collect()
            self.source = hit[0][0] if hit else -1

    def _finished(self) -> dict[int, str]:
        """Round number and folder of every finished round."""
        done: dict[int, str] = {}
        for name in storage.list_names(self.spark, self.rounds):
            path = f"{self.rounds}/{name}"
            if _ok(self.spark, path):
                done.setdefault(int(name.split("-")[1]), path)
        return done

    def _named(self, ranks: DataFrame) -> DataFrame:
        return ranks.join(self.names.hint("merge"), "vid").select("page", "rank")

    # -- rounds --------------------------------------------------------------
    def _initial(self) -> DataFrame:
        if self.rule.mode == "personal":
            start = F.when(F.col("vid") == F.lit(self.source), 1.0).otherwise(0.0)
        else:
            start = F.lit(1.0 / self.n)
        return self.vertices.select("vid", start.alias("rank"), "dangling")

    def _step(self, ranks: DataFrame) -> DataFrame:
        a = self.rule.teleport
        r = ranks.select(F.col("vid").alias("src"), "rank")
        inflow = (
            self.edges.join(r.hint("merge"), "src")
            .groupBy(F.col("dst").alias("vid"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        if self.rule.mode == "compat":
            return inflow.join(self.vertices.hint("merge"), "vid").select(
                "vid", (F.lit(a / self.n) + F.lit(1 - a) * F.col("inflow")).alias("rank"), "dangling"
            )
        # Dangling mass as a scalar subquery of this round's plan (no driver trip).
        mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        received = F.coalesce(F.col("inflow"), F.lit(0.0))
        if self.rule.mode == "personal":
            at_source = F.col("vid") == F.lit(self.source)
            jump: Column = F.when(at_source, F.lit(a)).otherwise(F.lit(0.0))
            spread: Column = F.when(at_source, mass).otherwise(F.lit(0.0))
        else:
            jump, spread = F.lit(a / self.n), mass / F.lit(float(self.n))
        return self.vertices.join(inflow.hint("merge"), "vid", "left").select(
            "vid", (jump + F.lit(1 - a) * (received + spread)).alias("rank"), "dangling"
        )

    def _write_round(self, k: int, df: DataFrame) -> str:
        path = f"{self.rounds}/round-{k:05d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return path

    def run(self, iterations: int | None, tolerance: float | None = None, max_rounds: int = 100) -> tuple[DataFrame, int]:
        """Ranks after ``iterations`` rounds, or, with ``tolerance``, after the
        first round whose summed absolute change is below it (at most
        ``max_rounds``). Returns ``(ranks, rounds)``.

        Finished rounds are reused, so runs of the same rule with different
        round counts share their work, and a stopped run continues from its
        last finished round."""
        if self.n == 0:
            return self.names.select("page", F.lit(0.0).alias("rank")), 0
        done = self._finished()
        limit = iterations if iterations is not None else max_rounds
        if tolerance is None:
            if limit in done:
                return self._named(self.spark.read.parquet(done[limit])), limit
            k = max([r for r in done if r < limit], default=0)
        else:
            k = 0
        self.vertices.persist(StorageLevel.MEMORY_AND_DISK)
        self.edges.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            current = self.spark.read.parquet(done[k]) if k else self._initial()
            while k < limit:
                path = done.get(k + 1) or self._write_round(k + 1, self._step(current))
                nxt = self.spark.read.parquet(path)
                k += 1
                if tolerance is not None and self._change(path, current, nxt) < tolerance:
                    return self._named(nxt), k
                current = nxt
            return self._named(current), k
        finally:
            self.vertices.unpersist()
            self.edges.unpersist()

    def _change(self, path: str, old: DataFrame, new: DataFrame) -> float:
        """Summed absolute change of a round, remembered next to the round."""
        marker = f"{path}/_CHANGE"
        if storage.exists(self.spark, marker):
            return float(storage.read_text_file(self.spark, marker))
        o = old.select("vid", F.col("rank").alias("_old"))
        d = new.join(o.hint("merge"), "vid", "full").agg(
            F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))))
        )
        change = float(d.collect()[0][0] or 0.0)
        storage.write_text_file(self.spark, marker, repr(change))
        return change


def pagerank(
    spark: SparkSession,
    adjacency: DataFrame,
    state: str,
    iterations: int = ITERATIONS,
    teleport: float = TELEPORT,
    compat: bool = False,
) -> DataFrame:
    """``(page, rank)`` after ``iterations`` rounds from uniform ranks.

    Default: every vertex stays, dangling mass is spread evenly and ranks sum to
    1. ``compat=True`` reproduces the classic job's behaviour (no dangling mass,
    vertices receiving nothing drop out). ``teleport=0.15`` is the textbook
    convention."""
    rule = RankRule(teleport=teleport, mode="compat" if compat else "uniform")
    return RankRun(spark, adjacency, state, rule).run(iterations)[0]


def pagerank_until_converged(
    spark: SparkSession, adjacency: DataFrame, state: str, teleport: float = TELEPORT, tolerance: float = 1e-12,
    max_rounds: int = 100,
) -> tuple[DataFrame, int]:
    """Ranks at the fixed point (summed absolute change below ``tolerance``) and
    the number of rounds run."""
    return RankRun(spark, adjacency, state, RankRule(teleport=teleport)).run(None, tolerance, max_rounds)


def personalized_pagerank(
    spark: SparkSession, adjacency: DataFrame, state: str, source: str, iterations: int = ITERATIONS,
    teleport: float = TELEPORT,
) -> DataFrame:
    """Ranks of a walk whose random jumps (and dangling mass) return to ``source``."""
    rule = RankRule(teleport=teleport, mode="personal", source=source)
    return RankRun(spark, adjacency, state, rule).run(iterations)[0]
