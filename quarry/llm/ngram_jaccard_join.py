"""Exact near-duplicate groups by a Jaccard join over word n-grams.

The join keeps a token-group matrix: similar documents form groups, each group is described by the union of its
members' tokens, and a document is compared with the members of a group only if its overlap with that union could
still reach the threshold.

1. Every text becomes its set of shingle hashes; equal sets count as one from here on.
2. A frequency table of fixed size orders all shingles from rare to common. Two sets that reach the threshold
   share one of the rarest quarter of their shingles, so only those are shuffled, and shingles of a single set
   drop out there.
3. Each shared shingle has a centre, the set that ranks it earliest. Every set is compared with the few centres that
   it shares most of its shingles with, and the links found this way make the groups.
4. The matrix of shingles and groups bounds the overlap of each set with every other group it touches. Groups that
   pass are opened, and their members are compared exactly.

No pair is lost: step 4 covers every pair across groups, and a pair inside a group is connected already.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.filters import bit_filter
from quarry.llm.shingles import mix, shingle_sets
from quarry.operators.reachable import smallest_reachable
from quarry.sources.tables import read_table

#: Cells of the frequency table, and bits of the filter on wanted texts; both fixed, whatever the input's size.
CELL_BITS, FILTER_BITS = 16, 22
#: Centres that each set is compared with at first. More of them leave fewer groups to compare with one another.
CENTRES = 4
#: A place packs a shingle's relative rank in its set (in units of 2**-20) and the set's size.
_RANK, _SIZE = 1 << 20, 1 << 40


def _fingerprint(shingles: np.ndarray) -> np.int64:
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(shingles))
    return mix(np.array([total], dtype=np.uint64)).view(np.int64)[0]


def _text_key(text: pa.Scalar) -> int:
    return zlib.crc32(text.as_buffer()) if text.is_valid else 0


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, id_type = np.zeros(1 << CELL_BITS, dtype=np.int64), pa.int64()
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            if sets:
                cells += np.bincount(np.concatenate(sets) >> np.uint64(64 - CELL_BITS), minlength=len(cells))
            id_type = batch.column(0).type
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0),
                "set_id": pa.array([_fingerprint(s) for s in sets], pa.int64()),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "text_key": pa.array([_text_key(t) for t in batch.column(1)], pa.int64()),
                "cell": pa.nulls(len(sets), pa.int32()),
            })
        used = np.flatnonzero(cells)
        if not len(used):  # without rows the type of the ids is not known
            return
        yield pa.RecordBatch.from_pydict({
            "id": pa.nulls(len(used), id_type),
            "set_id": pa.nulls(len(used), pa.int64()),
            "n": pa.array(cells[used]),
            "text_key": pa.nulls(len(used), pa.int64()),
            "cell": pa.array(used.astype(np.int32)),
        })

    return run


def _rare_tokens(size: int, percent: int, frequency: np.ndarray):
    """The shingles of each set of which any similar set must have one, rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within one task leave it once
        for batch in batches:
            tokens, ids, places = [], [], []
            for shingles in shingle_sets(batch.column(0), size):
                n = len(shingles)
                if not n or (key := int(_fingerprint(shingles))) in seen:
                    continue
                seen.add(key)
                kept = n - -(-percent * n // 100) + 1
                order = np.argsort(frequency[shingles >> np.uint64(64 - CELL_BITS)], kind="stable")[:kept]
                tokens.append(shingles[order])
                ids.append(np.full(kept, key, dtype=np.int64))
                places.append(np.arange(kept, dtype=np.int64) * _RANK // n * _SIZE + n)
            if tokens:
                yield pa.RecordBatch.from_pydict({
                    "token": np.concatenate(tokens).view(np.int64), "set_id": np.concatenate(ids), "place": np.concatenate(places)
                })

    return run


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and place, drop repeats and tokens of a single set; add each token's first set."""
    # The last row so far: its token, set and place, the token's first set and place, and whether the row is out already.
    last: tuple[np.ndarray, np.ndarray, bool] | None = None
    for batch in batches:
        rows = np.stack([np.asarray(batch.column(k)) for k in range(3)])
        if last:
            rows = np.concatenate([last[0][:, None], rows], axis=1)
        if not rows.shape[1]:
            continue
        again = np.zeros(rows.shape[1], dtype=bool)
        again[1:] = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] == rows[1, :-1])
        rows = rows[:, ~again]
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        lengths = np.diff(np.append(starts, rows.shape[1]))
        centres = rows[1:, starts]
        if last:
            centres[:, 0] = last[1]
        keep = np.repeat(lengths > 1, lengths)
        keep[0] &= not (last and last[2])
        centre = np.repeat(centres, lengths, axis=1)
        is_out = bool(lengths[-1] > 1 or (last and last[2] and len(starts) == 1))
        last = rows[:, -1].copy(), centres[:, -1].copy(), is_out
        if keep.any():
            yield pa.RecordBatch.from_pydict({
                "token": rows[0, keep], "set_id": rows[1, keep], "place": rows[2, keep],
                "centre": centre[0, keep], "centre_place": centre[1, keep],
            })


def _size_of(place: str) -> str:
    return f"({place} % {_SIZE})"


def _reach_of(place: str) -> str:
    """The most shingles that a set can share from this place on."""
    return f"({_size_of(place)} * (1 - ({place} div {_SIZE}) / {_RANK}D) + 1e-6)"


def _needed(a: str, b: str, percent: int) -> str:
    """The overlap from which sets of these sizes reach the threshold."""
    return f"({percent}D * ({a} + {b}) / {100 + percent})"


def _whole_sets(size: int, wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = np.array([_text_key(t) for t in batch.column(0)], dtype=np.int64)
            rows = np.flatnonzero(wanted[keys >> (32 - FILTER_BITS)]) if len(keys) else keys
            sets = {int(_fingerprint(s)): s for s in shingle_sets(batch.column(0).take(pa.array(rows)), size) if len(s)}
            sets = {k: s for k, s in sets.items() if k not in seen}
            seen.update(sets)
            if sets:
                yield pa.RecordBatch.from_pydict({
                    "set_id": pa.array(sets.keys(), pa.int64()),
                    "shingles": pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, sets.values())]).astype(np.int32), np.concatenate([*sets.values()]).view(np.int64)
                    ),
                })

    return run


def _verified(texts: DataFrame, described: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of set ids whose sets reach the threshold, compared in full."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    one_text = described.groupBy("set_id").agg(F.min("text_key").alias("text_key")).join(members, "set_id", "left_semi")
    wanted = bit_filter(one_text.select(F.shiftright("text_key", 32 - FILTER_BITS)), FILTER_BITS)
    whole = (
        texts.select("text")
        .mapInArrow(_whole_sets(size, wanted), "set_id long, shingles array<long>")
        .join(members, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.first("shingles").alias("shingles"))
    )
    left = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    enough = common * (100 + percent) >= percent * (F.size("of_a") + F.size("of_b"))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b").checkpoint()


def _across_groups(shared: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different groups that could reach the threshold, by the matrix of tokens and groups."""
    groups = smallest_reachable(links).withColumnsRenamed({"vertex": "set_id", "smallest": "group"})
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    rows = (
        shared.join(groups, "set_id", "left")
        .join(sizes, "group", "left")
        .select(
            "token", "set_id", "place", F.coalesce("group", "set_id").alias("group"), F.coalesce("members", F.lit(1)).alias("members")
        )
        .checkpoint()
    )
    n = F.expr(_size_of("place"))
    matrix = rows.groupBy("token", "group", "members").agg(
        F.min(n).alias("low_n"), F.max(n).alias("high_n"), F.min(F.expr(f"place div {_SIZE}")).alias("rank")
    )
    several = matrix.groupBy("token").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("token")
    matrix = matrix.join(several, "token", "left_semi").withColumnsRenamed({"group": "other", "members": "other_members"})
    size = _size_of("place")
    least = _needed(size, f"greatest(low_n, {percent} * {size} / 100D)", percent)
    # The smaller group asks, the larger one is asked.
    touching = (
        rows.join(matrix, "token")
        .where("members < other_members or members = other_members and group < other")
        .where(f"100 * high_n >= {percent} * {size} and 100 * {size} >= {percent} * low_n")
        .where(f"{_reach_of('place')} >= {least} and high_n * (1 - rank / {_RANK}D) + 1e-6 >= {least}")
        .select("set_id", "other")
        .distinct()
    )
    union = matrix.select("token", "other", "low_n", "high_n")
    kept = f"({size} - ceil({percent} * {size} / 100D) + 1)"
    # Rare shingles that only one of two sets counts as rare are missing in ``common``. They, and all others that the sets
    # share, follow the end of one set's rare ones, so they are no more than that set has left: under ``percent`` of it.
    smallest, largest = f"greatest(low_n, {percent} * n / 100D)", f"least(high_n, 100 * n / {percent}D)"
    opened = (
        rows.select("token", "set_id", "place")
        .join(touching, "set_id")
        .join(union, ["token", "other"])
        .groupBy("set_id", "other")
        .agg(F.count(F.lit(1)).alias("common"), F.max(F.expr(size)).alias("n"), F.min("low_n").alias("low_n"), F.max("high_n").alias("high_n"))
        .where(f"common + {percent} * n / 100D >= {_needed('n', smallest, percent)} or common + {percent} * {largest} / 100D >= {_needed('n', largest, percent)}")
        .select("set_id", "other")
    )
    profiles = rows.groupBy("set_id", "group").agg(F.collect_list("token").alias("tokens"), F.max(n).alias("n"))
    asking = opened.join(profiles.select("set_id", F.col("tokens").alias("own"), F.col("n").alias("own_n")), "set_id")
    asked = profiles.select(F.col("set_id").alias("b"), F.col("group").alias("other"), "tokens", "n")
    needed = _needed("own_n", "n", percent)
    most = "size(array_intersect(own, tokens)) + greatest(own_n - size_kept(own_n), n - size_kept(n))"
    for name in ("own_n", "n"):
        most = most.replace(f"size_kept({name})", kept.replace(size, name))
    return (
        asking.join(asked, "other")
        .where(f"100 * n >= {percent} * own_n and 100 * own_n >= {percent} * n")
        .where(f"{most} >= {needed} - 1e-6")
        .select(F.col("set_id").alias("a"), "b")
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable over links between texts whose sets of ``size``-word shingles have
    a Jaccard similarity of ``percent`` or more. A-Z count as a-z, words end at blanks. A text of fewer words is one
    shingle. Null and blank texts have none and link with nothing. Rows may share an id, and a null id is passed
    through; it names a group only if no other id is in it. Other columns are ignored. Sets are told apart by 64-bit
    hashes.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = texts.mapInArrow(_describe(size), f"id {kind}, set_id long, n long, text_key long, cell int").checkpoint()
    frequency = np.zeros(1 << CELL_BITS, dtype=np.int64)
    for cell, count in described.where("cell is not null").groupBy("cell").agg(F.sum("n")).collect():  # 2**16 rows at most
        frequency[cell] = count
    described = described.where("cell is null").drop("cell")
    shared = (
        texts.select("text")
        .mapInArrow(_rare_tokens(size, percent, frequency), "token long, set_id long, place long")
        .repartition("token")
        .sortWithinPartitions("token", "place", "set_id")
        .mapInArrow(_shared_tokens, "token long, set_id long, place long, centre long, centre_place long")
        .checkpoint()
    )
    links_of = shared.where("set_id != centre").groupBy("set_id", "centre").agg(F.count(F.lit(1)).alias("n"), F.max(F.expr(_size_of("place"))).alias("size"))
    to_centres = (
        links_of.where("n > 0.02 * size")
        .groupBy("set_id")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("n", "centre")), asc=False), 1, CENTRES)["centre"].alias("centres"))
        .select(F.col("set_id").alias("a"), F.explode("centres").alias("b"))
        .checkpoint()
    )
    links = _verified(texts, described, to_centres, size, percent)
    links = links.unionByName(_verified(texts, described, _across_groups(shared, links, percent).checkpoint(), size, percent))
    groups = smallest_reachable(links).withColumnsRenamed({"vertex": "set_id", "smallest": "group"})
    sets = described.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id")).join(groups, "set_id", "left")
    sets = sets.withColumn("group", F.coalesce("group", "set_id"))
    names = sets.groupBy("group").agg(F.min("id").alias("component_id"))
    named = sets.join(names, "group").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    )


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
