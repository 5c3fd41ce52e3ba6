"""The batch jobs, from input text files to output text folders.

Each job reads every file of an input file, folder or glob as text lines,
never fails on a malformed line (bad lines are counted and reported), and
writes unescaped tuple text into a *new* output folder (an existing folder is
refused). The return value is a small report of counts.

Run from the command line, for example::

    spark-submit --py-files quarry.zip quarry/plans/jobs.py station-means <input> <output>
    python -m quarry.plans.jobs wiki-rank <dump-folder> <output> --top 100
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators import links as L
from quarry.operators import ranking as RK
from quarry.operators import readings as R
from quarry.operators import sampling as S
from quarry.operators import text as T
from quarry.operators.topk import top_k
from quarry.sources import storage
from quarry.sources.text import read_keyed_lines, read_lines, split_keyed, tuple_text, write_lines, write_tuples


def station_means_job(spark: SparkSession, input_path: str, output_path: str, element: str = "TMAX") -> dict:
    """Mean of one element per station, written as ``(station_id,avg_value)``."""
    lines = read_lines(spark, input_path)
    per_station = R.station_means_with_rejects(lines, element).persist()
    try:
        write_tuples(per_station.where(F.col("n") > 0).select("station_id", "avg_value"), output_path)
        report = per_station.agg(
            F.count_if(F.col("n") > 0).alias("stations"), F.coalesce(F.sum("n_rejected"), F.lit(0)).alias("rejected")
        ).first()
    finally:
        per_station.unpersist()
    return {"stations": report["stations"], "rejected": report["rejected"]}


def overall_mean_job(spark: SparkSession, input_path: str, element: str = "TMAX") -> dict:
    """Count, total, truncated and double mean of one element over all lines,
    with the number of rejected lines of that element; one pass."""
    sel = R.classic_readings(read_lines(spark, input_path), element)
    row = sel.agg(
        F.count("value").alias("n"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.count_if(~F.col("valid")).alias("rejected"),
    ).first()
    n, total = row["n"], row["total"]
    trunc = None if not n else int(abs(total) // n) * (1 if total >= 0 else -1)
    return {"n": n, "total": total, "avg_trunc": trunc, "avg_value": (total / n) if n else None, "rejected": row["rejected"]}


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Single-space word count, written as ``(word,count)``."""
    counts = T.word_count(read_lines(spark, input_path))
    write_tuples(counts.select("word", "count"), output_path)
    return {"output": output_path}


def write_keyed_sample(kept, output_path: str) -> None:
    """Write sampled ``(key, payload)`` rows as ``(key,,payload)`` text lines (the
    payload keeps its leading comma, as the classic output shows) into a new
    folder."""
    write_lines(kept.select(tuple_text(F.col("key"), F.concat(F.lit(","), F.col("payload"))).alias("line")), output_path)


def seeded_sample_job(
    spark: SparkSession, tables_dir: str, output_path: str, fraction: float = 0.03, seed: int = 42
) -> dict:
    """The reproducible sampler over the ``obs_lines`` table: keep a keyed line
    with a payload when the hash of ``seed`` and its ``line_id`` falls below the
    fraction, and write ``(key,,payload)`` text to a new folder."""
    from quarry.sources.tables import read_table

    keyed = split_keyed(read_table(spark, tables_dir, "obs_lines").select("line_id", "line"), ",")
    qualifying = keyed.where(F.col("has_sep") & (F.length("payload") > 0))
    write_keyed_sample(S.hash_sample(qualifying, fraction, seed, "line_id"), output_path)
    return {"rejected": keyed.where(~F.col("has_sep")).count()}


def sampler_job(
    spark: SparkSession, input_path: str, output_path: str, fraction: float = 0.03, seed: int | None = None
) -> dict:
    """Keyed-line sampler: split at the first comma, keep lines with a payload
    with probability ``fraction`` and write ``(key,,payload)`` (the payload
    keeps its leading comma, as the classic output shows). Lines without a
    comma are counted, not fatal. With a seed the same lines give the same
    sample, however files are split, named or ordered."""
    if seed is not None:
        lines = read_lines(spark, input_path, line_sep=None)
        write_keyed_sample(S.sample_keyed_copies(lines, fraction, seed), output_path)
        return {"rejected": lines.where(~F.contains("line", F.lit(","))).count()}
    seen = Observation()
    keyed = split_keyed(read_lines(spark, input_path), ",").observe(seen, F.count_if(~F.col("has_sep")).alias("rejected"))
    write_keyed_sample(S.bernoulli_sample(keyed.where(F.col("has_sep") & (F.length("payload") > 0)), fraction), output_path)
    return {"rejected": seen.get["rejected"]}


def climate_indices_job(spark: SparkSession, tables_dir: str, output_path: str) -> dict:
    """Write each station's yearly climate indices as tuples; lines that cannot be read are counted."""
    from quarry.operators.climate import yearly_indices
    from quarry.sources.tables import read_table

    parsed = R.parse_lines(read_table(spark, tables_dir, "obs_lines").select("line", "line_id", "received_at"))
    write_tuples(yearly_indices(parsed.where("reason = 'ok'")), output_path)
    return {"rejected": parsed.where("reason != 'ok'").count()}


def split_keyed_job(spark: SparkSession, input_path: str, output_path: str, sep: str = ",", strict: bool = False) -> dict:
    """Write ``key`` and ``payload`` of every line, split at the first ``sep``, to a new Parquet folder. A line without ``sep``
    is left out and counted, or fails the job if ``strict``."""
    seen = Observation()
    read_keyed_lines(spark, input_path, sep, strict, seen).write.parquet(output_path)
    return seen.get


def hub_pages_job(spark: SparkSession, input_path: str, output_path: str, top: int = 100) -> dict:
    """Write the ``top`` most-linked pages of a dump folder as ``(pos,page,n_sources,in_links)``."""
    dump = read_lines(spark, input_path)
    write_tuples(L.hub_pages(L.record_links(dump), top), output_path)
    return {"output": output_path}


def wiki_rank_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    top: int = 100,
    iterations: int = RK.ITERATIONS,
    teleport: float = RK.TELEPORT,
    compat: bool = False,
    state: str | None = None,
) -> dict:
    """Parse a dump folder of ``name:html`` lines into a link graph, run
    PageRank (resumable from the last finished round under ``state``, by
    default a folder keyed by the input under the session's checkpoint
    folder) and write the ``top`` pages as ``(page,rank)``."""
    dump = read_lines(spark, input_path).withColumn("line_id", F.monotonically_increasing_id())
    state = state or storage.state_dir(spark, "wiki_rank", storage.fingerprint(spark, input_path))
    rejected = L.colonless_lines(dump).count()
    adjacency = L.build_adjacency(L.record_links(dump))
    run = RK.RankRun(spark, adjacency, state, RK.RankRule(teleport=teleport, mode="compat" if compat else "uniform"))
    stats = L.graph_stats(spark.read.parquet(f"{run.prep}/adjacency")).first()
    ranks, rounds = run.run(iterations)
    best = top_k(ranks, top, [F.col("rank").desc(), F.col("page")], pos_col=None)
    write_tuples(best.select("page", "rank"), output_path)
    return {"rejected": rejected, "vertices": stats["n_pages"], "dangling": stats["n_dangling"], "rounds": rounds}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="quarry.plans.jobs", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("station-means", "word-count"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
    s = sub.add_parser("overall-mean")
    s.add_argument("input")
    s = sub.add_parser("sample")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--fraction", type=float, default=0.03)
    s.add_argument("--seed", type=int)
    s = sub.add_parser("sample-seeded")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s.add_argument("--fraction", type=float, default=0.03)
    s.add_argument("--seed", type=int, default=42)
    s = sub.add_parser("climate-indices")
    s.add_argument("tables_dir")
    s.add_argument("output")
    s = sub.add_parser("split-keyed")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--sep", default=",")
    s.add_argument("--strict", action="store_true")
    s = sub.add_parser("hub-pages")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--top", type=int, default=100)
    s = sub.add_parser("wiki-rank")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--top", type=int, default=100)
    s.add_argument("--iterations", type=int, default=RK.ITERATIONS)
    s.add_argument("--teleport", type=float, default=RK.TELEPORT)
    s.add_argument("--compat", action="store_true")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"quarry-{a.job}").getOrCreate()
    if a.job == "station-means":
        report = station_means_job(spark, a.input, a.output)
    elif a.job == "word-count":
        report = word_count_job(spark, a.input, a.output)
    elif a.job == "overall-mean":
        report = overall_mean_job(spark, a.input)
    elif a.job == "sample":
        report = sampler_job(spark, a.input, a.output, a.fraction, a.seed)
    elif a.job == "climate-indices":
        report = climate_indices_job(spark, a.tables_dir, a.output)
    elif a.job == "split-keyed":
        report = split_keyed_job(spark, a.input, a.output, a.sep, a.strict)
    elif a.job == "hub-pages":
        report = hub_pages_job(spark, a.input, a.output, a.top)
    elif a.job == "sample-seeded":
        report = seeded_sample_job(spark, a.tables_dir, a.output, a.fraction, a.seed)
    else:
        report = wiki_rank_job(spark, a.input, a.output, a.top, a.iterations, a.teleport, a.compat)
    print(json.dumps(report, default=str))


if __name__ == "__main__":
    main()
