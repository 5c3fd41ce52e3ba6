"""The classic jobs over folders of text files, ingest with quarantine, and
the file-at-a-time merge."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import AnalysisException

from comparing import rows_of
from quarry.plans import incremental, ingest, jobs, weather
from quarry.sources.text import read_lines, write_lines


def _text_files(spark, df, folder, n=3):
    write_lines(df.select("line").repartition(n), folder)


def _read_folder(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/part-*")):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_station_means_job(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    _text_files(spark, spark.read.parquet(f"{tables}/obs_lines.parquet"), f"{scratch}/in")
    report = jobs.station_means_job(spark, f"{scratch}/in", f"{scratch}/out")
    want = {r.station_id: r.avg_value for r in weather.station_tmax_means(spark, tables).collect()}
    got = {}
    for line in _read_folder(f"{scratch}/out"):
        station, value = line[1:-1].rsplit(",", 1)
        got[station] = float(value)
    assert got == pytest.approx(want) and report["stations"] == len(want)
    with pytest.raises(AnalysisException):
        jobs.station_means_job(spark, f"{scratch}/in", f"{scratch}/out")  # refuses an existing folder
    overall = jobs.overall_mean_job(spark, f"{scratch}/in")
    row = weather.overall_tmax_mean(spark, tables).first()
    assert (overall["n"], overall["total"], overall["avg_trunc"]) == (row.n, row.total, row.avg_trunc)
    assert overall["rejected"] == report["rejected"]


def test_word_count_and_sampler_jobs(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/doc_lines.parquet")
    _text_files(spark, docs, f"{scratch}/docs")
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/docs").collect()) == sorted(r.line for r in docs.collect())
    jobs.word_count_job(spark, f"{scratch}/docs", f"{scratch}/wc")
    from quarry.plans import words

    want = sorted(f"({r.word},{r['count']})" for r in words.word_count(spark, tables).collect())
    assert sorted(_read_folder(f"{scratch}/wc")) == want
    # Made-up keyed lines: a payload with a comma, an empty key, an empty payload, no comma.
    keyed = spark.createDataFrame([("k1,a,b",), (",x",), ("k2,",), ("k3",)], "line string")
    _text_files(spark, keyed, f"{scratch}/keyed", 1)
    report = jobs.sampler_job(spark, f"{scratch}/keyed", f"{scratch}/sample", fraction=1.0)
    assert sorted(_read_folder(f"{scratch}/sample")) == ["(,,x)", "(k1,,a,b)"] and report["rejected"] == 1


def test_seeded_sample_job(spark, data_dir, scratch):
    from quarry.plans import samples

    tables = f"{data_dir}/sf0.001"
    jobs.seeded_sample_job(spark, tables, f"{scratch}/out")
    want = sorted(f"({r.key},,{r.payload})" for r in samples.sample_records_seeded(spark, tables).collect())
    assert sorted(_read_folder(f"{scratch}/out")) == want


def test_wiki_rank_job(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    dump = spark.read.parquet(f"{tables}/page_dump.parquet")
    _text_files(spark, dump, f"{scratch}/dump")
    report = jobs.wiki_rank_job(spark, f"{scratch}/dump", f"{scratch}/top", state=f"{scratch}/state")
    from quarry.plans import wiki

    stats = wiki.graph_stats(spark, tables).first()
    assert (report["vertices"], report["dangling"], report["rounds"]) == (stats.n_pages, stats.n_dangling, 10)
    want = {r.page: r.rank for r in wiki.wiki_pagerank_top100(spark, tables).collect()}
    got = {}
    for line in _read_folder(f"{scratch}/top"):
        page, rank = line[1:-1].rsplit(",", 1)
        got[page] = float(rank)
    assert got == pytest.approx(want, abs=1e-15)


def test_ingest_observations(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    obs = spark.read.parquet(f"{tables}/obs_lines.parquet")
    paths = (f"{scratch}/t", f"{scratch}/q", f"{scratch}/s")
    accepted = ingest.ingest_observations(spark, obs, *paths)
    again = ingest.ingest_observations(spark, obs, *paths)  # a rerun leaves the same table
    quarantine = spark.read.parquet(f"{scratch}/q")
    assert accepted.count() + quarantine.count() == obs.count()
    assert rows_of(accepted.collect()) == rows_of(again.collect())
    assert sorted(p.split("=")[1] for p in glob.glob(f"{scratch}/t/year=*")) == sorted(
        {str(r.obs_date.year) for r in accepted.select("obs_date").distinct().collect()})
    assert accepted.where("station_id = '' OR obs_date IS NULL OR value IS NULL").count() == 0


def test_incremental_means_equal_single_pass(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    obs = spark.read.parquet(f"{tables}/obs_lines.parquet")
    files = sorted(r.src_file for r in obs.select("src_file").distinct().collect())
    assert incremental.merge_files(obs.where(obs.src_file == files[-1]), scratch)
    assert incremental.merge_files(obs.where(obs.src_file.isin(files[1:4])), scratch)
    assert not incremental.merge_files(obs.where(obs.src_file == files[-1]), scratch)
    incremental.merge_files(obs, scratch)
    got = rows_of(incremental.current_means(spark, scratch).collect())
    assert got == rows_of(weather.station_tmax_means(spark, tables).collect())
    assert sorted(r.src_file for r in incremental.merged_files(spark, scratch).collect()) == files


def test_a_merge_that_stopped_halfway_counts_for_nothing(spark, scratch):
    # Made-up readings of one station in two files.
    lines = spark.createDataFrame([("a", 1, "S,20140101,TMAX,4,,,,"), (None, 2, "S,20140102,TMAX,7,,,,"), ("c", 3, "odd")], "src_file string, line_id long, line string")
    assert incremental.current_means(spark, scratch).count() == 0
    assert incremental.merge_files(lines.where("line_id = 1"), scratch)
    spark.createDataFrame([("S", 9, 9, 9)], incremental.SUMS).write.parquet(f"{scratch}/{9:012d}-stopped/sums")  # its list of files is missing
    assert incremental.merge_files(lines, scratch) and not incremental.merge_files(lines, scratch)
    assert [tuple(r) for r in incremental.current_means(spark, scratch).collect()] == [("S", 2, 11, 5.5)]
    assert {r.src_file for r in incremental.merged_files(spark, scratch).collect()} == {"a", "", "c"}
