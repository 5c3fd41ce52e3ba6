"""The regression tree's held-out accuracy, and the page-dump ingest."""

from __future__ import annotations

import duckdb

from quarry.operators import readings as R
from quarry.plans import ingest, model, wiki


def test_tree_beats_the_mean_on_held_out_days(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    obs = spark.read.parquet(f"{tables}/obs_lines.parquet")
    stations = spark.read.parquet(f"{tables}/stations.parquet")
    data = model.station_day_features(R.readings(obs), stations)
    metrics = model.train_and_score(data).first()
    train = data.where(~model.held_out())
    test = data.where(model.held_out())
    mean = train.groupBy().avg("value").first()[0]
    baseline = (test.selectExpr(f"avg(pow(value - {mean}, 2))").first()[0]) ** 0.5
    assert metrics.n_train + metrics.n_left_out == train.count() and metrics.n_test == test.count() > 0
    assert metrics.rmse < baseline and metrics.r2 > 0


def test_ingest_page_dump_splits_records_and_quarantine(spark, data_dir, scratch):
    tables = f"{data_dir}/odd"
    dump = spark.read.parquet(f"{tables}/page_dump.parquet")
    recs = ingest.ingest_page_records(spark, dump, f"{scratch}/pages", f"{scratch}/quarantine")
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    colonless = duckdb.sql(f"SELECT count(*) FROM '{tables}/page_dump.parquet' WHERE strpos(line, ':') = 0").fetchall()[0][0]
    assert quarantine.count() == colonless and recs.count() + colonless == dump.count()
    sample = {r.line_id: (r.page, r.html) for r in recs.collect()}
    for line_id, line in duckdb.sql(f"SELECT line_id, line FROM '{tables}/page_dump.parquet'").fetchall():
        if ":" in line:
            assert sample[line_id] == tuple(line.split(":", 1))
    assert wiki.ingest_page_dump(spark, tables).count() == recs.count()
