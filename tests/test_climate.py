"""Climate reports on small worlds made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.errors import PySparkException

from quarry.operators import climate as C
from quarry.operators.summaries import add_years, quantiles_of_spans
from quarry.plans import jobs
from quarry.sources.text import write_lines

STATIONS = "station_id string, latitude double, longitude double"
DAILY = "station_id string, obs_date date, value int"
READINGS = "station_id string, obs_date date, element string, value int, received_at timestamp_ntz, line_id long"


def test_cells_count_by_area_not_by_station(spark):
    stations = [("a", 2.0, 3.0), ("b", 4.0, 4.0), ("pole", 90.0, 180.0), ("edge", 88.0, -180.0), ("lost", 91.0, 0.0), ("none", None, 1.0)]
    anomalies = [("a", 10.0), ("b", 20.0), ("pole", 100.0), ("edge", 50.0), ("lost", 999.0), ("none", 999.0), ("unlisted", 999.0)]
    month = dt.date(2020, 1, 1)
    rows = spark.createDataFrame([(s, month, a) for s, a in anomalies], "station_id string, month date, anomaly double")
    (got,) = C.world_series(rows, spark.createDataFrame(stations, STATIONS)).collect()
    equator, pole = 0.999048221581858, 0.04361938736533600  # cosines of 2.5 and 87.5 degrees
    assert (got.n_stations, got.n_cells) == (4, 2)
    assert got.anomaly == pytest.approx((15 * equator + 75 * pole) / (equator + pole), abs=1e-6)


def test_neighbours_over_the_date_line_and_the_pole(spark):
    stations = [("w", 0.0, -179.9), ("e", 0.0, 179.9), ("e2", 0.0, 179.9), ("n", 89.5, 0.0), ("m", 89.5, 180.0), ("far", 0.0, 170.0)]
    day = dt.date(2020, 1, 1)
    daily = spark.createDataFrame([("w", day, 0), ("e", day, 100), ("e2", day, 400), ("n", day, -300), ("m", day, -310), ("far", day, 5)], DAILY)
    got = {r.station_id: (r.n_neighbours, r.neighbour_mean, r.suspect) for r in C.compared_with_neighbours(daily, spark.createDataFrame(stations, STATIONS)).collect()}
    assert got == {"w": (2, 250.0, True), "e": (2, 200.0, False), "e2": (2, 50.0, True), "n": (1, -310.0, False), "m": (1, -300.0, False)}


def test_late_and_corrected_readings(spark):
    at = dt.datetime
    rows = [
        ("s", dt.date(2020, 1, 5), "TMAX", 10, at(2020, 1, 6), 1),
        ("s", dt.date(2020, 1, 5), "TMAX", 30, at(2020, 2, 1), 2),  # corrected at the very end of the month
        ("s", dt.date(2020, 1, 6), "TMAX", 20, at(2020, 1, 31, 23, 59), 3),
        ("s", dt.date(2020, 1, 7), "TMAX", 60, at(2020, 3, 1), 4),  # late
        ("s", dt.date(2020, 2, 1), "TMAX", 5, at(2020, 2, 2), 5),
        ("s", dt.date(2020, 2, 1), "TMAX", -9999, at(2020, 3, 2), 6),  # withdrawn
    ]
    got = {r.month.month: tuple(r)[2:] for r in C.known_then_and_now(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {1: (2, 15.0, 3, pytest.approx(110 / 3), 1), 2: (1, 5.0, 0, None, 0)}


def test_planted_shifts_are_found(spark):
    months = [dt.date(2000 + k // 12, k % 12 + 1, 1) for k in range(60)]
    rows = [("moved", m, (k * 7 % 5) / 5 + (12.0 if k >= 37 else 0.0)) for k, m in enumerate(months)]
    rows += [("still", m, 1.0) for m in months] + [("short", m, float(k)) for k, m in enumerate(months[:23])]
    (got,) = C.likeliest_shift(spark.createDataFrame(rows, "station_id string, month date, anomaly double")).collect()
    assert (got.station_id, got.n_months, got.break_month) == ("moved", 60, months[37]) and got.shift == pytest.approx(12, abs=0.3)


def test_new_years_leave_stored_ones_as_they_are(spark, scratch):
    schema = "country_code string, year int, value int"
    add_years(spark.createDataFrame([("A", 2000 + k % 2, k) for k in range(2000)] + [("B", 2001, 7)], schema), f"{scratch}/t")
    before = set(glob.glob(f"{scratch}/t/year=*/*.parquet"))
    add_years(spark.createDataFrame([("A", 2001, 5)] * 9 + [("A", 2003, k) for k in range(4000, 5000)], schema), f"{scratch}/t")
    assert before < set(glob.glob(f"{scratch}/t/year=*/*.parquet"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in quantiles_of_spans(spark, f"{scratch}/t", {"p50": 0.5}).collect()}
    assert {k: n for k, (n, _) in got.items()} == {
        ("A", 2000, 2000): 1000, ("A", 2000, 2001): 2000, ("A", 2000, 2003): 3000, ("A", 2001, 2001): 1000, ("A", 2001, 2003): 2000, ("A", 2003, 2003): 1000, ("B", 2001, 2001): 1,
    }
    assert abs(got["A", 2000, 2003][1] - 1500) <= 30 and got["B", 2001, 2001][1] == 7


def test_keyed_lines_job(spark, scratch):
    write_lines(spark.createDataFrame([("k,a,b",), (",x",), ("none",), ("",)], "line string"), f"{scratch}/in")
    assert jobs.split_keyed_job(spark, f"{scratch}/in", f"{scratch}/out") == {"kept": 2, "rejected": 2}
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()) == [("", "x"), ("k", "a,b")]
    with pytest.raises(PySparkException, match="without separator"):
        jobs.split_keyed_job(spark, f"{scratch}/in", f"{scratch}/strict", strict=True)


def test_climate_indices_job(spark, data_dir, scratch):
    report = jobs.climate_indices_job(spark, f"{data_dir}/sf0.001", f"{scratch}/out")
    assert report["rejected"] > 0 and spark.read.text(f"{scratch}/out").count() > 0
