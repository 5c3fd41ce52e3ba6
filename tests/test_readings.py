"""Reading rules, means and version resolution on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.operators import readings as R

# Made-up readings lines for the tests (station, date, element, value, flags).
WEATHER = [
    "S1,18200101,TMAX,10,,,E,",
    "S1,18200102,TMAX,21,,,E,",
    "S1,18200101,TMIN,-50,,,E,",
    "S2,18200101,TMAX,-30,,,E,",
    "S2,18200102,TMAX,-8,,,E,",
    "S3,18200101,PRCP,x,,,E,",
    "S3,18200102,tmax,99,,,E,",
]


def _obs(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def test_global_mean_truncates_toward_zero(spark):
    row = R.element_average(R.select_element(_obs(spark, WEATHER), "TMAX")).first()
    assert (row.n, row.total, row.avg_trunc, row.avg_value) == (4, -7, -1, -1.75)


def test_global_mean_of_nothing_is_null(spark):
    row = R.element_average(R.select_element(_obs(spark, ["a,b"]), "TMAX")).first()
    assert row.n == 0 and row.total is None and row.avg_trunc is None and row.avg_value is None


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_station_means_do_not_depend_on_partitioning(spark, parts):
    obs = _obs(spark, WEATHER).repartition(parts)
    got = {r.station_id: r.avg_value for r in R.station_averages(R.select_element(obs, "TMAX")).collect()}
    assert got == {"S1": 15.5, "S2": -19.0}


def test_strict_mode_fails_on_bad_value_and_lenient_mode_skips_it(spark):
    obs = _obs(spark, WEATHER + ["S4,18200101,TMAX,abc"])
    with pytest.raises(PySparkException):
        R.select_element(obs, "TMAX", strict=True).collect()
    assert R.select_element(obs, "TMAX").count() == 4
    assert R.invalid_element_count(obs, "TMAX").first().n_rejected == 1


def test_value_and_date_rules(spark):
    lines = [
        "A,20140101,TMAX,+7",  # sign allowed
        "A,20140102,TMAX, 31",  # blank inside the value
        "A,20140103,TMAX,2147483648",  # out of 32-bit range
        "A,20140104,TMAX,-2147483648",
        "A,20140105,TMAX,٣٤",  # non-ASCII digits
        "A,20140230,TMAX,5",  # not a real date
        "A,20140106,TMAX,12\r",  # carriage return ends the line
        "A,20140107",
        "no comma here",
        "",
    ]
    parsed = {r.line_id: r.reason for r in R.parse_lines(_obs(spark, lines)).collect()}
    assert parsed == {1: "ok", 2: "bad_value", 3: "bad_value", 4: "ok", 5: "bad_value", 6: "bad_date",
                      7: "ok", 8: "few_fields", 9: "no_comma", 10: "no_comma"}
    classic = {r.line_id: r.value for r in R.select_element(_obs(spark, lines), "TMAX").collect()}
    # The classic rule ignores dates and keeps the carriage return in the value.
    assert classic == {1: 7, 4: -2147483648, 6: 5}


def test_latest_reading_prefers_later_arrival_then_greater_line_id(spark):
    rows = [
        (1, "2014.csv", "S,20140101,TMAX,10,,,,", "2014-01-02 00:00:00"),
        (2, "2014.csv", "S,20140101,TMAX,12,,X,,", "2014-03-01 00:00:00"),
        (3, "2014.csv", "S,20140101,TMAX,11,,,,", "2014-03-01 00:00:00"),
        (4, "2014.csv", "S,20140101,TMAX,9,,,,", "2014-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, src_file string, line string, received_at string")
    df = df.withColumn("received_at", F.to_timestamp_ntz("received_at"))
    got = R.latest_readings(R.readings(df)).first()
    assert (got.value, got.line_id, got.qflag, got.n_versions) == (11, 3, None, 4)


def test_daily_values_skip_a_day_whose_latest_reading_is_missing(spark):
    rows = [
        (1, "S,20140101,TMAX,300,,,,", "2014-01-02 00:00:00"),
        (2, "S,20140101,TMAX,-9999,,,,", "2014-01-03 00:00:00"),
        (3, "S,20140102,TMAX,-9999,,,,", "2014-01-03 00:00:00"),
        (4, "S,20140102,TMAX,250,,,,", "2014-01-04 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, line string, received_at string").withColumn(
        "received_at", F.to_timestamp_ntz("received_at")
    ).withColumn("src_file", F.lit("2014.csv"))
    got = [(str(r.obs_date), r.value) for r in R.daily_values(R.readings(df), "TMAX").collect()]
    assert got == [("2014-01-02", 250)]
