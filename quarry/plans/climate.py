"""Climate reports from the raw ``obs_lines`` table and the station list.

Each public function takes ``(spark, tables_dir)``; the ``*_SQL`` constant next to it states the same result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import climate as C
from quarry.operators import readings as R
from quarry.operators.summaries import add_years, quantiles_of_spans
from quarry.plans.weather import LATEST_CTE, STRICT_READINGS_CTE
from quarry.sources import storage
from quarry.sources.tables import read_table, table_path


def _tmax_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.readings(read_table(spark, tables_dir, "obs_lines").select("line", "line_id", "received_at")).where("element = 'TMAX'")


def _daily_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_values(_tmax_readings(spark, tables_dir), "TMAX")


DAILY_TMAX_CTE = "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + """,
daily AS (SELECT station_id, obs_date, value FROM latest WHERE element = 'TMAX' AND value <> -9999),
located AS (
  SELECT DISTINCT ON (station_id) station_id, latitude, longitude FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 ORDER BY station_id, latitude, longitude
),
usual AS (SELECT station_id, month(obs_date) AS m, avg(value) AS mean FROM daily GROUP BY ALL),
anomalies AS (
  SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(value - mean) AS anomaly
  FROM daily JOIN usual USING (station_id) WHERE m = month(obs_date) GROUP BY ALL
)"""


def global_tmax_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(month, n_stations, n_cells, anomaly)``: the world's monthly temperature anomaly in tenths of a degree."""
    return C.world_series(C.monthly_anomalies(_daily_tmax(spark, tables_dir)), read_table(spark, tables_dir, "stations"))


GLOBAL_TMAX_INDEX_SQL = DAILY_TMAX_CTE + """
SELECT month, CAST(sum(n) AS BIGINT) AS n_stations, count(*) AS n_cells,
       round(sum(mean * cos(radians(lat * 5 + 2.5))) / sum(cos(radians(lat * 5 + 2.5))), 6) AS anomaly
FROM (SELECT month, least(floor(latitude / 5), 17) AS lat, floor(CASE longitude WHEN 180 THEN -180 ELSE longitude END / 5) AS lon,
             avg(anomaly) AS mean, count(*) AS n
      FROM anomalies JOIN located USING (station_id) GROUP BY ALL)
GROUP BY month"""


def neighbour_station_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's value beside the mean of all stations within 300 km; ``suspect`` if more than 15 degrees apart."""
    return C.compared_with_neighbours(_daily_tmax(spark, tables_dir), read_table(spark, tables_dir, "stations"))


NEIGHBOUR_STATION_CHECK_SQL = DAILY_TMAX_CTE + """,
placed AS (SELECT * FROM daily JOIN located USING (station_id)),
near AS (
  SELECT a.station_id, b.station_id AS other FROM located a JOIN located b ON a.station_id <> b.station_id
  WHERE 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 300
)
SELECT a.station_id, a.obs_date, a.value, count(*) AS n_neighbours, avg(b.value) AS neighbour_mean, abs(a.value - avg(b.value)) > 150 AS suspect
FROM placed a JOIN near USING (station_id) JOIN placed b ON b.station_id = other AND b.obs_date = a.obs_date
GROUP BY a.station_id, a.obs_date, a.value"""


def readings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean maximum temperatures as known when the month ended beside those known now."""
    return C.known_then_and_now(_tmax_readings(spark, tables_dir))


READINGS_AS_OF_SQL = "WITH" + STRICT_READINGS_CTE + """,
tmax AS (SELECT *, CAST(date_trunc('month', obs_date) AS DATE) AS month FROM readings WHERE element = 'TMAX'),
now AS (SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date, month, value FROM tmax
        ORDER BY station_id, obs_date, received_at DESC, line_id DESC),
known AS (SELECT DISTINCT ON (station_id, obs_date) station_id, obs_date, value FROM tmax WHERE received_at < month + INTERVAL 1 MONTH
          ORDER BY station_id, obs_date, received_at DESC, line_id DESC),
days AS (SELECT station_id, month, nullif(known.value, -9999) AS a, nullif(now.value, -9999) AS b FROM now LEFT JOIN known USING (station_id, obs_date))
SELECT station_id, month, count(a) AS n_then, avg(a) AS avg_then, count(b) AS n_now, avg(b) AS avg_now, count(*) FILTER (a <> b) AS n_changed
FROM days GROUP BY ALL HAVING count(a) > 0 OR count(b) > 0"""


def station_break_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month from which each station's temperatures most likely lie on another level, and by how much."""
    return C.likeliest_shift(C.monthly_anomalies(_daily_tmax(spark, tables_dir)))


STATION_BREAK_POINTS_SQL = DAILY_TMAX_CTE + """,
z AS (
  SELECT station_id, month, anomaly, row_number() OVER (PARTITION BY station_id ORDER BY month) AS i, count(*) OVER (PARTITION BY station_id) AS n,
         (anomaly - avg(anomaly) OVER (PARTITION BY station_id)) / stddev_samp(anomaly) OVER (PARTITION BY station_id) AS z
  FROM anomalies QUALIFY n >= 24 AND stddev_samp(anomaly) OVER (PARTITION BY station_id) > 1e-9
),
splits AS (
  SELECT b.station_id, b.n, b.month, b.i - 1 AS k, avg(a.z) FILTER (a.i < b.i) AS first, avg(a.z) FILTER (a.i >= b.i) AS second,
         avg(a.anomaly) FILTER (a.i >= b.i) - avg(a.anomaly) FILTER (a.i < b.i) AS shift
  FROM z b JOIN z a USING (station_id) WHERE b.i > 1 GROUP BY b.station_id, b.n, b.month, b.i
)
SELECT station_id, n AS n_months, month AS break_month, k * first ** 2 + (n - k) * second ** 2 AS statistic, shift FROM splits
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(k * first ** 2 + (n - k) * second ** 2, 9) DESC, month) = 1"""


def stored_tmax_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10th, 50th and 90th percentile of each country's maximum temperatures for every span of years.

    The yearly summaries are stored once for each state of the two tables and then answer all spans."""
    inputs = [storage.fingerprint(spark, table_path(tables_dir, t)) for t in ("obs_lines", "stations")]
    folder = storage.state_dir(spark, "stored_tmax_quantiles", *inputs)
    done = storage.finished_attempt(spark, folder, ("summaries",))
    table = f"{done or storage.new_attempt(folder)}/summaries"
    if not done:
        lines = read_table(spark, tables_dir, "obs_lines").select("line")
        readings = R.without_missing(R.readings(lines).where("element = 'TMAX'")).select("station_id", F.year("obs_date").alias("year"), "value")
        countries = read_table(spark, tables_dir, "stations").select("station_id", "country_code").distinct()
        add_years(readings.join(countries, "station_id").select("country_code", "year", "value"), table)
    return quantiles_of_spans(spark, table, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def station_climate_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly indices of heat, frost, drought and heavy rain for each station."""
    return C.yearly_indices(R.readings(read_table(spark, tables_dir, "obs_lines").select("line", "line_id", "received_at")))


STATION_CLIMATE_INDICES_SQL = "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + """,
days AS (SELECT station_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year, element, value FROM latest
         WHERE element IN ('TMAX', 'TMIN', 'PRCP') AND value <> -9999),
spells AS (SELECT station_id, year, obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS spell
           FROM days WHERE element = 'PRCP' AND value < 10),
dry AS (SELECT station_id, year, max(n) AS longest FROM (SELECT station_id, year, spell, count(*) AS n FROM spells GROUP BY ALL) GROUP BY ALL),
years AS (SELECT DISTINCT station_id, year FROM days WHERE element = 'PRCP'),
starts AS (SELECT station_id, year, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 27), INTERVAL 1 DAY)) AS DATE) AS start FROM years),
wet AS (SELECT s.station_id, s.year, max(coalesce(t.total, 0)) AS most FROM starts s LEFT JOIN
          (SELECT station_id, year, start, sum(value) AS total FROM
             (SELECT station_id, year, value, obs_date - CAST(unnest([0, 1, 2, 3, 4]) AS INTEGER) AS start FROM days WHERE element = 'PRCP')
           GROUP BY ALL) t USING (station_id, year, start) GROUP BY ALL)
SELECT station_id, year,
       CASE WHEN count(*) FILTER (element = 'TMAX') > 0 THEN count(*) FILTER (element = 'TMAX' AND value > 250) END AS summer_days,
       CASE WHEN count(*) FILTER (element = 'TMIN') > 0 THEN count(*) FILTER (element = 'TMIN' AND value < 0) END AS frost_days,
       CASE WHEN count(*) FILTER (element = 'TMIN') > 0 THEN count(*) FILTER (element = 'TMIN' AND value > 200) END AS tropical_nights,
       max(value) FILTER (element = 'TMAX') AS hottest, min(value) FILTER (element = 'TMIN') AS coldest,
       CASE WHEN count(*) FILTER (element = 'PRCP') > 0 THEN coalesce(any_value(longest), 0) END AS longest_dry,
       CAST(any_value(most) AS BIGINT) AS wettest_5_days
FROM days LEFT JOIN dry USING (station_id, year) LEFT JOIN wet USING (station_id, year) GROUP BY station_id, year"""
