"""Weather reading queries over the raw ``obs_lines`` table (and ``stations``).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constant next to a query states the same result in DuckDB SQL over
views named after the tables, and the tests compare the two.

Scale notes shared by all of them:

* the raw scan prunes to ``line`` plus the columns a query needs, and the parse
  is pure built-in expressions inside one code-generated stage;
* keyed results use hash aggregation with a map-side partial phase, so the hot
  test-site feed (a tenth of all lines) collapses to one row per task before
  the shuffle;
* joins with the station list happen *after* aggregating readings per station,
  so the join input is one row per station rather than one per reading;
* windows are only ever partitioned over per-day series (at most one row per
  station and calendar day, e.g. ~3,650 rows for ten years), never over raw
  lines, so no window partition grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import readings as R
from quarry.operators.topk import top_k_per_group
from quarry.sources.tables import read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "obs_lines")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def _strict(spark: SparkSession, tables_dir: str, *carry: str) -> DataFrame:
    """Readings by the strict rule, carrying only the raw columns ``carry``
    (the parse is a generator, below which Catalyst does not prune columns,
    so the scan is narrowed here)."""
    return R.readings(_obs(spark, tables_dir).select("line", *carry))


def _classic(spark: SparkSession, tables_dir: str, *carry: str) -> DataFrame:
    return _obs(spark, tables_dir).select("line", *carry)


# DuckDB reading rules, shared by the reference SQL below.
CLASSIC_READINGS_CTE = """
classic AS (
  SELECT line_id, f[1] AS station_id, f[3] AS element,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS value
  FROM (SELECT line_id, string_split(line, ',') AS f FROM obs_lines)
  WHERE len(f) >= 4
)"""

STRICT_READINGS_CTE = """
parsed AS (
  SELECT line_id, src_file, received_at, l, string_split(l, ',') AS f
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
        FROM obs_lines)
),
typed AS (
  SELECT line_id, src_file, received_at, l, len(f) AS nf, f[1] AS station_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{8}') THEN CAST(try_strptime(f[2], '%Y%m%d') AS DATE) END AS obs_date,
         f[3] AS element,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS value,
         NULLIF(f[5], '') AS mflag, NULLIF(f[6], '') AS qflag, NULLIF(f[7], '') AS sflag, NULLIF(f[8], '') AS obs_time
  FROM parsed
),
readings AS (
  SELECT * FROM typed WHERE nf >= 4 AND obs_date IS NOT NULL AND value IS NOT NULL
)"""

LATEST_CTE = """
latest AS (
  SELECT station_id, obs_date, element, value, qflag, line_id, received_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element ORDER BY received_at DESC, line_id DESC) AS rn,
           count(*) OVER (PARTITION BY station_id, obs_date, element) AS n_versions
    FROM readings)
  WHERE rn = 1
)"""


# --------------------------------------------------------------------------
# The classic jobs and their building blocks


def select_element_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, station_id, value)`` of every TMAX line with an integer value."""
    return R.select_element(_classic(spark, tables_dir, "line_id"), "TMAX")


SELECT_ELEMENT_READINGS_SQL = (
    "WITH" + CLASSIC_READINGS_CTE + """
SELECT line_id, station_id, value FROM classic WHERE element = 'TMAX' AND value IS NOT NULL"""
)


def station_tmax_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-station job: mean TMAX per station over all lines."""
    means = R.station_means_with_rejects(_classic(spark, tables_dir), "TMAX")
    return means.where(F.col("n") > 0).select("station_id", "n", "total", "avg_value")


STATION_TMAX_MEANS_SQL = (
    "WITH" + CLASSIC_READINGS_CTE + """
SELECT station_id, count(*) AS n, CAST(sum(value) AS BIGINT) AS total, sum(value) / count(*) AS avg_value
FROM classic WHERE element = 'TMAX' AND value IS NOT NULL GROUP BY station_id"""
)


def overall_tmax_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global job: one row ``(n, total, avg_trunc, avg_value)`` over TMAX."""
    return R.element_average(R.select_element(_classic(spark, tables_dir, "line_id"), "TMAX"))


OVERALL_TMAX_MEAN_SQL = (
    "WITH" + CLASSIC_READINGS_CTE + """
SELECT count(value) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(value) AS BIGINT) // NULLIF(count(value), 0) AS avg_trunc,
       sum(value) / NULLIF(count(value), 0) AS avg_value
FROM classic WHERE element = 'TMAX' AND value IS NOT NULL"""
)


def element_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total, truncated and double mean per element spelling."""
    return R.mean_stats(R.classic_readings(_classic(spark, tables_dir)), ["element"], trunc=True)


ELEMENT_AVERAGES_SQL = (
    "WITH" + CLASSIC_READINGS_CTE + """
SELECT element, count(*) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(value) AS BIGINT) // count(*) AS avg_trunc, sum(value) / count(*) AS avg_value
FROM classic WHERE value IS NOT NULL GROUP BY element"""
)


def station_element_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and element: count, sum, mean, minimum and maximum."""
    r = R.classic_readings(_classic(spark, tables_dir))
    agg = r.groupBy("station_id", "element").agg(
        F.count("value").alias("n"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.select(
        "station_id", "element", "n", "total", (F.col("total") / F.col("n")).alias("avg_value"), "min_value", "max_value"
    )


STATION_ELEMENT_STATS_SQL = (
    "WITH" + CLASSIC_READINGS_CTE + """
SELECT station_id, element, count(*) AS n, CAST(sum(value) AS BIGINT) AS total, sum(value) / count(*) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM classic WHERE value IS NOT NULL GROUP BY station_id, element"""
)


def yearly_tmax_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global TMAX job for every year of observation at once."""
    r = _strict(spark, tables_dir).where(F.col("element") == "TMAX").withColumn("year", F.year("obs_date"))
    return R.mean_stats(r, ["year"], trunc=True)


YEARLY_TMAX_MEANS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(sum(value) AS BIGINT) // count(*) AS avg_trunc, sum(value) / count(*) AS avg_value
FROM readings WHERE element = 'TMAX' GROUP BY 1"""
)


# --------------------------------------------------------------------------
# Typed readings, data quality and version resolution


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first failing reason (or ``ok``) with the smallest line_id."""
    parsed = R.parse_lines(_obs(spark, tables_dir).select("line_id", "line"))
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.min("line_id").alias("example_line_id"))


REJECT_REASON_COUNTS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT reason, count(*) AS n, min(line_id) AS example_line_id FROM (
  SELECT line_id, CASE WHEN strpos(l, ',') = 0 THEN 'no_comma' WHEN nf < 4 THEN 'few_fields'
                       WHEN obs_date IS NULL THEN 'bad_date' WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS reason
  FROM typed) GROUP BY reason"""
)


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every station/date/element reading."""
    return R.latest_readings(_strict(spark, tables_dir, "line_id", "received_at"))


LATEST_READINGS_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + """
SELECT station_id, obs_date, element, value, qflag, line_id, received_at, n_versions FROM latest"""
)


def quality_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per element and quality flag ('' when none)."""
    r = _strict(spark, tables_dir).select("element", F.coalesce("qflag", F.lit("")).alias("qflag"))
    return r.groupBy("element", "qflag").agg(F.count(F.lit(1)).alias("n"))


QUALITY_FLAG_COUNTS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT element, coalesce(qflag, '') AS qflag, count(*) AS n FROM readings GROUP BY 1, 2"""
)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw line texts that arrived in two or more rows."""
    obs = _obs(spark, tables_dir)
    agg = obs.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return agg.where(F.col("n") >= 2)


DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS n, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM obs_lines GROUP BY line HAVING count(*) >= 2"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, readings that landed more than 30 days after their date."""
    r = _strict(spark, tables_dir, "received_at")
    delay = F.expr("timestampdiff(MICROSECOND, CAST(obs_date AS TIMESTAMP_NTZ), received_at)") / 86_400_000_000.0
    agg = r.select("station_id", delay.alias("delay")).groupBy("station_id").agg(
        F.count_if(F.col("delay") > 30).alias("n_late"),
        F.count(F.lit(1)).alias("n_total"),
        F.max("delay").alias("max_delay_days"),
    )
    return agg.where(F.col("n_late") > 0)


LATE_ARRIVALS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, count(*) FILTER (WHERE d > 30) AS n_late, count(*) AS n_total, max(d) AS max_delay_days
FROM (SELECT station_id, (epoch_us(received_at) - epoch_us(CAST(obs_date AS TIMESTAMP))) / 86400000000.0 AS d
      FROM readings)
GROUP BY station_id HAVING count(*) FILTER (WHERE d > 30) > 0"""
)


def misfiled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored in the file of another year than their date's."""
    r = _strict(spark, tables_dir, "line_id", "src_file")
    file_year = F.regexp_extract("src_file", r"([0-9]+)\.csv$", 1).try_cast("int")
    return r.where(F.year("obs_date") != file_year).select("line_id", "src_file", "obs_date", "station_id", "element")


MISFILED_LINES_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT line_id, src_file, obs_date, station_id, element FROM readings
WHERE year(obs_date) <> TRY_CAST(regexp_extract(src_file, '([0-9]+)\\.csv$', 1) AS INTEGER)"""
)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days reported, readings, first/last date and elements per station-year."""
    r = _strict(spark, tables_dir).withColumn("year", F.year("obs_date"))
    return r.groupBy("station_id", "year").agg(
        F.count_distinct("obs_date").alias("n_days"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.count_distinct("element").alias("n_elements"),
    )


STATION_COVERAGE_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT obs_date) AS n_days, count(*) AS n_readings,
       min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT element) AS n_elements
FROM readings GROUP BY 1, 2"""
)


def distinct_stations_per_year_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of reporting stations per year (1% relative
    standard deviation) next to the exact reading count."""
    r = _strict(spark, tables_dir).withColumn("year", F.year("obs_date"))
    return r.groupBy("year").agg(
        F.approx_count_distinct("station_id", rsd=0.01).cast("double").alias("approx_stations"),
        F.count(F.lit(1)).alias("n_readings"),
    )


# --------------------------------------------------------------------------
# Means by calendar unit and by station attributes


def station_year_tmax_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMAX per station and year, missing values excluded."""
    r = R.without_missing(_strict(spark, tables_dir).where(F.col("element") == "TMAX"))
    return R.mean_stats(r.withColumn("year", F.year("obs_date")), ["station_id", "year"])


STATION_YEAR_TMAX_MEANS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS n, CAST(sum(value) AS BIGINT) AS total,
       sum(value) / count(*) AS avg_value
FROM readings WHERE element = 'TMAX' AND value <> -9999 GROUP BY 1, 2"""
)


def station_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly TMAX and TMIN means per station (one shuffle for both)."""
    r = R.without_missing(_strict(spark, tables_dir).where(F.col("element").isin("TMAX", "TMIN")))
    r = r.select("station_id", F.trunc("obs_date", "month").alias("month"), "element", "value")
    tmax = F.when(F.col("element") == "TMAX", F.col("value").cast("bigint"))
    tmin = F.when(F.col("element") == "TMIN", F.col("value").cast("bigint"))
    agg = r.groupBy("station_id", "month").agg(
        F.count(tmax).alias("n_tmax"), F.sum(tmax).alias("s_tmax"), F.count(tmin).alias("n_tmin"), F.sum(tmin).alias("s_tmin")
    )
    return agg.select(
        "station_id",
        "month",
        "n_tmax",
        F.when(F.col("n_tmax") > 0, F.col("s_tmax") / F.col("n_tmax")).alias("avg_tmax"),
        "n_tmin",
        F.when(F.col("n_tmin") > 0, F.col("s_tmin") / F.col("n_tmin")).alias("avg_tmin"),
    )


STATION_MONTHLY_MEANS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax,
       sum(value) FILTER (WHERE element = 'TMAX') / count(*) FILTER (WHERE element = 'TMAX') AS avg_tmax,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       sum(value) FILTER (WHERE element = 'TMIN') / count(*) FILTER (WHERE element = 'TMIN') AS avg_tmin
FROM readings WHERE element IN ('TMAX', 'TMIN') AND value <> -9999 GROUP BY 1, 2"""
)


def _station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TMAX ``(station_id, n, total)`` without missing values: the per-station
    pre-aggregate that joins with the station list."""
    r = R.without_missing(_strict(spark, tables_dir).where(F.col("element") == "TMAX"))
    return r.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("bigint")).alias("total"))


def country_tmax_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean TMAX per country of the station list. Readings are reduced to one row
    per station before the join, so the join never sees raw readings."""
    per_station = _station_totals(spark, tables_dir)
    st = _stations(spark, tables_dir).select("station_id", "country_code")
    agg = per_station.join(st, "station_id").groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_stations"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return agg.select("country_code", "n_stations", "n", (F.col("total") / F.col("n")).alias("avg_value"))


COUNTRY_TMAX_MEANS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT s.country_code, count(DISTINCT r.station_id) AS n_stations, count(*) AS n, sum(r.value) / count(*) AS avg_value
FROM readings r JOIN stations s ON r.station_id = s.station_id
WHERE r.element = 'TMAX' AND r.value <> -9999 GROUP BY s.country_code"""
)


def readings_unknown_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids in the readings that the station list lacks."""
    per_station = _strict(spark, tables_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")
    )
    known = _stations(spark, tables_dir).select("station_id")
    return per_station.join(known, "station_id", "left_anti")


READINGS_UNKNOWN_STATION_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, count(*) AS n_readings, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM readings WHERE station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY station_id"""
)


def stations_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stations with no reading at all."""
    seen = _strict(spark, tables_dir).select("station_id").distinct()
    st = _stations(spark, tables_dir).select("station_id", "name", "country_code")
    return st.join(seen, "station_id", "left_anti")


STATIONS_WITHOUT_READINGS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT station_id, name, country_code FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.station_id = s.station_id)"""
)


def top_warmest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten warmest stations with at least 365 TMAX readings. The limit is a
    per-task top-k followed by a merge of at most ten rows per task."""
    per_station = _station_totals(spark, tables_dir).where(F.col("n") >= 365)
    ranked = per_station.select("station_id", "n", (F.col("total") / F.col("n")).alias("avg_value"))
    top = ranked.orderBy(F.col("avg_value").desc(), F.col("station_id")).limit(10)
    w = Window.orderBy(F.col("avg_value").desc(), F.col("station_id"))
    return top.select(F.row_number().over(w).alias("pos"), "station_id", "n", "avg_value")


TOP_WARMEST_STATIONS_SQL = (
    "WITH" + STRICT_READINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, station_id) AS INTEGER) AS pos, station_id, n, avg_value
FROM (SELECT station_id, count(*) AS n, sum(value) / count(*) AS avg_value FROM readings
      WHERE element = 'TMAX' AND value <> -9999 GROUP BY station_id HAVING count(*) >= 365)
ORDER BY avg_value DESC, station_id LIMIT 10"""
)


# --------------------------------------------------------------------------
# Daily series: the latest version of each station-day


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest TMAX minus latest TMIN on each station-day having both."""
    r = _strict(spark, tables_dir, "line_id", "received_at").where(F.col("element").isin("TMAX", "TMIN"))
    version = F.struct("received_at", "line_id", "value")
    latest = [F.max(F.when(F.col("element") == e, version))["value"].alias(e.lower()) for e in ("TMAX", "TMIN")]
    days = r.groupBy("station_id", "obs_date").agg(*latest)
    both = days.where((F.col("tmax") != R.MISSING_VALUE) & (F.col("tmin") != R.MISSING_VALUE))
    return both.withColumn("range", F.col("tmax") - F.col("tmin"))


def _daily_sql(element: str) -> str:
    return f"""
SELECT station_id, obs_date, value FROM latest WHERE element = '{element}' AND value <> -9999"""


DAILY_TEMPERATURE_RANGE_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
tx AS ({_daily_sql('TMAX')}), tn AS ({_daily_sql('TMIN')})
SELECT tx.station_id, tx.obs_date, tx.value AS tmax, tn.value AS tmin, tx.value - tn.value AS range
FROM tx JOIN tn ON tx.station_id = tn.station_id AND tx.obs_date = tn.obs_date"""
)


def hottest_days_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hottest station-days of each year (latest TMAX versions)."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "TMAX").withColumn("year", F.year("obs_date"))
    top = top_k_per_group(d, ["year"], [F.col("value").desc(), F.col("station_id"), F.col("obs_date")], 10)
    return top.select("year", "pos", "station_id", "obs_date", "value")


HOTTEST_DAYS_PER_YEAR_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS ({_daily_sql('TMAX')})
SELECT year, pos, station_id, obs_date, value FROM (
  SELECT CAST(year(obs_date) AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year(obs_date) ORDER BY value DESC, station_id, obs_date) AS INTEGER) AS pos,
         station_id, obs_date, value FROM d)
WHERE pos <= 10"""
)


def rolling_7day_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day TMAX mean per station-day with a value.

    The window runs over the per-day series of one station (one row per day at
    most), ordered by the day number, with a range frame of six days back."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "TMAX").withColumn("_day", F.unix_date("obs_date"))
    w = Window.partitionBy("station_id").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "station_id",
        "obs_date",
        F.count("value").over(w).cast("int").alias("n_days"),
        F.avg("value").over(w).alias("avg_7d"),
    )


ROLLING_7DAY_TMAX_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS ({_daily_sql('TMAX')})
SELECT a.station_id, a.obs_date, CAST(count(*) AS INTEGER) AS n_days, avg(b.value) AS avg_7d
FROM d a JOIN d b ON a.station_id = b.station_id AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.station_id, a.obs_date"""
)


def heat_wave_runs(spark: SparkSession, tables_dir: str, threshold: int = 350, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive hot days (TMAX >= 35.0 degrees) per station.

    Gaps-and-islands: among hot days, day number minus the day's position in
    the station's sequence is constant along a run of consecutive days."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "TMAX").where(F.col("value") >= threshold)
    w = Window.partitionBy("station_id").orderBy("obs_date")
    islands = d.withColumn("_grp", F.unix_date("obs_date") - F.row_number().over(w))
    runs = islands.groupBy("station_id", "_grp").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("value").alias("max_value"),
    )
    return runs.where(F.col("days") >= min_days).drop("_grp")


HEAT_WAVE_RUNS_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS (SELECT * FROM ({_daily_sql('TMAX')}) WHERE value >= 350),
g AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY obs_date) AS INTEGER) AS grp FROM d)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(value) AS max_value
FROM g GROUP BY station_id, grp HAVING count(*) >= 3"""
)


def monthly_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a value, total and wet days of PRCP per station-month."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "PRCP")
    return d.groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.count_if(F.col("value") > 0).alias("wet_days"),
    )


MONTHLY_PRECIPITATION_TOTALS_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS ({_daily_sql('PRCP')})
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n_days,
       CAST(sum(value) AS BIGINT) AS total, count(*) FILTER (WHERE value > 0) AS wet_days
FROM d GROUP BY 1, 2"""
)


def tmax_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day's TMAX minus the station's mean for that calendar month
    over all years (a window over one station-month-of-year, ~31 rows a year)."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "TMAX")
    w = Window.partitionBy("station_id", F.month("obs_date"))
    normal = F.avg("value").over(w)
    return d.select("station_id", "obs_date", "value", normal.alias("normal")).withColumn(
        "anomaly", F.col("value") - F.col("normal")
    )


TMAX_ANOMALIES_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS ({_daily_sql('TMAX')})
SELECT station_id, obs_date, value, normal, value - normal AS anomaly FROM (
  SELECT *, avg(value) OVER (PARTITION BY station_id, month(obs_date)) AS normal FROM d)"""
)


# --------------------------------------------------------------------------
# Approximate statistics


def tmax_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-station median and 90th percentile of TMAX.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    with a map-side partial phase; accuracy 10,000 gives a rank error of at
    most 0.01% of the group size, far inside the 1% needed here."""
    r = R.classic_readings(_classic(spark, tables_dir), "TMAX").where("valid")
    r = R.without_missing(r)
    agg = r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.5, 0.9], 10000).alias("_q")
    )
    return agg.select("station_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def station_tmax_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warming trend per station: the least-squares slope of the daily TMAX
    series (latest versions, missing values excluded) against time, in tenths
    of a degree per decade, for stations whose days span at least three years.
    ``regr_slope`` is an ordinary aggregate with a map-side partial phase."""
    d = R.daily_values(_strict(spark, tables_dir, "line_id", "received_at"), "TMAX")
    agg = d.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        F.regr_slope(F.col("value").cast("double"), F.unix_date("obs_date").cast("double")).alias("_slope"),
    )
    span = F.datediff("last_date", "first_date")
    return agg.where(span >= 1095).select(
        "station_id", "n_days", "first_date", "last_date", F.round(F.col("_slope") * 3652.5, 6).alias("slope_per_decade")
    )


STATION_TMAX_TREND_SQL = (
    "WITH" + STRICT_READINGS_CTE + "," + LATEST_CTE + f""",
d AS ({_daily_sql('TMAX')})
SELECT station_id, count(*) AS n_days, min(obs_date) AS first_date, max(obs_date) AS last_date,
       round(regr_slope(CAST(value AS DOUBLE), CAST(obs_date - DATE '1970-01-01' AS DOUBLE)) * 3652.5, 6) AS slope_per_decade
FROM d GROUP BY station_id HAVING max(obs_date) - min(obs_date) >= 1095"""
)
