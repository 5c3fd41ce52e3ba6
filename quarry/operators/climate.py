"""Temperature series of stations compared over time, over space and with what was known earlier.

All functions start from daily values or readings and reduce them to months or places before anything is joined, so a
dense station costs no more than one row for each day or month.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.readings import MISSING_VALUE

EARTH_RADIUS_KM = 6371.0


def located(stations: DataFrame) -> DataFrame:
    """``(station_id, latitude, longitude)`` of stations with possible coordinates; one listed repeatedly counts at its smallest."""
    possible = stations.where("latitude between -90 and 90 and longitude between -180 and 180")
    return possible.groupBy("station_id").agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("station_id", "at.*")


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """``(station_id, month, anomaly)``: how far a month's daily values lie on average above the station's mean of that calendar
    month over all years. The mean of the differences is the difference of the means, so days are added up only once."""
    months = daily.groupBy("station_id", F.trunc("obs_date", "month").alias("month")).agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    all_years = Window.partitionBy("station_id", F.month("month"))
    usual = F.sum("total").over(all_years) / F.sum("n").over(all_years)
    return months.select("station_id", "month", (F.col("total") / F.col("n") - usual).alias("anomaly"))


def world_series(anomalies: DataFrame, stations: DataFrame, degrees: int = 5) -> DataFrame:
    """``(month, n_stations, n_cells, anomaly)``: anomalies averaged within cells of the map, then over cells by their area.

    Many stations in one region thus count no more than a few in another. A cell includes its lower edges; the poles belong
    to the cells next to them, and longitude 180 is -180."""
    row = F.least(F.floor(F.col("latitude") / degrees), F.lit(90 // degrees - 1))
    column = F.floor(F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude")) / degrees)
    cells = located(stations).select("station_id", row.alias("row"), column.alias("column"))
    means = anomalies.join(cells, "station_id").groupBy("month", "row", "column").agg(F.avg("anomaly").alias("mean"), F.count(F.lit(1)).alias("n"))
    area = F.cos(F.radians((F.col("row") + 0.5) * degrees))
    return means.groupBy("month").agg(
        F.sum("n").alias("n_stations"),
        F.count(F.lit(1)).alias("n_cells"),
        F.round(F.sum(F.col("mean") * area) / F.sum(area), 6).alias("anomaly"),
    )


def places_within(places: DataFrame, km: float) -> DataFrame:
    """``(latitude, longitude, near_latitude, near_longitude)`` for all places at most ``km`` apart, each with itself too.

    Places are put into cubes as wide as the straight line that spans ``km`` on the globe, so only neighbouring cubes are
    compared. Cubes have no date line and no poles."""
    reach = 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    level = F.cos(F.radians("latitude")) * EARTH_RADIUS_KM
    points = places.select("latitude", "longitude").distinct().select(
        "latitude",
        "longitude",
        (level * F.cos(F.radians("longitude"))).alias("x"),
        (level * F.sin(F.radians("longitude"))).alias("y"),
        (F.sin(F.radians("latitude")) * EARTH_RADIUS_KM).alias("z"),
    )
    cube = [F.floor(F.col(c) / (reach * 1.000001)).alias(f"cube_{c}") for c in "xyz"]
    homes = points.select("*", *cube)
    around = homes
    for c in "xyz":
        around = around.withColumn(f"cube_{c}", F.explode(F.array(*(F.col(f"cube_{c}") + step for step in (-1, 0, 1)))))
    near = homes.select(F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), *(F.col(c).alias(f"near_{c}") for c in "xyz"), *(f"cube_{c}" for c in "xyz"))
    apart = reduce(lambda a, b: a + b, (F.pow(F.col(c) - F.col(f"near_{c}"), 2) for c in "xyz"))
    pairs = around.join(near, ["cube_x", "cube_y", "cube_z"])
    return pairs.where(F.sqrt(apart) <= reach).select("latitude", "longitude", "near_latitude", "near_longitude")


def compared_with_neighbours(daily: DataFrame, stations: DataFrame, km: float = 300, suspect_above: float = 150) -> DataFrame:
    """``(station_id, obs_date, value, n_neighbours, neighbour_mean, suspect)`` for each value with others within ``km`` on its day.

    Values are first added up by place and day, and sums move to the places around. So the work grows with the number of
    places near each other, not with that of station pairs."""
    placed = daily.join(located(stations), "station_id")
    place_days = placed.groupBy("latitude", "longitude", "obs_date").agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    around = (
        place_days.join(places_within(located(stations), km), ["latitude", "longitude"])
        .groupBy(F.col("near_latitude").alias("latitude"), F.col("near_longitude").alias("longitude"), "obs_date")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )
    others = placed.join(around, ["latitude", "longitude", "obs_date"]).where("n > 1").select(
        "station_id", "obs_date", "value", (F.col("n") - 1).alias("n_neighbours"), ((F.col("total") - F.col("value")) / (F.col("n") - 1)).alias("neighbour_mean")
    )
    return others.withColumn("suspect", F.abs(F.col("value") - F.col("neighbour_mean")) > suspect_above)


def known_then_and_now(readings: DataFrame) -> DataFrame:
    """``(station_id, month, n_then, avg_then, n_now, avg_now, n_changed)``: monthly means from what had arrived when the month
    ended beside those from everything.

    ``readings`` are those of one element, with ``received_at`` and ``line_id``. A day's value at a moment is its latest
    reading received before; none, if that one is the missing value. Both values of a day come from one aggregation."""
    version = F.struct("received_at", "line_id", "value")
    month_end = F.add_months(F.trunc("obs_date", "month"), 1).cast("timestamp_ntz")
    days = readings.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("received_at") < month_end, version))["value"].alias("then"), F.max(version)["value"].alias("now")
    )
    then, now = (F.nullif(F.col(c), F.lit(MISSING_VALUE)).alias(c) for c in ("then", "now"))
    months = days.select("station_id", F.trunc("obs_date", "month").alias("month"), then, now).groupBy("station_id", "month").agg(
        F.count("then").alias("n_then"),
        F.avg("then").alias("avg_then"),
        F.count("now").alias("n_now"),
        F.avg("now").alias("avg_now"),
        F.count_if(F.col("then") != F.col("now")).alias("n_changed"),
    )
    return months.where("n_then > 0 or n_now > 0")


def likeliest_shift(anomalies: DataFrame, min_months: int = 24) -> DataFrame:
    """``(station_id, n_months, break_month, statistic, shift)``: where each station's series most likely moved to another level.

    Every month but the first may begin a new level. The statistic weighs how far the standardized means before and from
    that month on lie from zero, by their lengths; the greatest wins, of equal ones the first. Sums up to each month give all
    means in one pass. Series shorter than ``min_months`` or without any change are left out."""
    series = Window.partitionBy("station_id")
    before = series.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = anomalies.select(
        "station_id",
        "month",
        F.count(F.lit(1)).over(series).alias("n"),
        F.avg("anomaly").over(series).alias("mean"),
        F.stddev_samp("anomaly").over(series).alias("deviation"),
        F.sum("anomaly").over(series).alias("total"),
        F.count(F.lit(1)).over(before).alias("k"),
        F.sum("anomaly").over(before).alias("earlier"),
    ).where(f"n >= {min_months} and k > 0 and deviation > 1e-9")
    first, second = F.col("earlier") / F.col("k"), (F.col("total") - F.col("earlier")) / (F.col("n") - F.col("k"))
    a, b = ((level - F.col("mean")) / F.col("deviation") for level in (first, second))
    statistic = F.col("k") * a * a + (F.col("n") - F.col("k")) * b * b
    candidates = sums.select("station_id", "n", "month", statistic.alias("statistic"), (second - first).alias("shift"))
    # Sums in floating point differ in their last digits, which must not decide between equal statistics.
    best = F.min(F.struct((-F.round("statistic", 9)).alias("order"), "month", "n", "statistic", "shift")).alias("best")
    return candidates.groupBy("station_id").agg(best).select(
        "station_id", F.col("best.n").alias("n_months"), F.col("best.month").alias("break_month"), "best.statistic", "best.shift"
    )


def yearly_indices(readings: DataFrame) -> DataFrame:
    """Each station's ``summer_days, frost_days, tropical_nights, hottest, coldest, longest_dry, wettest_5_days`` by year.

    ``readings`` have ``received_at`` and ``line_id``; the latest of a day counts, and none if that is the missing value. An
    index is null in a year without values of its element. Values are in tenths. Dry days have less than one millimetre of
    rain; a dry spell ends with a day without a value. The wettest five days lie within the year, days without a value
    counting as none."""
    version = F.struct("received_at", "line_id", "value")
    elements = {"TMAX": "tmax", "TMIN": "tmin", "PRCP": "rain"}
    latest = (F.nullif(F.max(F.when(F.col("element") == e, version))["value"], F.lit(MISSING_VALUE)).alias(c) for e, c in elements.items())
    days = readings.where(F.col("element").isin(*elements)).groupBy("station_id", "obs_date").agg(*latest)
    days = days.where("tmax is not null or tmin is not null or rain is not null").withColumn("year", F.year("obs_date"))
    year = ["station_id", "year"]

    def days_with(condition: str, element: str):
        return F.when(F.count(element) > 0, F.count_if(F.expr(condition)).cast("int"))

    counted = days.groupBy(*year).agg(
        days_with("tmax > 250", "tmax").alias("summer_days"),
        days_with("tmin < 0", "tmin").alias("frost_days"),
        days_with("tmin > 200", "tmin").alias("tropical_nights"),
        F.max("tmax").alias("hottest"),
        F.min("tmin").alias("coldest"),
        F.count("rain").alias("rain_days"),
    )
    # Consecutive dry days share the difference of their day number and their place in the series.
    dry = days.where("rain < 10").withColumn("spell", F.unix_date("obs_date") - F.row_number().over(Window.partitionBy(*year).orderBy("obs_date")))
    longest = dry.groupBy(*year, "spell").agg(F.count(F.lit(1)).cast("int").alias("days")).groupBy(*year).agg(F.max("days").alias("longest_dry"))
    # A day belongs to the five-day spans that begin up to four days before it.
    day, spans = F.dayofyear("obs_date"), F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))) - 4
    starts = F.sequence(F.greatest(day - 4, F.lit(1)), F.least(day, spans))
    sums = days.where("rain is not null").select(*year, "rain", spans.alias("spans"), F.explode(starts).alias("start")).groupBy(*year, "start", "spans").agg(F.sum("rain").alias("rain"))
    wettest = sums.groupBy(*year).agg(F.max("rain").alias("most"), (F.count(F.lit(1)) < F.max("spans")).alias("has_empty"))
    joined = counted.join(longest, year, "left").join(wettest, year, "left")
    return joined.select(
        *year, "summer_days", "frost_days", "tropical_nights", "hottest", "coldest",
        F.when(F.col("rain_days") > 0, F.coalesce("longest_dry", F.lit(0))).alias("longest_dry"),
        F.when(F.col("has_empty"), F.greatest("most", F.lit(0))).otherwise(F.col("most")).alias("wettest_5_days"),
    )
