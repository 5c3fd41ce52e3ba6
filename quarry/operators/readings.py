"""Parsing and aggregating daily weather readings from raw CSV lines.

A raw line is ``station_id,YYYYMMDD,element,value,mflag,qflag,sflag,obs_time``
with no header and no quoting. Two reading rules are used by the jobs:

* the *classic* rule of the original per-station and global jobs: split the line
  as it is, need four fields and an integer value; the date is never looked at;
* the *strict* rule used by the typed table and the calendar analytics: drop one
  trailing carriage return first and also need a real ``yyyyMMdd`` date.

Everything here is a narrow projection of built-in expressions, so a scan of
the raw lines, the parse and the map side of any following aggregation run in
one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import (
    computed_once,
    date_or_null,
    drop_trailing_cr,
    empty_to_null,
    field,
    int32_or_null,
    split_all,
)

MISSING_VALUE = -9999  # sentinel for a missing reading in the raw files

REJECT_REASONS = ("no_comma", "few_fields", "bad_date", "bad_value")


def parse_lines(obs: DataFrame, drop_cr: bool = True, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Project every raw line into typed reading columns plus a ``reason``:
    the first of ``no_comma``, ``few_fields``, ``bad_date``, ``bad_value`` that
    applies, else ``ok``. Nothing is dropped here; with ``keep_line`` the raw
    line stays as well.

    The line is split once and each field is converted once (see
    :func:`computed_once`); the reason is then a cheap test on those columns,
    so filtering on it does not repeat the parse."""
    line = drop_trailing_cr(F.col(line_col)) if drop_cr else F.col(line_col)
    keep = [c for c in obs.columns if c != line_col or keep_line]
    split = computed_once(obs, *[F.col(c) for c in keep], split_all(line, ",").alias("_parts"))
    p = F.col("_parts")
    typed = computed_once(
        split,
        *[F.col(c) for c in keep],
        field(p, 1).alias("station_id"),
        date_or_null(field(p, 2)).alias("obs_date"),
        field(p, 3).alias("element"),
        int32_or_null(field(p, 4)).alias("value"),
        empty_to_null(field(p, 5)).alias("mflag"),
        empty_to_null(field(p, 6)).alias("qflag"),
        empty_to_null(field(p, 7)).alias("sflag"),
        empty_to_null(field(p, 8)).alias("obs_time"),
        F.size(p).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") == 1, "no_comma")
        .when(F.col("_n") < 4, "few_fields")
        .when(F.col("obs_date").isNull(), "bad_date")
        .when(F.col("value").isNull(), "bad_value")
        .otherwise("ok")
    )
    return typed.select(*[c for c in typed.columns if c != "_n"], reason.alias("reason"))


def readings(obs: DataFrame) -> DataFrame:
    """Readings by the strict rule: one trailing CR dropped, at least four fields,
    a real date and a 32-bit integer value (``-9999`` kept). Repeats are kept."""
    return parse_lines(obs, drop_cr=True).where(F.col("reason") == "ok").drop("reason")


def without_missing(df: DataFrame) -> DataFrame:
    """Drop readings whose value is the missing-value sentinel."""
    return df.where(F.col("value") != MISSING_VALUE)


def classic_readings(obs: DataFrame, element: str | None = None) -> DataFrame:
    """Readings by the classic rule (line split as is, four fields, integer value,
    date ignored). With ``element`` only that exact element spelling is looked
    at; the result then has ``valid`` telling whether its value parsed, so that
    callers can count rejects in the same pass. Without ``element`` only valid
    readings of all elements are returned."""
    keep = [c for c in obs.columns if c != "line"]
    split = computed_once(obs, *[F.col(c) for c in keep], split_all(F.col("line"), ",").alias("_parts"))
    p = F.col("_parts")
    staged = split.where(F.size(p) >= 4)
    if element is not None:
        staged = staged.where(field(p, 3) == element)
    out = computed_once(
        staged,
        *[F.col(c) for c in keep],
        field(p, 1).alias("station_id"),
        field(p, 3).alias("element"),
        int32_or_null(field(p, 4)).alias("value"),
    )
    if element is None:
        return out.where(F.col("value").isNotNull())
    return out.withColumn("valid", F.col("value").isNotNull())


def select_element(obs: DataFrame, element: str = "TMAX", strict: bool = False) -> DataFrame:
    """``(line_id, station_id, value)`` for every line of one element with a valid
    value. Lines of the element with an invalid value are dropped, or fail the
    job when ``strict``; lines of other elements are never checked."""
    sel = classic_readings(obs, element)
    if strict:
        sel = sel.withColumn(
            "valid",
            F.when(F.col("valid"), True).otherwise(
                F.raise_error(F.concat(F.lit(f"invalid {element} value at line_id "), F.col("line_id").cast("string")))
            ),
        )
    return sel.where("valid").select("line_id", "station_id", "value")


def invalid_element_count(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """One row ``(n_rejected)``: lines of ``element`` whose value is not an integer."""
    return classic_readings(obs, element).agg(F.count_if(~F.col("valid")).alias("n_rejected"))


def _mean_cols(n: Column, total: Column, trunc: bool) -> list[Column]:
    cols = [n.alias("n"), total.alias("total")]
    if trunc:
        cols.append(F.when(n > 0, F.expr("total div n")).alias("avg_trunc"))
    cols.append(F.when(n > 0, total / n).alias("avg_value"))
    return cols


def mean_stats(df: DataFrame, keys: list[str], trunc: bool = False, value_col: str = "value") -> DataFrame:
    """Per key: ``n``, 64-bit ``total``, optionally ``avg_trunc`` (integer division
    rounded toward zero) and ``avg_value`` (``total / n`` as a double). Partial
    aggregation runs before the shuffle, so hot keys cost one row per task."""
    agg = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"), F.sum(F.col(value_col).cast("bigint")).alias("total")
    )
    return agg.select(*keys, *_mean_cols(F.col("n"), F.col("total"), trunc))


def element_average(readings_df: DataFrame) -> DataFrame:
    """Global ``(n, total, avg_trunc, avg_value)``; ``n = 0`` and nulls when empty."""
    agg = readings_df.agg(F.count("value").alias("n"), F.sum(F.col("value").cast("bigint")).alias("total"))
    return agg.select(*_mean_cols(F.col("n"), F.col("total"), trunc=True))


def station_averages(readings_df: DataFrame) -> DataFrame:
    """Per-station ``(station_id, n, total, avg_value)`` with the true count under
    any partitioning."""
    return mean_stats(readings_df, ["station_id"])


def station_means_with_rejects(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """Per station: ``n``, ``total``, ``avg_value`` and ``n_rejected`` (lines of the
    element with an invalid value) from a single scan. Stations whose lines of
    the element were all invalid have ``n = 0``."""
    sel = classic_readings(obs, element)
    agg = sel.groupBy("station_id").agg(
        F.count("value").alias("n"),
        F.sum(F.col("value").cast("bigint")).alias("total"),
        F.count_if(~F.col("valid")).alias("n_rejected"),
    )
    return agg.select("station_id", *_mean_cols(F.col("n"), F.col("total"), trunc=False), "n_rejected")


def latest_readings(readings_df: DataFrame, extra: tuple[str, ...] = ("qflag",)) -> DataFrame:
    """The latest reading per ``(station_id, obs_date, element)``: greatest
    ``received_at``, then greatest ``line_id``, with ``n_versions``.

    ``max(struct(...))`` is an ordinary aggregate with a partial (map-side)
    phase, so a feed that repeats one triple many times is collapsed before the
    shuffle instead of being sorted inside one window partition.
    """
    payload = F.struct("received_at", "line_id", "value", *extra)
    agg = readings_df.groupBy("station_id", "obs_date", "element").agg(
        F.max(payload).alias("_latest"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(
        "station_id",
        "obs_date",
        "element",
        F.col("_latest.value").alias("value"),
        *[F.col(f"_latest.{c}").alias(c) for c in extra],
        F.col("_latest.line_id").alias("line_id"),
        F.col("_latest.received_at").alias("received_at"),
        "n_versions",
    )


def daily_values(readings_df: DataFrame, element: str) -> DataFrame:
    """``(station_id, obs_date, value)``: the latest reading of each station-day of
    one element, leaving out days whose latest reading is the missing sentinel
    (earlier versions do not stand in for it)."""
    latest = latest_readings(readings_df.where(F.col("element") == element), extra=())
    return latest.where(F.col("value") != MISSING_VALUE).select("station_id", "obs_date", "value")
