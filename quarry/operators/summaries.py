"""Stored summaries of values from which quantiles of any span of years are answered, without the values themselves.

A summary is a quantile sketch of fixed size. Merging sketches gives the sketch of all their values, so a table with one
for each country and year is enough for every span. A new year is added beside those already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources import storage

#: Accuracy of a sketch: at 1000, quantiles lie within half a percent of their rank.
SKETCH_SIZE = 1000


def add_years(values: DataFrame, table: str) -> None:
    """Summarize ``(country_code, year, value)`` into the folder ``table``; years that it already holds stay as they are."""
    spark = values.sparkSession
    stored = [int(name.split("=")[1]) for name in storage.list_names(spark, table) if name.startswith("year=")]
    new = values.where(~F.col("year").isin(stored)) if stored else values
    summaries = new.groupBy("country_code", "year").agg(
        F.count("value").alias("n"), F.kll_sketch_agg_bigint(F.col("value").cast("bigint"), F.lit(SKETCH_SIZE)).alias("sketch")
    )
    summaries.write.mode("append").partitionBy("year").parquet(table)


def quantiles_of_spans(spark: SparkSession, table: str, ranks: dict[str, float]) -> DataFrame:
    """``(country_code, from_year, to_year, n, *ranks)`` for every span between two years that a country has values in.

    ``ranks`` names a column for each wanted rank, such as ``{"p50": 0.5}``. From each first year on, the sketches are merged
    year by year, so a span costs one merge whatever its length."""
    stored = spark.read.schema("country_code string, n bigint, sketch binary, year int").parquet(table)
    first = stored.select("country_code", F.col("year").alias("from_year"))
    so_far = Window.partitionBy("country_code", "from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    spans = stored.join(first, "country_code").where("from_year <= year").select(
        "country_code",
        "from_year",
        F.col("year").alias("to_year"),
        F.sum("n").over(so_far).alias("n"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).over(so_far).alias("sketch"),
    )
    wanted = F.kll_sketch_get_quantile_bigint("sketch", F.array(*(F.lit(float(r)) for r in ranks.values())))
    answered = spans.select("country_code", "from_year", "to_year", "n", wanted.alias("q"))
    return answered.select("country_code", "from_year", "to_year", "n", *(F.col("q")[k].cast("int").alias(name) for k, name in enumerate(ranks)))
