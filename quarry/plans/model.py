"""A regression tree for daily maximum temperature.

Features: station latitude, longitude and elevation, and the day of the year.
Label: the station-day's latest TMAX reading (missing values excluded). Days
are split into training and held-out sets by a hash of the date (a fifth of
all days held out), so the split is repeatable and the same for all stations.
Training is Spark ML's distributed decision tree (per-level histogram
aggregation); scoring is a narrow projection.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import readings as R
from quarry.sources.tables import read_table

UNKNOWN_ELEVATION = -999.9  # sentinel for an unknown elevation in the station list
FEATURES = ["latitude", "longitude", "elevation", "day_of_year"]


def station_day_features(readings_df: DataFrame, stations: DataFrame) -> DataFrame:
    """``(station_id, obs_date, value, latitude, longitude, elevation,
    day_of_year)``. Unknown elevations become -1000 (a value trees can split
    on apart from real heights); readings of unlisted stations are left out."""
    daily = R.daily_values(readings_df, "TMAX")
    elev = F.when(F.col("elevation").isNull() | (F.col("elevation") == UNKNOWN_ELEVATION), F.lit(-1000.0)).otherwise(
        F.col("elevation")
    )
    st = stations.select("station_id", "latitude", "longitude", elev.alias("elevation"))
    return daily.join(st, "station_id").withColumn("day_of_year", F.dayofyear("obs_date").cast("double"))


def held_out(obs_date_col: str = "obs_date", buckets: int = 5) -> F.Column:
    """True for the fifth of all calendar days chosen by a hash of the date."""
    return F.pmod(F.xxhash64(F.col(obs_date_col)), F.lit(buckets)) == 0


def train_and_score(
    data: DataFrame,
    max_depth: int = 8,
    max_bins: int = 64,
    min_rows_per_leaf: int = 20,
    seed: int = 7,
    plausible_value: int = 700,
) -> DataFrame:
    """Fit on the training days, score all held-out days; one metrics row.
    Training leaves out corrupt labels beyond ``plausible_value`` tenths of a
    degree (no daily maximum on Earth lies outside +-70.0 degrees) and reports
    their number as ``n_left_out``.
    Leaves hold at least ``min_rows_per_leaf`` training days, so one odd
    reading cannot become a leaf of its own."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data)
    vec = vec.withColumn("label", F.col("value").cast("double"))
    vec = vec.select("features", "label", held_out().alias("test")).checkpoint()  # parsed once for all passes below
    plausible = F.abs("label") <= plausible_value
    train = vec.where(~F.col("test") & plausible)
    model = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=min_rows_per_leaf, seed=seed
    ).fit(train)
    miss = F.when(F.col("test"), F.col("label") - F.col("prediction"))
    squares, held = F.sum(miss * miss), F.when(F.col("test"), F.col("label"))
    return model.transform(vec).agg(
        F.count_if(~F.col("test") & plausible).alias("n_train"),
        F.count_if("test").alias("n_test"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
        F.avg(F.abs(miss)).alias("mae"),
        (1 - F.try_divide(squares, F.var_pop(held) * F.count(held))).alias("r2"),
        F.lit(model.depth).alias("depth"),
        F.lit(model.numNodes).alias("n_nodes"),
        F.count_if(~F.col("test") & ~plausible).alias("n_left_out"),
    )


def tmax_regression_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the tree on ``obs_lines`` and ``stations`` and report held-out error."""
    data = station_day_features(R.readings(read_table(spark, tables_dir, "obs_lines")), read_table(spark, tables_dir, "stations"))
    return train_and_score(data)
