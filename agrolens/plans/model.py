"""Predicting exported NDVI of a farm-day from that day's weather.

Training rows are the farm-days where an NDVI export and hourly weather
meet (the daily feature table). Features are the day's weather means and
total precipitation, the season (day of year as sine and cosine) and the
farm. A deterministic hash of (city, date) holds out a share of the rows,
which the fitted model scores.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.plans.features import feature_table_daily
from agrolens.session import shared_dir

WEATHER_FEATURES = ["temperature_mean", "humidity_mean", "wind_speed_mean", "precipitation_sum"]
# Share of farm-days held out for scoring, in percent.
HOLDOUT_PERCENT = 20
# Slots farm names are hashed into, so the model's size does not grow with the number of farms.
CITY_SLOTS = 512


def training_rows(daily: DataFrame) -> DataFrame:
    """Farm-days with a known NDVI, seasonal features and a stable train/holdout split."""
    doy = F.dayofyear("date") * (2 * math.pi / 365.25)
    split = F.when(F.pmod(F.xxhash64("city", "date"), F.lit(100)) < HOLDOUT_PERCENT, "holdout").otherwise("train")
    return daily.where(F.col("ndvi_mean").isNotNull()).select(
        "city", "date", F.col("ndvi_mean").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES],
        F.sin(doy).alias("season_sin"), F.cos(doy).alias("season_cos"), split.alias("split"),
    )


def ndvi_model_pipeline() -> Pipeline:
    filled = [f"{c}_f" for c in WEATHER_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=WEATHER_FEATURES, outputCols=filled, strategy="mean"),
        FeatureHasher(inputCols=["city"], outputCol="city_vec", numFeatures=CITY_SLOTS),
        VectorAssembler(inputCols=filled + ["season_sin", "season_cos", "city_vec"], outputCol="features",
                        handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ])


def ndvi_from_weather_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training farm-days and score the held-out ones.

    Columns: city, date, ndvi_mean (observed), prediction, residual and
    baseline (the training mean NDVI, the no-skill reference).
    """
    shared_dir(spark)
    rows = training_rows(feature_table_daily(spark, data_dir)).checkpoint()
    train = rows.where(F.col("split") == "train")
    holdout = rows.where(F.col("split") == "holdout")
    if train.limit(1).count() == 0:
        empty = "city string, date date, ndvi_mean double, prediction double, residual double, baseline double"
        return spark.createDataFrame([], empty)
    model = ndvi_model_pipeline().fit(train)
    baseline = train.agg(F.avg("label").alias("baseline"))
    scored = model.transform(holdout).withColumn("_k", F.lit(1)).join(
        F.broadcast(baseline.withColumn("_k", F.lit(1))), "_k")
    return scored.select(
        "city", "date", F.col("label").alias("ndvi_mean"), "prediction",
        (F.col("prediction") - F.col("label")).alias("residual"), "baseline",
    )
