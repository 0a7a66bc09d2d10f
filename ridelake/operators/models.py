"""Models over trips and surge: duration prediction, surge forecast and pickup hotspots.

All three use Spark MLlib estimators, which fit from distributed aggregates
(normal equations / gradient steps / centroid updates) without pulling the
training rows to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.facts import completed_rows
from ridelake.schemas import SURGE_EVENT


def _category(c) -> F.Column:
    """A category label for the encoders, which need non-empty text."""
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit("(none)")).otherwise(c)


def _holdout(df: DataFrame, key: str, test_percent: int = 20) -> DataFrame:
    """Deterministic train/test split by a hash of the row key (stable across runs)."""
    return df.withColumn("split", F.when(F.abs(F.xxhash64(key)) % 100 < test_percent, "test")
                         .otherwise("train"))


def trip_minutes_model(silver: DataFrame) -> DataFrame:
    """Predict trip minutes from distance, region, vehicle type and UTC hour of day.

    A linear model on distance plus one-hot region, vehicle type and hour,
    fitted on 80 % of completed trips (split by a hash of the event id) and
    applied to all of them.  Returns every completed trip with its prediction
    and split, so held-out accuracy can be measured on the ``test`` rows.
    """
    rows = (completed_rows(silver)
            .where(F.col("trip_minutes").isNotNull() & F.col("trip_distance").isNotNull())
            .select("event_id", "event_ts", "trip_distance", "trip_minutes",
                    _category(F.col("region")).alias("region_f"),
                    _category(F.col("vehicle_type")).alias("vehicle_f"),
                    F.hour("event_ts").cast("string").alias("hour_f")))
    rows = _holdout(rows, "event_id")
    cats = ["region_f", "vehicle_f", "hour_f"]
    stages = [StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=["trip_distance"] + [c + "_v" for c in cats], outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="trip_minutes", regParam=0.0,
                               predictionCol="predicted_minutes")]
    model = Pipeline(stages=stages).fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select("event_id", "event_ts", "trip_distance", "trip_minutes",
                                        "predicted_minutes", "split")


def surge_forecast_next_hour(silver: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Forecast each region's average surge for the next hour from recent history.

    A linear model on the surge averages of this hour and the two before it, the
    region's average so far, and this hour's requests.  An hour without
    surge rows counts as the average so far.  The model learns from the first
    ``train_share`` of the hours; ``split`` marks the later ones as ``test``.
    ``actual_next_surge`` is NULL where the next hour has no surge rows.
    """
    hour = F.floor(F.unix_seconds("event_ts") / 3600)
    rows = silver.where(F.col("event_type").isin(SURGE_EVENT, "trip_requested") & F.col("region").isNotNull())
    surge = F.avg(F.when(F.col("event_type") == SURGE_EVENT, F.col("surge_multiplier")))
    hours = rows.groupBy("region", hour.alias("h")).agg(surge.alias("avg_surge"), F.count_if(F.col("event_type") == "trip_requested").alias("requests"))
    by_hour = Window.partitionBy("region").orderBy("h")
    shifted = lambda by: F.max("avg_surge").over(by_hour.rangeBetween(by, by))
    hours = hours.withColumns({"mean": F.avg("avg_surge").over(by_hour), "lag1": shifted(-1), "lag2": shifted(-2), "label": shifted(1)})
    hours = hours.where("avg_surge is not null").withColumns({c: F.coalesce(c, "mean") for c in ("lag1", "lag2")})
    data = VectorAssembler(inputCols=["avg_surge", "lag1", "lag2", "mean", "requests"], outputCol="features").transform(hours)
    first, last = data.agg(F.min("h"), F.max("h")).first()
    until = first + (last - first) * train_share if first is not None else 0
    data = data.withColumn("split", F.when(F.col("h") < until, "train").otherwise("test"))
    model = LinearRegression(featuresCol="features", labelCol="label", predictionCol="forecast_surge").fit(data.where("split = 'train' and label is not null"))
    at = lambda h: F.timestamp_seconds(h * 3600)
    return model.transform(data).select("region", at(F.col("h")).alias("hour"), at(F.col("h") + 1).alias("next_hour"), "avg_surge", "requests",
                                        F.col("label").alias("actual_next_surge"), "forecast_surge", "split")


def pickup_hotspot_clusters(silver: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster pickup points of requested trips into ``k`` hotspots with k-means.

    Zero or missing coordinates are left out.  Returns one row per cluster:
    centre, number of pickups and mean distance of its pickups to the centre
    (in degrees).
    """
    pts = (silver.where((F.col("event_type") == "trip_requested")
                        & F.col("pickup_lat").isNotNull() & F.col("pickup_lng").isNotNull()
                        & ~((F.col("pickup_lat") == 0) & (F.col("pickup_lng") == 0)))
           .select("pickup_lat", "pickup_lng"))
    data = VectorAssembler(inputCols=["pickup_lat", "pickup_lng"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(data)
    centers = model.clusterCenters()
    spark = silver.sparkSession
    cdf = spark.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
                                "cluster int, center_lat double, center_lng double")
    assigned = model.transform(data).join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.pow(F.col("pickup_lat") - F.col("center_lat"), 2)
                  + F.pow(F.col("pickup_lng") - F.col("center_lng"), 2))
    return (assigned.groupBy("cluster", "center_lat", "center_lng")
            .agg(F.count(F.lit(1)).alias("pickups"), F.avg(dist).alias("mean_distance_deg")))
