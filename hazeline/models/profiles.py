"""Clustering of stations by their daily AQI profile, such as rush-hour, afternoon or night peaks."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.clock import HOURS_PER_DAY, local_hour_of_day
from hazeline.models.repeatable import repartition_deterministically
from hazeline.session import materialize, run_concurrently

BLOCK_HOURS = 4
# K-means can converge to a poor local optimum or leave a cluster empty, so keep the best of several runs.
NUM_INITIALIZATIONS = 3
MAX_ITERATIONS = 100


def build_daily_profiles(readings: DataFrame, city: City = DEFAULT_CITY) -> DataFrame:
    """Return ``station`` and ``profile``: the mean AQI per block of the local day, divided by the station's mean.

    Stations with a missing block or a non-positive mean are dropped.
    """
    blocks = range(HOURS_PER_DAY // BLOCK_HOURS)
    block_means = [
        F.avg(F.when(F.col("block") == block, F.col("aqi"))) for block in blocks
    ]
    return (
        readings.withColumn(
            "block",
            F.floor(local_hour_of_day("timestamp", city.time_zone) / BLOCK_HOURS),
        )
        .groupBy("station")
        .agg(F.array(*block_means).alias("means"), F.avg("aqi").alias("overall"))
        .filter(F.forall("means", F.isnotnull) & (F.col("overall") > 0))
        .select(
            "station",
            F.transform("means", lambda value: value / F.col("overall")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``cluster`` ID using k-means. The result is deterministic for the same profiles and seed."""
    profiles = repartition_deterministically(materialize(profiles), "station")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit_kmeans(run: int) -> KMeansModel:
        return KMeans(
            predictionCol="cluster",
            k=n_clusters,
            maxIter=MAX_ITERATIONS,
            seed=seed + run,
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, fit_kmeans, range(NUM_INITIALIZATIONS)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
