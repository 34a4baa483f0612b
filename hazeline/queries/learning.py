"""Feature engineering, training and scoring queries for the AQI random forest and other ML models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.feeds import AQI, TRAFFIC, WEATHER
from hazeline.marts import STATION_SUMMARY
from hazeline.models import imported, store
from hazeline.models.next_hour import forecast_next_hour
from hazeline.models.profiles import cluster_profiles, build_daily_profiles
from hazeline.operators import features
from hazeline.operators.ordering import with_position
from hazeline.operators.summaries import station_summary
from hazeline.plans import scoring
from hazeline.plans.training import train_model, tune_model
from hazeline.queries.common import (
    DEFAULT_RUN_TIME,
    VALID_ARCHIVE,
    VALID_AQI,
    load_clean_records,
    create_mart_store,
    load_valid_records,
)
from hazeline.session import work_folder
from hazeline.sources.prediction_store import PredictionStore
from hazeline.sources.tables import Tables

DEFAULT_TRAINING_CUTOFF = datetime(2026, 6, 3)


def station_directory(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Look up the reference coordinates, archive name and encoded index of each station with an AQI record."""
    reporting_stations = (
        Tables(spark, folder).records(AQI).select("station").dropna().distinct()
    )
    return _directory(spark, folder, city).resolve(reporting_stations)


def training_features(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Build the ten model features and the label for each valid row of the daily archive."""
    archive = Tables(spark, folder).read("pollutant_history")
    examples = features.build_training_features(
        archive, features.fit_station_encoder(archive), city
    )
    return examples.select("record_id", *features.FEATURES, "label")


def serving_features(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Build each station's ten serving features from the station summary."""
    summary = station_summary(load_clean_records(spark, folder, AQI))
    station_features = features.serving_features(
        summary, _directory(spark, folder, city), run_time
    )
    return station_features.select("station", *features.FEATURES)


def train_aqi_model(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Train and save the random forest, then reload it and score the training and test sets."""
    model_folder = work_folder(spark, "model")
    examples = train_model(
        Tables(spark, folder).read("pollutant_history"), model_folder, city=city
    )
    predictions = store.load_model(spark, model_folder).regressor.predict(examples)
    return predictions.select("record_id", "label", "split", "prediction")


def evaluate_aqi_model(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Train the random forest and return the test set metrics saved with it."""
    schema = "mae double, rmse double, r2 double, training_samples bigint, test_samples bigint, features array<string>"
    version_path = store.get_latest_version_path(
        spark, _train_and_save_model(spark, folder, city)
    )
    metrics = spark.read.schema(schema).json(
        f"{version_path}/{store.METRICS_FILE}", multiLine=True
    )
    total_samples = F.col("training_samples") + F.col("test_samples")
    return metrics.select(
        *metrics.drop("features").columns,
        total_samples.alias("total_samples"),
        "features",
    )


def model_feature_importance(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Train the random forest and rank its features by their saved importances."""
    version_path = store.get_latest_version_path(
        spark, _train_and_save_model(spark, folder, city)
    )
    importances_json = spark.read.text(
        f"{version_path}/{store.IMPORTANCES_FILE}", wholetext=True
    )
    importances = importances_json.select(
        F.explode(F.from_json("value", "map<string, double>")).alias(
            "feature", "importance"
        )
    )
    return with_position(importances, F.desc("importance"), "feature")


def tune_aqi_model(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Return cross-validation errors for each candidate tree depth. The selected model is refitted and saved."""
    return tune_model(
        Tables(spark, folder).read("pollutant_history"),
        work_folder(spark, "model"),
        city=city,
    )


def score_stations(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    model: store.AqiModel | None = None,
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Score the station summary, publish the run and return its logged predictions.

    If ``model`` is not provided, a random forest is first trained on the daily archive.
    """
    model = model or store.load_model(spark, _train_and_save_model(spark, folder, city))
    scorer = scoring.Scorer(model, Tables(spark, folder).read("sites"), city)
    mart_store = create_mart_store(spark)
    prediction_store = PredictionStore(spark, work_folder(spark, "predictions"))
    mart_store.replace(
        STATION_SUMMARY, station_summary(load_clean_records(spark, folder, AQI))
    )
    scoring.score_stations(mart_store, scorer, prediction_store, run_time)
    return prediction_store.read_log()


def score_with_imported_model(
    spark: SparkSession,
    folder: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    city: City = DEFAULT_CITY,
) -> DataFrame:
    """Run ``score_stations`` with the ONNX model in ``imported_model`` and the names in ``imported_stations``."""
    reader = Tables(spark, folder)
    model_folder = work_folder(spark, "imported-model")
    imported.unpack_model(
        reader.read("imported_model"), reader.read("imported_stations"), model_folder
    )
    return score_stations(
        spark, folder, run_time, imported.import_model(spark, model_folder), city
    )


def score_readings(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Train and save the random forest, then score each valid reading using its measured pollutants."""
    return train_and_load_scorer(spark, folder, city).readings(
        load_valid_records(spark, folder, AQI)
    )


def next_hour_model(
    spark: SparkSession, folder: str, train_before: datetime = DEFAULT_TRAINING_CUTOFF
) -> DataFrame:
    """Train a next-hour AQI model on the hours before ``train_before`` and forecast the remaining hours."""
    return forecast_next_hour(
        *(load_valid_records(spark, folder, feed) for feed in (AQI, WEATHER, TRAFFIC)),
        train_before,
    )


def station_profile_clusters(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> DataFrame:
    """Group stations into four clusters by their daily AQI profile."""
    return cluster_profiles(
        build_daily_profiles(load_valid_records(spark, folder, AQI), city)
    )


def train_and_load_scorer(
    spark: SparkSession, folder: str, city: City = DEFAULT_CITY
) -> scoring.Scorer:
    """Train and save a random forest on the dataset's archive, then load it into a scorer for the dataset's sites."""
    model = store.load_model(spark, _train_and_save_model(spark, folder, city))
    return scoring.Scorer(model, Tables(spark, folder).read("sites"), city)


def _train_and_save_model(spark: SparkSession, folder: str, city: City) -> str:
    model_folder = work_folder(spark, "model")
    train_model(
        Tables(spark, folder).read("pollutant_history"), model_folder, city=city
    )
    return model_folder


def _directory(
    spark: SparkSession, folder: str, city: City
) -> features.StationDirectory:
    reader = Tables(spark, folder)
    encoder = features.fit_station_encoder(reader.read("pollutant_history"))
    return features.StationDirectory(reader.read("sites"), encoder, city)


_STATION_CODES = f"""(SELECT station_hist, (row_number() OVER (ORDER BY station_hist) - 1)::INT AS code
    FROM {VALID_ARCHIVE} GROUP BY station_hist)"""

STATION_DIRECTORY_SQL = f"""
WITH named AS (
    SELECT station, site IS NOT NULL AS listed, lat, lon, coalesce(station_hist, 'Abbet Circle') AS station_hist
    FROM (SELECT DISTINCT station FROM aqi_readings WHERE station IS NOT NULL)
    LEFT JOIN sites ON site = station AND kind = 'station'
)
SELECT named.*, coalesce(code, 0) AS stasiun_enc FROM named LEFT JOIN {_STATION_CODES} USING (station_hist)
"""

TRAINING_FEATURES_SQL = f"""
SELECT record_id, coalesce(pm10, 0) AS pm10, coalesce(so2, 0) AS so2, coalesce(co, 0) AS co,
    coalesce(o3, 0) AS o3, coalesce(no2, 0) AS no2, month(obs_date)::INT AS month,
    (isodow(obs_date) - 1)::INT AS dayofweek, year(obs_date)::INT AS year,
    (month(obs_date) BETWEEN 6 AND 10)::INT AS is_dry_season, code AS stasiun_enc, label
FROM {VALID_ARCHIVE} JOIN {_STATION_CODES} USING (station_hist)
"""

SERVING_FEATURES_SQL = f"""
SELECT station, coalesce(avg(pm25::FLOAT), 0) AS pm10, 0::DOUBLE AS so2, 0::DOUBLE AS co,
    avg(aqi) * 0.01::DOUBLE AS o3, 0::DOUBLE AS no2, 6 AS month, 3 AS dayofweek, 2026 AS year,
    1 AS is_dry_season, any_value(stasiun_enc) AS stasiun_enc
FROM {VALID_AQI} JOIN ({STATION_DIRECTORY_SQL}) USING (station) GROUP BY station
"""
