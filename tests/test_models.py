"""Tests for model training, scoring, forecasting and clustering, using held-out data and invariants."""

import json
import os
from datetime import datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.feeds import AQI, TRAFFIC, WEATHER
from hazeline.functions.clock import timestamp_literal
from hazeline.marts import STATION_SUMMARY
from hazeline.models.forest import Forest, ForestSettings
from hazeline.models.next_hour import forecast_next_hour
from hazeline.models.profiles import cluster_profiles
from hazeline.models.store import (
    IMPORTANCES_FILE,
    METRICS_FILE,
    load_model,
    get_latest_version_path,
)
from hazeline.operators.cleaning import get_valid_readings
from hazeline.operators.features import FEATURES, POLLUTANTS, filter_usable_archive
from hazeline.operators.messages import extract_feed_records
from hazeline.operators.summaries import station_summary
from hazeline.plans.scoring import Scorer, refresh_and_score, score_stations
from hazeline.plans.training import TUNING_FOLDS, train_model, tune_model
from hazeline.queries import learning, streams
from hazeline.queries.common import (
    VALID_AQI,
    load_clean_records,
    sql_hour_bucket,
    load_valid_records,
)
from hazeline.session import session_settings
from hazeline.sources import files
from hazeline.sources.mart_store import MartStore
from hazeline.sources.prediction_store import PredictionStore
from hazeline.sources.raw_history import RawHistory
from hazeline.sources.tables import ARCHIVE_SCHEMA, Tables
from hazeline.streaming.scoring import read_scored_messages, score_messages
from tests.builders import START, at, make_df, reading, records, iso_timestamp
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.plans import get_executed_plan, recorded_plans


@pytest.fixture(scope="module")
def archive(spark, medium_tables):
    return Tables(spark, medium_tables).read("pollutant_history")


@pytest.fixture(scope="module")
def trained(spark, archive, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    examples = train_model(archive, model_dir)
    return load_model(spark, model_dir), examples


@pytest.fixture(scope="module")
def scorer(spark, medium_tables, trained):
    return Scorer(trained[0], Tables(spark, medium_tables).read("sites"))


def rank_correlation(pdf, x_col, y_col):
    return pdf[x_col].rank().corr(pdf[y_col].rank())


def test_split_holds_out_20_percent_grouped_by_station_and_day(archive, trained):
    pdf = trained[1].select("record_id", "split").join(archive, "record_id").toPandas()
    assert len(pdf) == filter_usable_archive(archive).count()
    assert 0.17 < (pdf.split == "test").mean() < 0.23
    splits_by_station_day = pdf.groupby(["station_hist", "obs_date"]).split
    assert (
        splits_by_station_day.size().max() > 1
        and splits_by_station_day.nunique().max() == 1
    )


def test_reloaded_model_reproduces_stored_metrics_on_test_set(trained):
    model, examples = trained
    pdf = model.regressor.predict(examples).toPandas()
    test = pdf[pdf.split == "test"]
    training = pdf[pdf.split == "train"]
    error = test.prediction - test.label
    expected = {
        "mae": pytest.approx(error.abs().mean(), abs=1e-4),
        "rmse": pytest.approx(np.sqrt((error**2).mean()), abs=1e-4),
        "r2": pytest.approx(
            1 - (error**2).sum() / ((test.label - test.label.mean()) ** 2).sum(),
            abs=1e-4,
        ),
        "training_samples": len(training),
        "test_samples": len(test),
        "features": list(FEATURES),
    }
    assert model.metrics == expected
    assert model.metrics["r2"] > 0.75
    assert pdf.prediction.between(training.label.min(), training.label.max()).all()


def test_ozone_and_other_pollutants_dominate_feature_importances(trained):
    importances = trained[0].importances
    assert sorted(importances) == sorted(FEATURES)
    assert sum(importances.values()) == pytest.approx(1, abs=1e-5)
    assert max(importances, key=importances.get) == "o3"
    assert (
        sum(importances[name] for name in POLLUTANTS) > 0.7
        and importances["dayofweek"] < 0.05
    )


def test_training_is_independent_of_partitioning_and_row_order(
    spark, archive, trained, tmp_path
):
    model, examples = trained
    train_model(archive.repartition(3, "o3").sortWithinPartitions("co"), str(tmp_path))
    assert_same_frames(
        load_model(spark, str(tmp_path)).regressor.predict(examples),
        model.regressor.predict(examples),
    )


def test_latest_model_version_skips_incomplete_versions(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for version, filename in [
        (9, METRICS_FILE),
        (10, METRICS_FILE),
        (11, IMPORTANCES_FILE),
    ]:
        files.write_document(spark, f"{tmp_path}/version={version}/{filename}", {})
    assert get_latest_version_path(spark, str(tmp_path)) == f"{tmp_path}/version=10"


def test_training_rejects_archive_without_usable_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="no row"):
        train_model(
            make_df(spark, ARCHIVE_SCHEMA, [{"record_id": 1, "label": 5}]),
            str(tmp_path),
        )


def test_tuning_cross_validates_all_rows_and_saves_best_model(spark, archive, tmp_path):
    labels = filter_usable_archive(archive).select("label").toPandas().label
    candidates = (
        tune_model(archive, str(tmp_path), (1, 7), ForestSettings(trees=5))
        .orderBy("max_depth")
        .collect()
    )
    assert [(row.validated_rows, row.chosen) for row in candidates] == [
        (len(labels), False),
        (len(labels), True),
    ]
    assert candidates[1].mae < candidates[1].rmse < 0.55 * labels.std()
    saved_model = load_model(spark, str(tmp_path))
    assert (
        saved_model.regressor.model.getMaxDepth(),
        saved_model.metrics["training_samples"],
    ) == (7, len(labels))


@pytest.mark.parametrize(
    "busy_tasks_per_core", [2, 0], ids=["side by side", "in turns"]
)
def test_tuning_fits_one_forest_per_fold(
    spark, tmp_path, monkeypatch, busy_tasks_per_core
):
    monkeypatch.setattr(
        "hazeline.plans.training.BUSY_TASKS_PER_CORE", busy_tasks_per_core
    )
    archive_df = spark.range(90).selectExpr(
        "id AS record_id",
        "date_from_unix_date(int(id)) AS obs_date",
        "'a' AS station_hist",
        *(f"double(id % 4) AS {name}" for name in (*POLLUTANTS, "label")),
    )
    with mock.patch.object(Forest, "fit", wraps=Forest.fit) as mock_fit:
        candidates = tune_model(
            archive_df, str(tmp_path), (2, 1, 2), ForestSettings(trees=2)
        )
    assert mock_fit.call_count == TUNING_FOLDS + 1
    assert_same_rows(
        collect_rows(candidates.drop("mae", "rmse")), [(1, 90, False), (2, 90, True)]
    )


def test_truncated_forest_matches_forest_trained_to_same_depth(spark):
    features = (f"double(pmod(hash(id, '{name}'), 50)) AS {name}" for name in FEATURES)
    examples = (
        spark.range(600, numPartitions=2)
        .selectExpr(*features)
        .withColumn("label", F.expr("o3 * pm10 / 7 + co"))
    )
    forests = Forest.fit_depths(examples, ForestSettings(trees=4), (0, 3, 6, 8))
    assert list(forests) == [0, 3, 6, 8]
    for depth, forest in forests.items():
        reference_forest = Forest.fit(
            examples, ForestSettings(trees=4, max_depth=depth)
        )
        assert (
            forest.predict(examples).collect()
            == reference_forest.predict(examples).collect()
        )


def test_station_predictions_correlate_with_current_aqi(spark, medium_tables, trained):
    predictions = learning.score_stations(spark, medium_tables, model=trained[0])
    assert (
        rank_correlation(predictions.toPandas(), "ml_predicted_aqi", "current_aqi")
        > 0.4
    )
    reference_sql = f"""
        SELECT station, '20260604_060000' AS run_id, round_even(avg(aqi), 2) AS current_aqi, sites.lat, sites.lon,
            '2026-06-04T06:00:00' AS timestamp
        FROM {VALID_AQI} LEFT JOIN sites ON site = station AND kind = 'station' GROUP BY station, sites.lat, sites.lon
    """
    assert_matches_sql(
        predictions.drop("ml_predicted_aqi", "ml_category"),
        reference_sql,
        medium_tables,
    )


def test_every_valid_reading_is_scored_from_its_own_pollutants(
    spark, medium_tables, scorer
):
    readings = load_valid_records(spark, medium_tables, AQI)
    scored = scorer.readings(readings).toPandas()
    assert len(scored) == readings.count() and scored.notna().all(axis=None)
    assert rank_correlation(scored, "ml_predicted_aqi", "aqi") > 0.4


def test_streaming_scores_match_batch_across_restarts(spark, small_tables, scorer, rig):
    rig.replay(
        small_tables,
        ["feed_messages"],
        lambda: score_messages(
            rig.inbox.stream("feed_messages"), scorer, rig.output, rig.runner
        ),
    )
    readings = get_valid_readings(
        extract_feed_records(Tables(spark, small_tables).read("feed_messages"), AQI),
        AQI,
    )
    assert_same_frames(
        read_scored_messages(spark, rig.output), scorer.readings(readings, "message_id")
    )


class TestSiteListTooLargeToBroadcast:
    @pytest.fixture
    def shuffling(self, spark, medium_tables, trained, scorer, monkeypatch):
        monkeypatch.setattr("hazeline.operators.lookup.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr("hazeline.operators.lookup.MIN_HOT_ROWS", 5)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield Scorer(trained[0], Tables(spark, medium_tables).read("sites"))

    def test_station_scoring_uses_unsalted_sort_merge_join(
        self, spark, small_tables, scorer, shuffling
    ):
        summary = station_summary(load_clean_records(spark, small_tables, AQI))
        plan = get_executed_plan(shuffling.stations(summary, START))
        assert "SortMergeJoin" in plan and "explode" not in plan
        assert_same_frames(
            shuffling.stations(summary, START), scorer.stations(summary, START)
        )

    def test_streaming_join_salts_only_hot_keys(
        self, spark, small_tables, scorer, shuffling, rig
    ):
        tables = Tables(spark, small_tables)
        with recorded_plans(spark) as plans:
            score_messages(
                tables.stream("feed_messages"), shuffling, rig.output, rig.runner
            ).awaitTermination()
        assert "explode(sequence(0, CASE WHEN xxhash64(station" in plans[0]
        readings = get_valid_readings(
            extract_feed_records(tables.read("feed_messages"), AQI), AQI
        )
        assert_same_frames(
            read_scored_messages(spark, rig.output),
            scorer.readings(readings, "message_id"),
        )


class TestReadyMadeQueries:
    """Each query trains its own random forest, which must match the model validated by the tests above."""

    def test_training_predicts_every_usable_row(self, spark, medium_tables, trained):
        expected = (
            trained[0]
            .regressor.predict(trained[1])
            .select("record_id", "label", "split", "prediction")
        )
        assert_same_frames(learning.train_aqi_model(spark, medium_tables), expected)

    def test_evaluation_returns_stored_metrics(
        self, spark, medium_tables, archive, trained
    ):
        (row,) = learning.evaluate_aqi_model(spark, medium_tables).collect()
        assert row.asDict() == {
            **trained[0].metrics,
            "total_samples": filter_usable_archive(archive).count(),
        }
        assert row.mae <= row.rmse and 0.7 <= row.r2 < 1

    def test_feature_importances_are_ranked(self, spark, medium_tables, trained):
        ranked = sorted(
            trained[0].importances.items(), key=lambda item: (-item[1], item[0])
        )
        expected = [(*item, rank) for rank, item in enumerate(ranked, start=1)]
        assert_same_rows(
            collect_rows(learning.model_feature_importance(spark, medium_tables)),
            expected,
        )

    def test_tuning_compares_three_depths(self, spark, medium_tables, archive):
        labels = filter_usable_archive(archive).select("label").toPandas().label
        candidates = (
            learning.tune_aqi_model(spark, medium_tables)
            .toPandas()
            .sort_values(["rmse", "max_depth"])
        )
        assert sorted(candidates.max_depth) == [4, 7, 10] and list(
            candidates.chosen
        ) == [True, False, False]
        assert (candidates.validated_rows == len(labels)).all() and (
            candidates.mae <= candidates.rmse
        ).all()
        assert candidates.rmse.min() <= 0.55 * labels.std()

    def test_scored_readings_have_rounded_predictions_and_matching_categories(
        self, spark, medium_tables, scorer
    ):
        scored = learning.score_readings(spark, medium_tables)
        assert_same_frames(
            scored, scorer.readings(load_valid_records(spark, medium_tables, AQI))
        )
        pdf = scored.toPandas()
        names = [
            "Good",
            "Moderate",
            "Unhealthy for Sensitive Groups",
            "Unhealthy",
            "Very Unhealthy",
            "Hazardous",
        ]
        categories = pd.cut(
            pdf.ml_predicted_aqi,
            [-np.inf, 50, 100, 150, 200, 300, np.inf],
            labels=names,
        )
        assert (categories.astype(str) == pdf.ml_category).all()
        assert np.allclose(
            pdf.ml_predicted_aqi, pdf.ml_predicted_aqi.round(2), rtol=0, atol=1e-9
        )

    def test_stream_scores_each_valid_message(self, spark, medium_tables, scorer):
        readings = get_valid_readings(
            extract_feed_records(
                Tables(spark, medium_tables).read("feed_messages"), AQI
            ),
            AQI,
        )
        assert_same_frames(
            streams.stream_score_messages(spark, medium_tables),
            scorer.readings(readings, "message_id"),
        )


def test_scoring_writes_nothing_when_mart_is_missing_or_empty(spark, scorer, tmp_path):
    mart_store = MartStore(spark, str(tmp_path))
    prediction_store = PredictionStore(spark, str(tmp_path / "predictions"))
    assert score_stations(mart_store, scorer, prediction_store, START) == 0
    mart_store.replace(STATION_SUMMARY, make_df(spark, STATION_SUMMARY.columns, []))
    assert score_stations(mart_store, scorer, prediction_store, START) == 0
    assert not os.path.exists(prediction_store.root)


def test_scoring_retry_overwrites_same_run_and_preserves_previous_runs(
    spark, scorer, tmp_path
):
    history = RawHistory(spark, str(tmp_path / "raw"))
    mart_store = MartStore(spark, str(tmp_path / "marts"))
    prediction_store = PredictionStore(spark, mart_store.root)
    for i, (station, run_time) in enumerate(
        [("a", at()), ("a", at(minutes=5)), ("b", at(minutes=5))], start=1
    ):
        history.append(
            {AQI: records(spark, AQI, [reading(station, iso_timestamp(), 10 * i)])},
            f"load-{i}",
        )
        refresh_and_score(history, mart_store, scorer, prediction_store, run_time)
    assert_same_rows(
        collect_rows(
            prediction_store.read_log().select("run_id", "station", "current_aqi")
        ),
        [
            ("20260601_000000", "a", 10.0),
            ("20260601_000500", "a", 15.0),
            ("20260601_000500", "b", 30.0),
        ],
    )
    assert json.loads(
        Path(mart_store.root, "ml_metadata/metadata.json").read_text()
    ) == {
        "timestamp": "2026-06-01T00:05:00",
        "model_metrics": scorer.model.metrics,
        "feature_importance": scorer.model.importances,
        "total_predictions": 2,
    }


def test_next_hour_model_covers_test_period_and_beats_running_mean_baseline(
    spark, medium_tables
):
    forecast = learning.next_hour_model(spark, medium_tables)
    reference_sql = f"""
        WITH hours AS (SELECT station, date_trunc('hour', ts) AS hour, avg(aqi) AS mean FROM {VALID_AQI} GROUP BY ALL)
        SELECT station, {sql_hour_bucket('hour')} AS target_hour, mean AS actual,
            (SELECT avg(aqi) FROM {VALID_AQI} AS air WHERE air.station = hours.station AND ts < hour) AS baseline
        FROM hours WHERE hour >= '2026-06-03' AND (station, hour - INTERVAL 1 HOUR) IN (SELECT station, hour FROM hours)
    """
    assert_matches_sql(forecast.drop("predicted"), reference_sql, medium_tables)
    pdf = forecast.toPandas()
    assert np.isfinite(pdf.predicted).all()
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.9 * (
        pdf.baseline - pdf.actual
    ).abs().mean()


def test_next_hour_model_has_no_target_leakage(spark, medium_tables):
    target_hour = datetime(2026, 6, 3, 9)
    feed_dfs = [
        load_valid_records(spark, medium_tables, feed)
        for feed in (AQI, WEATHER, TRAFFIC)
    ]
    factor = F.when(F.col("timestamp") >= timestamp_literal(target_hour), 3).otherwise(
        1
    )

    def perturb_future_values(df):
        return df.withColumns(
            {
                name: F.col(name) * factor
                for name, dtype in df.dtypes
                if dtype in ("int", "double")
            }
        )

    def forecast_target_hour(input_dfs):
        forecast = forecast_next_hour(*input_dfs, train_before=target_hour)
        return forecast.where(F.col("target_hour") == "2026-06-03 09:00").drop("actual")

    expected = forecast_target_hour(feed_dfs)
    assert not expected.isEmpty()
    assert_same_frames(
        forecast_target_hour(map(perturb_future_values, feed_dfs)), expected
    )


def test_station_clusters_are_compact_and_converged(spark, medium_tables):
    pdf = (
        learning.station_profile_clusters(spark, medium_tables)
        .orderBy("station")
        .toPandas()
    )
    profiles = np.stack(pdf.profile)
    clusters = pdf.cluster.to_numpy()
    reference_sql = f"""
        SELECT station, list(mean / overall ORDER BY block) FROM (
            SELECT station, hour(ts + INTERVAL 7 HOUR) // 4 AS block, avg(aqi) AS mean FROM {VALID_AQI} GROUP BY ALL
        ) JOIN (SELECT station, avg(aqi) AS overall FROM {VALID_AQI} GROUP BY station) USING (station)
        WHERE overall > 0 GROUP BY station HAVING count(*) = 6 ORDER BY station
    """
    with connect_duckdb(medium_tables) as connection:
        expected_stations, expected_profiles = zip(
            *connection.sql(reference_sql).fetchall()
        )
    assert tuple(pdf.station) == expected_stations and np.allclose(
        profiles, expected_profiles
    )

    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() < 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_four_distinct_profiles_form_four_clusters_even_if_rare_or_similar(spark):
    vectors = [[1.0, 1.0]] * 200 + [[1.0, 1.001], [1.001, 1.0], [9.0, 0.1]]
    profiles = make_df(
        spark,
        "station string, profile array<double>",
        zip(map(str, range(len(vectors))), vectors),
    )
    assignments = collect_rows(
        cluster_profiles(profiles).select("profile", "cluster").distinct()
    )
    assert sorted(cluster for _, cluster in assignments) == [0, 1, 2, 3]
