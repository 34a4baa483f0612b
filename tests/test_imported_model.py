"""Tests for ONNX scoring, using a synthetic linear model of the ten features and the sample data's tree ensemble."""

import json

import numpy as np
import onnxruntime
import pytest

from hazeline.marts import STATION_SUMMARY
from hazeline.models import imported
from hazeline.plans.scoring import Scorer
from hazeline.queries import learning
from hazeline.sources.tables import SITE_SCHEMA
from tests.builders import at, make_df
from tests.comparison import assert_same_rows, connect_duckdb, collect_rows

# pm10, so2, co, o3, no2, month, dayofweek, year, is_dry_season, stasiun_enc
WEIGHTS = [1, 7, 7, 10, 7, 0.5, 0.25, 0, 4, 100]


def make_onnx_matmul_model(weights):
    """Return a serialized ONNX model for ``y = x @ w``. Fields are under 128 bytes, so each length takes one byte."""

    def encode_field(field_number, value):
        return (
            bytes([field_number << 3, value])
            if isinstance(value, int)
            else bytes([field_number << 3 | 2, len(value)]) + value
        )

    def encode_float_tensor_info(name):
        return encode_field(1, name) + encode_field(
            2, encode_field(1, encode_field(1, 1))
        )

    node = (
        encode_field(1, b"x")
        + encode_field(1, b"w")
        + encode_field(2, b"y")
        + encode_field(4, b"MatMul")
    )
    initializer = (
        encode_field(1, len(weights))
        + encode_field(2, 1)
        + encode_field(8, b"w")
        + encode_field(9, np.array(weights, "<f4").tobytes())
    )
    graph = (
        encode_field(1, node)
        + encode_field(5, initializer)
        + encode_field(11, encode_float_tensor_info(b"x"))
        + encode_field(12, encode_float_tensor_info(b"y"))
    )
    return (
        encode_field(1, 8)
        + encode_field(7, graph)
        + encode_field(8, encode_field(2, 13))
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / imported.REGRESSOR).write_bytes(make_onnx_matmul_model(WEIGHTS))
    station_names = ["de Quay", "Abbet Circle", "Zed Gate", "Aa"]
    (tmp_path / imported.STATION_NAMES).write_text(
        "\n".join(json.dumps({"station_hist": name}) for name in station_names)
    )
    return str(tmp_path)


def test_regressor_receives_ordered_features_and_encoded_stations(spark, folder):
    sites = [
        ("known", "station", 1, 2, "de Quay"),
        ("new", "station", 3, 4, "Elsewhere"),
        ("road", "corridor", 5, 6),
    ]
    summary = [
        {"station": site, "avg_aqi": 200, "avg_pm25": 30 if site == "known" else None}
        for site, *_ in sites
    ]
    scorer = Scorer(
        imported.import_model(spark, folder), make_df(spark, SITE_SCHEMA, sites)
    )
    wednesday_in_june = at(days=2)
    predictions_df = scorer.stations(
        make_df(spark, STATION_SUMMARY.schema, summary), wednesday_in_june
    )
    assert_same_rows(
        collect_rows(
            predictions_df.select("station", "ml_predicted_aqi", "ml_category", "lat")
        ),
        [
            ("known", 357.5, "Hazardous", 1.0),
            ("new", 27.5, "Good", 3.0),
            ("road", 127.5, "Unhealthy for Sensitive Groups", None),
        ],
    )


def test_rejects_regressor_too_large_to_broadcast(spark, folder, monkeypatch):
    monkeypatch.setattr(imported, "MAX_REGRESSOR_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        imported.import_model(spark, folder)


def test_imported_tree_ensemble_scores_all_stations_with_imported_encoding(
    spark, medium_tables
):
    features_sql = f"""
        SELECT inputs.* REPLACE (coalesce(code, 0) AS stasiun_enc)
        FROM ({learning.SERVING_FEATURES_SQL}) AS inputs JOIN ({learning.STATION_DIRECTORY_SQL}) USING (station)
        LEFT JOIN (SELECT *, row_number() OVER (ORDER BY station_hist) - 1 AS code FROM imported_stations)
        USING (station_hist)
    """
    with connect_duckdb(medium_tables) as connection:
        inputs = connection.sql(features_sql).df().set_index("station")
        ((model_bytes,),) = connection.sql(
            "SELECT regressor FROM imported_model"
        ).fetchall()
    (expected,) = onnxruntime.InferenceSession(model_bytes).run(
        None, {"features": inputs.to_numpy("float32")}
    )
    predictions_df = learning.score_with_imported_model(spark, medium_tables)
    predicted = dict(collect_rows(predictions_df.select("station", "ml_predicted_aqi")))
    assert predicted == pytest.approx(
        dict(zip(inputs.index, expected.ravel())), abs=0.006
    )
    assert len(set(predicted.values())) > 5


def test_unpack_model_requires_exactly_one_regressor(spark, tmp_path):
    with pytest.raises(ValueError, match="exactly one"):
        imported.unpack_model(
            make_df(spark, "regressor binary", []),
            make_df(spark, SITE_SCHEMA, []),
            str(tmp_path),
        )
