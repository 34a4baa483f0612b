"""Score stations and readings with a saved model, and run the recurring refresh-then-score job."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.city import DEFAULT_CITY, City
from hazeline.functions.clock import as_naive_utc
from hazeline.marts import STATION_SUMMARY
from hazeline.models.store import AQI_DECIMALS, AqiModel
from hazeline.operators.features import (
    SUMMARY_POLLUTANT_PROXIES,
    StationDirectory,
    build_reading_features,
    serving_features,
)
from hazeline.plans.refresh import refresh_marts
from hazeline.sources.mart_store import MartStore
from hazeline.sources.prediction_store import PredictionStore
from hazeline.sources.raw_history import RawHistory

logger = logging.getLogger(__name__)

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


class Scorer:
    """A model bound to a site list, reusable across runs and micro-batches.

    ``pollutant_proxies`` maps each pollutant missing from the station summary to a proxy expression over its columns.
    """

    def __init__(
        self,
        model: AqiModel,
        sites: DataFrame,
        city: City = DEFAULT_CITY,
        pollutant_proxies: Mapping[str, str] = SUMMARY_POLLUTANT_PROXIES,
    ) -> None:
        self.model = model
        self._directory = StationDirectory(sites, model.encoder, city)
        self._stand_ins = pollutant_proxies

    def stations(self, summary: DataFrame, run_time: datetime) -> DataFrame:
        """Score the station summary and return one prediction log row per station."""
        run_time = as_naive_utc(run_time)
        return self.model.score(
            serving_features(summary, self._directory, run_time, self._stand_ins)
        ).select(
            "station",
            F.lit(run_time.strftime(RUN_ID_FORMAT)).alias("run_id"),
            F.bround("avg_aqi", AQI_DECIMALS).alias("current_aqi"),
            "ml_predicted_aqi",
            "ml_category",
            "lat",
            "lon",
            F.lit(run_time.isoformat()).alias("timestamp"),
        )

    def readings(self, readings: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Score each valid reading from its measured pollutants. ``passthrough_columns`` come first in the output."""
        scored_df = self.model.score(build_reading_features(readings, self._directory))
        return scored_df.select(
            *passthrough_columns,
            "station",
            "timestamp",
            "aqi",
            "ml_predicted_aqi",
            "ml_category"
        )


def score_stations(
    marts: MartStore,
    scorer: Scorer,
    prediction_store: PredictionStore,
    run_time: datetime,
) -> int:
    """Score the stored station summary, publish the run and return the number of predictions.

    Rerunning with the same ``run_time`` overwrites that run. Nothing is written if the summary is empty or missing.
    """
    summary = marts.read(STATION_SUMMARY)
    station_count = summary.count()
    if not station_count:
        logger.warning("The station summary is empty or missing; nothing is scored.")
        return 0
    prediction_store.write_runs(scorer.stations(summary, run_time))
    prediction_store.write_metadata(
        {
            "timestamp": as_naive_utc(run_time).isoformat(),
            "model_metrics": scorer.model.metrics,
            "feature_importance": scorer.model.importances,
            "total_predictions": station_count,
        }
    )
    return station_count


def refresh_and_score(
    history: RawHistory,
    marts: MartStore,
    scorer: Scorer,
    prediction_store: PredictionStore,
    run_time: datetime,
) -> int:
    """Refresh the marts, then score them. Schedule this every few minutes, and retry with the same ``run_time``.

    If the refresh fails, stale marts are not scored.
    """
    refresh_marts(history, marts)
    return score_stations(marts, scorer, prediction_store, run_time)
