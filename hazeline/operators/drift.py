"""Measure drift in the pollutant features between training and serving."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.operators.features import (
    POLLUTANTS,
    proxy_pollutant_features,
    filter_usable_archive,
)
from hazeline.operators.frames import union_all
from hazeline.operators.summaries import STATION_AGG_SPEC, build_station_summary
from hazeline.operators.totals import Tally, merge_totals, mean
from hazeline.session import materialize

_POLLUTANT_AGGREGATES = Tally(
    means=(*POLLUTANTS, *(f"{name}_outside" for name in POLLUTANTS)), ranges=POLLUTANTS
)
_UNBOUNDED_RANGES = dict.fromkeys(POLLUTANTS, (-math.inf, math.inf))


def feature_drift(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Profile each pollutant in the training data, the cleaned readings and the proxies used to score stations.

    ``out_of_range_share`` is the fraction of values outside the training range, where a forest cannot extrapolate.
    """
    training_stats = materialize(
        _unpivot_pollutant_stats(
            _POLLUTANT_AGGREGATES.of(
                _flag_out_of_range(filter_usable_archive(archive), _UNBOUNDED_RANGES)
            ),
            "history",
        )
    )
    ranges = {
        row.feature: (row.min_value, row.max_value) for row in training_stats.collect()
    }
    # Scan the readings once for both their own profile and the station summary that the proxies derive from.
    station_totals = materialize(
        (_POLLUTANT_AGGREGATES | STATION_AGG_SPEC).of(
            _flag_out_of_range(readings, ranges), "station"
        )
    )
    proxy_features = _flag_out_of_range(
        build_station_summary(station_totals).withColumns(proxy_pollutant_features()),
        ranges,
    )
    return union_all(
        [
            training_stats,
            _unpivot_pollutant_stats(merge_totals(station_totals), "readings"),
            _unpivot_pollutant_stats(
                _POLLUTANT_AGGREGATES.of(proxy_features), "serving"
            ),
        ]
    )


def _flag_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    out_of_range_flags = {
        f"{name}_outside": (~F.col(name).between(*ranges[name])).cast("int")
        for name in POLLUTANTS
    }
    return df.withColumns(out_of_range_flags)


def _unpivot_pollutant_stats(totals: DataFrame, source: str) -> DataFrame:
    """Unpivot a single row of aggregates into one row per pollutant."""

    def build_stats_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(source).alias("source"),
            F.zeroifnull(f"n_{name}").alias("samples"),
            F.zeroifnull(F.col("total_records") - F.col(f"n_{name}")).alias("missing"),
            mean(name).alias("mean_value"),
            F.col(f"min_{name}").alias("min_value"),
            F.col(f"max_{name}").alias("max_value"),
            mean(f"{name}_outside").alias("out_of_range_share"),
        )

    return totals.select(F.inline(F.array(*map(build_stats_struct, POLLUTANTS))))
