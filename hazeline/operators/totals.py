"""Mergeable per-group aggregates ("totals"): counts, sums, minimums and maximums.

Unlike means, hourly totals can be rolled up into days, and an incremental load merged into stored totals, without
rescanning the readings. Columns are named by aggregate type:

- ``total_records`` and ``n_<measure>`` count rows and non-null values,
- ``sum_<measure>``, ``min_<measure>`` and ``max_<measure>`` hold the sum, minimum and maximum,
- ``latest`` is a struct of the latest row's ``timestamp`` and selected attributes.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazeline.functions.clock import epoch_hour

_MERGE_FUNCTIONS = {
    "total": F.sum,
    "n": F.sum,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "latest": F.max,
}


@dataclass(frozen=True)
class Tally:
    """Aggregation spec that defines which totals to compute.

    Attributes:
        means: Measures to aggregate by sum and count.
        ranges: Measures to aggregate by minimum and maximum.
        latest: Attributes taken together from the row with the latest ``timestamp``, even if they are
            null. Ties are broken by the greatest attribute values, so the result is independent of row order.
    """

    means: tuple[str, ...] = ()
    ranges: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()

    def __or__(self, other: "Tally") -> "Tally":
        """Return the union of both specs."""
        return Tally(
            *(
                tuple(dict.fromkeys(left + right))
                for left, right in zip(astuple(self), astuple(other))
            )
        )

    def of(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate a batch or streaming DataFrame by ``keys``. Partial aggregation prevents skew from hot keys."""
        if not self.latest:
            return df.groupBy(*keys).agg(*self.aggregates())
        if df.isStreaming:
            latest = F.max(F.struct("timestamp", *self.latest)).alias("latest")
            return df.groupBy(*keys).agg(*self.aggregates(), latest).drop("timestamp")
        # Taking the max of a struct forces a sort aggregate. The attributes rarely change, so grouping
        # by them first keeps the readings in a hash aggregate and leaves few rows to sort.
        return self.settle(
            df.groupBy(*keys, *self.latest).agg(*self.aggregates()), *keys
        )

    def hourly(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate by ``keys`` and the ``epoch_hour`` of ``timestamp``.

        Each group is reduced to one row per hour regardless of volume, which bounds downstream window partitions.
        """
        return self.of(
            df.withColumn("epoch_hour", epoch_hour("timestamp")), *keys, "epoch_hour"
        )

    def aggregates(self) -> list[Column]:
        """Return the fixed-width aggregate expressions, including the max ``timestamp`` if ``latest`` is set."""
        aggregates = ["count(1) AS total_records"]
        for name in self.means:
            aggregates += [f"sum({name}) AS sum_{name}", f"count({name}) AS n_{name}"]
        for name in self.ranges:
            aggregates += [f"min({name}) AS min_{name}", f"max({name}) AS max_{name}"]
        if self.latest:
            aggregates.append("max(timestamp) AS timestamp")
        return [F.expr(aggregate) for aggregate in aggregates]

    def settle(self, partial_totals: DataFrame, *keys: str) -> DataFrame:
        """Merge partial ``aggregates``, grouped by ``keys`` and the ``latest`` attributes, into one row per key."""
        return merge_totals(
            partial_totals.withColumn("latest", F.struct("timestamp", *self.latest)),
            *keys,
        )


def merge_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge totals by ``keys``. Columns that are neither keys nor totals are dropped."""
    prefixes = {
        name: name.partition("_")[0] for name in totals.columns if name not in keys
    }
    return totals.groupBy(*keys).agg(
        *(
            _MERGE_FUNCTIONS[prefix](name).alias(name)
            for name, prefix in prefixes.items()
            if prefix in _MERGE_FUNCTIONS
        )
    )


def mean(measure: str) -> Column:
    """Compute the mean of a measure's non-null values from its totals, or null if there are none."""
    return F.try_divide(f"sum_{measure}", f"n_{measure}")


def station_hour_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour."""
    return Window.partitionBy("station").orderBy("epoch_hour")


def mean_over(measure: str, window: WindowSpec) -> Column:
    """Compute a measure's mean over a window of totals, weighting each underlying reading equally."""
    return F.try_divide(
        F.sum(f"sum_{measure}").over(window), F.sum(f"n_{measure}").over(window)
    )
