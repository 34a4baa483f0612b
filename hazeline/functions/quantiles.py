"""Approximate percentiles using mergeable sketches, to avoid sorting or buffering entire groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2000


def approximate_percentiles(column: str, percents: Sequence[int]) -> list[Column]:
    """Build ``p<percent>`` aggregates that share a single sketch. Results are observed values, not interpolated."""
    percentiles = F.percentile_approx(
        column, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    return [
        percentiles[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
