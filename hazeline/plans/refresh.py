"""Rebuild the six marts from the full raw history."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from hazeline.feeds import AQI, FEEDS, Feed
from hazeline.marts import MARTS, Mart
from hazeline.operators.network_totals import (
    build_marts,
    compute_network_totals,
    get_raw_counts,
)
from hazeline.session import materialize, run_concurrently
from hazeline.sources.mart_store import MartStore
from hazeline.sources.raw_history import RawHistory

logger = logging.getLogger(__name__)


class MissingFeedError(FileNotFoundError):
    """Raised when a feed required by the marts is missing from the raw history."""


def refresh_marts(history: RawHistory, store: MartStore) -> dict[str, int]:
    """Overwrite the marts and return the raw row count per feed.

    A missing weather, traffic or UV feed reports 0 rows and leaves its mart unchanged. A missing AQI feed,
    or any other read failure, aborts the run before anything is written.
    """
    available_feeds = [feed for feed in FEEDS if history.has(feed)]
    if AQI not in available_feeds:
        raise MissingFeedError(f"There is no AQI history at {history.folder(AQI)}")
    feed_dfs = run_concurrently(history.spark, history.read, available_feeds)
    return rebuild_marts(dict(zip(available_feeds, feed_dfs)), store)


def rebuild_marts(
    records_by_feed: Mapping[Feed, DataFrame],
    store: MartStore,
    target_marts: Collection[Mart] = MARTS,
) -> dict[str, int]:
    """Overwrite the target marts for the given feeds, reading each feed once, and return raw row counts per feed."""
    totals_df = materialize(compute_network_totals(records_by_feed))
    store.replace_all(
        {
            mart: df
            for mart, df in build_marts(totals_df, records_by_feed.keys()).items()
            if mart in target_marts
        }
    )
    counts = dict.fromkeys((feed.name for feed in FEEDS), 0) | get_raw_counts(totals_df)
    for feed in FEEDS:
        logger.info(
            "%s: %d raw rows%s",
            feed.name,
            counts[feed.name],
            "" if feed in records_by_feed else " (skipped)",
        )
    return counts
