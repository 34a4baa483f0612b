"""Data quality checks for the feeds: volume, latency, validity and site coverage."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.feeds import AQI, TEXT_COLUMNS, TRAFFIC, WEATHER, Feed
from hazeline.functions.clock import (
    epoch_hour,
    hour_bucket,
    parse_iso_time,
    seconds_between,
    utc_date,
)
from hazeline.functions.quantiles import approximate_percentiles
from hazeline.operators.cleaning import (
    aqi_value,
    is_usable,
    parse_record_fields,
    cast_for_marts,
)
from hazeline.operators.frames import union_all, with_columns_no_pushdown
from hazeline.operators.messages import main_reading
from hazeline.operators.payloads import NOT_JSON, PROVIDER_ERROR, with_failure_reason
from hazeline.operators.sites import CORRIDOR, STATION, select_sites_by_kind
from hazeline.operators.totals import station_hour_window
from hazeline.session import materialize

# The kind of site that each feed is expected to report on.
SITE_KINDS = {AQI: STATION, WEATHER: STATION, TRAFFIC: CORRIDOR}


def count_feed_records(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's records before and after cleaning."""
    return union_all(
        cast_for_marts(df, feed).agg(
            F.lit(feed.name).alias("feed"),
            F.count("*").alias("records"),
            F.count_if(is_usable(feed)).alias("clean_records"),
        )
        for feed, df in records_by_feed.items()
    )


def build_quality_report(
    records_by_feed: Mapping[Feed, DataFrame],
    late_after: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Count data quality issues per feed and landing date. A record can have several.

    A record is late if it lands more than ``late_after`` after its event time, and a duplicate if an identical
    one landed on the same day. Records are compared by their SHA-256 digest.
    """
    return union_all(
        _compute_feed_quality(df, feed, late_after)
        for feed, df in records_by_feed.items()
    )


def _compute_feed_quality(
    records: DataFrame, feed: Feed, late_after: timedelta
) -> DataFrame:
    delay = seconds_between(parse_iso_time("timestamp"), "landed_at")
    checks = {
        "missing_site": F.isnull(feed.site) if feed.site else F.lit(False),
        "bad_timestamp": F.isnull("delay"),
        "missing_measure": F.isnull(main_reading(feed)),
        "late": F.col("delay") > late_after.total_seconds(),
    }
    # Partial aggregation merges duplicates before the shuffle, and keying on the digest avoids skew by day or site.
    distinct_df = (
        records.withColumns({"delay": delay, "landed_date": utc_date("landed_at")})
        .groupBy("landed_date", _record_digest(feed).alias("digest"))
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(check).alias(name) for name, check in checks.items()),
        )
    )
    return distinct_df.groupBy(F.lit(feed.name).alias("feed"), "landed_date").agg(
        *(F.sum(name).alias(name) for name in ("records", *checks)),
        F.sum(F.col("records") - 1).alias("repeats"),
    )


def _record_digest(feed: Feed) -> Column:
    """Hash a record with SHA-256, giving a 32-byte shuffle key regardless of the record's width.

    Strings are hashed as bytes so that invalid UTF-8 values stay distinct. Adding zero normalizes -0.0 to 0.0.
    """
    fields = {
        name: F.col(name).cast("binary") if name in TEXT_COLUMNS else F.col(name) + 0.0
        for name in feed.columns
    }
    record_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items()))
    )
    # Cast the bytes to a string because Spark's fast aggregation hash map does not support binary keys.
    return F.unhex(F.sha2(record_json, 256)).cast("string")


def compute_landing_delays(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Summarize the delay from event time to landing time, in whole seconds, per feed and landing date."""
    delay = F.floor(seconds_between(parse_iso_time("timestamp"), "landed_at"))
    timestamps_df = union_all(
        df.select(F.lit(feed.name).alias("feed"), "timestamp", "landed_at")
        for feed, df in records_by_feed.items()
    )
    return (
        with_columns_no_pushdown(timestamps_df, delay=delay)
        .filter(F.isnotnull("delay"))
        .groupBy("feed", utc_date("landed_at").alias("landed_date"))
        .agg(
            F.count("*").alias("records"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
            *approximate_percentiles("delay", (50, 95, 99)),
        )
    )


def count_provider_failures(payloads: DataFrame) -> DataFrame:
    """Count unparseable responses, error responses and affected sites per feed and hour."""
    failure = F.col("failure")
    hourly_df = (
        with_failure_reason(payloads)
        .groupBy("feed", epoch_hour("fetched_at").alias("epoch_hour"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(failure == NOT_JSON).alias("unreadable"),
            F.count_if(failure == PROVIDER_ERROR).alias("provider_errors"),
            F.count_distinct(F.when(F.isnotnull(failure), F.col("site"))).alias(
                "failed_sites"
            ),
            (F.count(failure) / F.count("*")).alias("failure_share"),
        )
    )
    return hourly_df.withColumn(
        "epoch_hour", hour_bucket("epoch_hour")
    ).withColumnRenamed("epoch_hour", "hour_bucket")


def compute_site_coverage(
    sites: DataFrame,
    records_by_feed: Mapping[Feed, DataFrame],
    stale_after: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Classify each site as live, stale, silent or unlisted in each feed that has sites.

    Staleness is measured against the feed's latest record, so it reflects site-level gaps
    rather than a feed-wide outage.
    """
    site_dfs = []
    for feed, kind in SITE_KINDS.items():
        feed_col = F.lit(feed.name).alias("feed")
        site_dfs += [
            select_sites_by_kind(sites, kind, "site").select(
                feed_col, "site", F.lit(True).alias("listed")
            ),
            records_by_feed[feed].select(
                feed_col,
                F.col(feed.site).alias("site"),
                "timestamp",
                F.lit(False).alias("listed"),
            ),
        ]
    site_stats = materialize(
        union_all(site_dfs)
        .filter(F.isnotnull("site"))
        .groupBy("feed", "site")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if(~F.col("listed")).alias("records"),
            F.max(parse_iso_time("timestamp")).alias("last_seen"),
        )
    )
    latest_per_feed = site_stats.groupBy("feed").agg(F.max("last_seen").alias("newest"))
    status = (
        F.when(~F.col("listed"), "unlisted")
        .when(F.col("records") == 0, "silent")
        .when(
            seconds_between("last_seen", "newest") <= stale_after.total_seconds(),
            "live",
        )
        .otherwise("stale")
    )
    # Safe to broadcast: one row for each of the three feeds, regardless of data volume.
    return site_stats.join(F.broadcast(latest_per_feed), "feed").select(
        "feed", "site", "records", "last_seen", status.alias("status")
    )


def find_station_outages(
    aqi_records: DataFrame, longer_than: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find gaps between a station's consecutive valid readings and count the invalid records in each gap."""
    if longer_than < timedelta(hours=1):
        raise ValueError(
            "Outages are found between clock hours, so they must be at least an hour long."
        )
    parsed_df = (
        parse_record_fields(aqi_records, AQI)
        .filter(F.isnotnull("station") & F.isnotnull("timestamp"))
        .withColumn("epoch_hour", epoch_hour("timestamp"))
    )
    gaps = _find_gaps_between_hours(parsed_df).filter(
        F.col("seconds") > longer_than.total_seconds()
    )

    # Invalid records only need a row-level timestamp comparison in a gap's two boundary hours.
    boundary_hours = gaps.withColumn(
        "epoch_hour",
        F.explode(F.array(epoch_hour("last_before"), epoch_hour("first_after"))),
    )
    invalid_counts = (
        parse_record_fields(aqi_records.filter(F.isnull(aqi_value())), AQI)
        .groupBy("station", epoch_hour("timestamp").alias("epoch_hour"), "timestamp")
        .agg(F.count("*").alias("copies"))
    )
    is_in_gap = (F.col("timestamp") > F.col("last_before")) & (
        F.col("timestamp") < F.col("first_after")
    )
    boundary_invalid_count = F.sum(F.when(is_in_gap, F.col("copies")).otherwise(0))
    return (
        boundary_hours.join(invalid_counts, ["station", "epoch_hour"], "left")
        .groupBy(
            "station",
            "last_before",
            "first_after",
            (F.col("seconds") / 60).alias("gap_minutes"),
        )
        .agg(
            (F.max("unusable_between") + boundary_invalid_count).alias(
                "invalid_records"
            )
        )
    )


def _find_gaps_between_hours(parsed_df: DataFrame) -> DataFrame:
    """Pair each hour that has a valid reading with the previous one, and count the records in the hours between.

    The window runs over a station's hourly aggregates rather than its individual readings.
    """
    valid_time = F.when(F.isnotnull("aqi"), F.col("timestamp"))
    hourly_df = parsed_df.groupBy("station", "epoch_hour").agg(
        F.min(valid_time).alias("first_after"),
        F.max(valid_time).alias("last"),
        F.count("*").alias("records"),
    )
    window = station_hour_window()
    running_invalid_count = F.sum(
        F.when(F.isnull("last"), F.col("records")).otherwise(0)
    ).over(window)
    return (
        hourly_df.withColumn("dead", running_invalid_count)
        .filter(F.isnotnull("last"))
        .select(
            "station",
            F.lag("last").over(window).alias("last_before"),
            "first_after",
            (F.col("dead") - F.lag("dead").over(window)).alias("unusable_between"),
        )
        .withColumn("seconds", seconds_between("last_before", "first_after"))
    )
