"""Tests comparing built-in queries with their reference SQL, and approximate queries with exact results."""

import importlib
import inspect
import pkgutil
import re
from bisect import bisect_left, bisect_right

import pytest

from hazeline import queries
from hazeline.feeds import FEEDS
from hazeline.queries import analysis, monitoring
from hazeline.queries.common import VALID_AQI, sql_hour_bucket, sql_with_timestamp
from hazeline.session import materialize_as_parquet, materialize
from tests.awkward_network import write_edge_case_dataset
from tests.comparison import assert_matches_sql, connect_duckdb, collect_rows
from tests.plans import get_executed_plan, recorded_plans

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Window \[.*\n.*Sort \[.*\n.*SinglePartition"
)


def discover_queries_with_sql():
    for _, module_name, _ in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_name}")
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{query_name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=query_name)


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize("query, sql", list(discover_queries_with_sql()))
def test_query_matches_reference_sql_and_has_scalable_plan(
    spark, request, tables, query, sql
):
    data_dir = request.getfixturevalue(tables)
    with recorded_plans(spark) as plans:
        result = query(spark, data_dir)
    assert not [
        plan
        for plan in [*plans, get_executed_plan(result)]
        if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]
    assert_matches_sql(result, sql, data_dir)


def test_detects_unscalable_plans_during_materialization(spark):
    with recorded_plans(spark) as plans:
        materialize_as_parquet(spark.range(3).crossJoin(spark.range(3).toDF("other")))
        materialize(spark.range(3).selectExpr("row_number() OVER (ORDER BY -id)"))
    assert [bool(UNSCALABLE_PLAN_PATTERN.search(plan)) for plan in plans] == [
        True,
        True,
    ]


def assert_percentiles(sorted_values, estimates, quantiles):
    """Assert that each estimate is in `sorted_values`, with a rank error of at most 0.2% of the count plus one."""
    tolerance = 0.002 * len(sorted_values) + 1
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def query_exact_groups(data_dir, sql):
    """Run the SQL in DuckDB and return the results keyed by the first two columns."""
    with connect_duckdb(data_dir) as connection:
        return {row[:2]: row[2:] for row in connection.sql(sql).fetchall()}


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
class TestApproximations:
    def test_aqi_percentiles(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        exact = query_exact_groups(
            data_dir,
            f"""SELECT 'station', station, list(aqi ORDER BY aqi) FROM {VALID_AQI} GROUP BY station
            UNION ALL SELECT 'network', NULL, list(aqi ORDER BY aqi) FROM {VALID_AQI}""",
        )
        for scope, station, count, *estimates in collect_rows(
            analysis.aqi_percentiles_approx(spark, data_dir)
        ):
            (values,) = exact.pop((scope, station))
            assert count == len(values)
            assert_percentiles(values, estimates, (0.5, 0.9, 0.98))
        assert not exact

    def test_landing_delays(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        feed_queries = [
            f"""SELECT '{feed.name}', timezone('UTC', landed_at)::DATE,
                list_sort(list(floor((epoch_us(landed_at) - epoch_us(ts)) / 1e6)))
            FROM {sql_with_timestamp(f'{feed.name}_readings')} WHERE ts IS NOT NULL GROUP BY ALL"""
            for feed in FEEDS
        ]
        exact = query_exact_groups(data_dir, " UNION ALL ".join(feed_queries))
        for feed, day, count, min_delay, max_delay, *estimates in collect_rows(
            monitoring.landing_delay_approx(spark, data_dir)
        ):
            (delays,) = exact.pop((feed, day))
            assert (count, min_delay, max_delay) == (len(delays), delays[0], delays[-1])
            assert_percentiles(delays, estimates, (0.5, 0.95, 0.99))
        assert not exact

    def test_reporting_stations(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        periods = {
            "hour": sql_hour_bucket("ts"),
            "day": "strftime(ts, '%Y-%m-%d')",
            "all": "'all'",
        }
        level_queries = [
            f"SELECT '{level}', {period}, count(*), count(DISTINCT station) FROM {VALID_AQI} GROUP BY 2"
            for level, period in periods.items()
        ]
        exact = query_exact_groups(data_dir, " UNION ALL ".join(level_queries))
        for level, period, count, estimate in collect_rows(
            analysis.reporting_stations_approx(spark, data_dir)
        ):
            reading_count, station_count = exact.pop((level, period))
            assert count == reading_count and estimate == pytest.approx(
                station_count, rel=0.05
            )
        assert not exact


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, capsys):
    analysis.worst_stations_daily(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<station:string,timestamp:string,aqi:string>" in plan
    assert "PushedFilters: [IsNotNull(station)]" in plan
    assert plan.count("as timestamp)") == 1, "each timestamp is parsed once"
    assert "row_number(), 10, Partial" in plan, "tasks pass on only their own top ten"
