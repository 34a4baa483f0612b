"""Helpers for inspecting a job's physical plans, including those of materialized intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, SparkSession


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession, collected: bool = False) -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame written or checkpointed within the context.

    If ``collected`` is true, also record the plan on each ``collect()`` call.
    """
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def with_plan_recording(action):
        def wrapper(df):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    patches = {
        "write": property(with_plan_recording(write)),
        "checkpoint": with_plan_recording(checkpoint),
    }
    if collected:
        patches["collect"] = with_plan_recording(df_class.collect)
    with mock.patch.multiple(df_class, **patches):
        yield plans
