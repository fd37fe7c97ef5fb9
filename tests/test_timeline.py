"""Tests that ordered computations split hot keys into chunks without changing the results."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import get_physical_plan, values
from waybill.operators.timeline import (
    HOT_KEY_THRESHOLD_CONF,
    Census,
    Timeline,
    running_max,
    running_last,
    total,
)

SCHEMA = "key string, time bigint, number bigint, value bigint"
ORDER_COLUMNS = ["time", "number"]


def make_skewed_rows() -> list[tuple]:
    """Generate rows with two hot keys, a heavily duplicated record and low-frequency keys.

    One hot key is spread over time and the other has a single timestamp.
    """
    rng = random.Random(7)
    key_time_pairs = [
        *(("spread", rng.randrange(200)) for _ in range(600)),
        *(("burst", 5) for _ in range(600)),
        *((f"light {rng.randrange(100)}", rng.randrange(200)) for _ in range(300)),
    ]
    rows = [
        (key, time, number, rng.randrange(1_000) if rng.random() < 0.1 else None)
        for number, (key, time) in enumerate(key_time_pairs)
    ]
    return rows + rng.sample(rows, 100) + [rows[0]] * 600


def create_timeline(spark, heavy_rows: int) -> Timeline:
    session = spark.newSession()
    session.conf.set(HOT_KEY_THRESHOLD_CONF, str(heavy_rows))
    return Timeline.of(
        session.createDataFrame(make_skewed_rows(), SCHEMA), ["key"], ORDER_COLUMNS
    )


@pytest.mark.parametrize("heavy_rows", [3, 200, 100_000])
def test_running_aggregates_match_python_reference(spark, heavy_rows):
    expected, values_by_key = [], {}
    for key, time, number, value in sorted(set(make_skewed_rows())):
        preceding = values_by_key.setdefault(key, [])
        aggregates = (
            preceding[-1] if preceding else None,
            max(preceding, default=None),
            sum(preceding),
        )
        if value is not None:
            preceding.append(value)
        expected.append((key, time, number, *aggregates, len(preceding)))
    value = F.col("value")
    timeline = (
        create_timeline(spark, heavy_rows)
        .with_earlier(latest=running_last(value), most=running_max(value))
        .distinct()
        .with_earlier(so_far=total(value))
        .with_run_number("run", value.isNotNull())
    )
    assert (
        values(timeline.rows, "key", *ORDER_COLUMNS, "latest", "most", "so_far", "run")
        == expected
    )


def test_results_are_unchanged_when_every_scan_task_is_retried(skewed_spark, output):
    @F.udf("boolean")
    def fail_on_first_attempt(_):
        if not TaskContext.get().attemptNumber():
            raise OSError("executor lost")
        return True

    skewed_spark.createDataFrame(make_skewed_rows(), SCHEMA).write.parquet(output)
    df = skewed_spark.read.parquet(output)
    baseline, retried = (
        Timeline.of(source, ["key"], ORDER_COLUMNS)
        .distinct()
        .with_earlier(so_far=total(F.col("value")))
        for source in (df, df.filter(fail_on_first_attempt("key")))
    )
    assert values(retried.rows, "number", "so_far") == values(
        baseline.rows, "number", "so_far"
    )


def test_chunk_sizes_stay_below_hot_key_threshold(spark):
    timeline = create_timeline(spark, heavy_rows=100)
    assert (
        max(values(timeline.rows.groupBy(timeline.chunk_columns).count(), "count"))
        < 100
    )


@pytest.mark.parametrize("size", [0, 3, 300_000])
def test_census_covers_all_rows_and_slots_and_enables_hot_key_splitting(spark, size):
    df = spark.range(size).selectExpr("id", "if(id % 3 = 0, NULL, id) AS key")
    stats = Census.of(df, F.col("key"), F.floor(F.col("id") / 2))
    assert stats.rows == size
    assert stats.slots == {i // 2 for i in range(size)}
    hot_key_df = Timeline.of(df, ["key"], ["id"], stats).rows.filter("is_heavy")
    assert values(hot_key_df.select("key").distinct(), "key") == (
        [None] if size > 3 else []
    )


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    timeline = create_timeline(spark, heavy_rows=100_000)
    df = timeline.with_earlier(latest=running_last(F.col("value"))).distinct().rows
    plan = get_physical_plan(df)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
