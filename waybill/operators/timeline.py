"""Ordered per-key computations that stay parallel under data skew.

A window partitioned by a key sorts all rows of that key in one task. A ``Timeline`` instead splits
each hot key into chunks of consecutive rows. Windows then run per chunk, and the aggregates of the
preceding chunks are joined back as one row per chunk. Sampling only chooses the split points: the
results are exact for any choice. Without hot keys the plan is one shuffle and a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from waybill.session import checkpoint_dataframe

# Approximate row count at which a key is hot. The session config overrides the default.
HOT_KEY_THRESHOLD_CONF = "spark.waybill.heavyKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# These limits bound everything that is collected or broadcast. More data increases chunk size, not
# chunk count, and a key outside the top MAX_HOT_KEYS holds under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000
MAX_SPLIT_POINTS = 400_000

_SAMPLES_PER_HOT_KEY = 50
_CHUNKS_PER_HOT_KEY = 10
# A record sampled as a split point this often has enough duplicates to fill a few chunks by itself.
_HOT_RECORD_SAMPLE_THRESHOLD = 3


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results over adjacent row ranges can be merged."""

    value: Column
    over_rows: Callable[[Column], Column]
    over_chunk: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null ``value``, which is null if there is none."""
    return RunningAggregate(
        value,
        over_rows=lambda column: F.last(column, ignorenulls=True),
        over_chunk=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum ``value``, which is null if there is none."""
    return RunningAggregate(value, F.max, lambda column, _: F.max(column), F.greatest)


def total(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum of an integer or boolean ``value``, defaulting to 0."""
    return RunningAggregate(
        value.cast("bigint"),
        over_rows=F.sum,
        over_chunk=lambda column, _: F.sum(column),
        combine=lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


@dataclass(frozen=True)
class Census:
    """Statistics from a single scan: row count (``rows``), time ``slots`` and hot keys (``heavy``)."""

    rows: int
    slots: frozenset[int]
    heavy: pa.Table

    @classmethod
    def of(cls, df: DataFrame, key: Column, slot: Column) -> "Census":
        """Count rows, collect distinct ``slot`` values and detect hot ``key`` values by sampling."""
        threshold = _get_hot_key_threshold(df.sparkSession)
        sampled_hash = F.when(
            F.rand(seed=0) < _get_sample_fraction(threshold), F.xxhash64(key)
        )
        is_total = F.grouping("_key_hash") == 1
        counts = (
            df.select(sampled_hash.alias("_key_hash"), slot.alias("slot"))
            .groupBy("_key_hash", "slot")
            .count()
            .rollup("_key_hash")
            .agg(
                F.sum("count").alias("count"),
                F.when(is_total, F.collect_set("slot")).alias("slots"),
            )
        )
        stats = _find_hot_keys(counts, threshold)
        hot_keys = stats.filter(pc.field("_key_hash").is_valid())
        if totals := stats.filter(pc.field("slots").is_valid()).to_pylist():
            return cls(totals[0]["count"], frozenset(totals[0]["slots"]), hot_keys)
        return cls(0, frozenset(), hot_keys)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and ordered by ``order``, with hot keys split into chunks.

    ``rows`` has the input columns plus three more. ``is_heavy`` flags keys that were split.
    ``chunk`` is the zero-based chunk index within the key, in sort order. ``copies`` is the number
    of input rows that the row represents.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        census: Census | None = None,
    ) -> "Timeline":
        """Build a timeline, splitting any hot keys into chunks.

        Hot keys come from a ``census`` of the first ``key`` column, or else from a sampling job.
        ``key`` and ``order`` must be non-null, and rows that match on both must be exact duplicates.
        """
        key, order = tuple(key), tuple(order)
        hashed = df.withColumn("_key_hash", F.xxhash64(key[0]))
        split_points = _sample_split_points(hashed, order, census)
        if split_points is None:
            unsplit_columns = {
                "is_heavy": F.lit(False),
                "chunk": F.lit(0),
                "copies": F.lit(1),
            }
            return cls(df.withColumns(unsplit_columns), key, order, is_cut=False)
        sample_counts = split_points.group_by(split_points.column_names).aggregate(
            [([], "count_all")]
        )
        hot_records = sample_counts.filter(
            pc.field("count_all") >= _HOT_RECORD_SAMPLE_THRESHOLD
        )
        collapsed = _collapse_duplicates(
            hashed, hot_records.select(split_points.column_names)
        )
        return cls(
            _with_chunk_id(collapsed, order, sample_counts), key, order, is_cut=True
        )

    @property
    def chunk_columns(self) -> list[str]:
        """The grouping columns that identify a chunk, giving groups of bounded size."""
        return [*self.key, "is_heavy", "chunk"]

    def with_earlier(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the preceding rows with the same key."""
        preceding_rows = self._in_chunk().rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: agg.over_rows(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
        # Flag duplicates here so a later ``distinct`` shares the pass. If unused, the flag is pruned.
        df = self.rows.withColumns({**local_aggs, "_is_copy": self._is_copy()})
        prefix_values = dict.fromkeys(aggregates, F.lit(None))
        if self.is_cut:
            # Checkpoint the prefix aggregates so downstream steps do not recompute them.
            prefix_aggs = checkpoint_dataframe(self._carries(aggregates))
            df = df.join(F.broadcast(prefix_aggs), self.chunk_columns, "left")
            prefix_values = {name: F.col("_carry")[name] for name in aggregates}
        df = df.withColumns(
            {
                name: agg.combine(prefix_values[name], F.col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(self, rows=df.drop("_carry"))

    def distinct(self) -> "Timeline":
        """Deduplicate rows, keeping the first occurrence, without an extra shuffle or sort.

        Duplicates do not affect ``running_last`` and ``running_max``, which are cheapest to compute
        before this step.
        """
        is_duplicate = (
            F.col("_is_copy") if "_is_copy" in self.rows.columns else self._is_copy()
        )
        flagged = self.rows.withColumn("_is_copy", is_duplicate)
        return replace(
            self, rows=flagged.filter(~F.col("_is_copy")).drop("_is_copy", "copies")
        )

    def with_run_number(self, name: str, is_run_start: Column) -> "Timeline":
        """Number each key's runs from 1, starting a new run wherever ``is_run_start`` is true."""
        is_run_start = F.coalesce(is_run_start, F.lit(False))
        counted = self.with_earlier(**{name: total(is_run_start)}).rows
        return replace(
            self, rows=counted.withColumn(name, F.col(name) + is_run_start.cast("int"))
        )

    def whole_chunk(self) -> WindowSpec:
        """Return a window over all rows in the current row's chunk."""
        return Window.partitionBy(self.chunk_columns if self.is_cut else [*self.key])

    def _in_chunk(self) -> WindowSpec:
        return self.whole_chunk().orderBy(*self.order)

    def _is_copy(self) -> Column:
        sort_key = F.struct(*self.order)
        return F.lag(sort_key).over(self._in_chunk()).eqNullSafe(sort_key)

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute prefix aggregates over the chunks preceding each chunk of a hot key.

        The result has at most MAX_SPLIT_POINTS + MAX_HOT_KEYS rows. ``is_heavy`` is a window
        partition column, so its filter is pushed down below the windows and the rows of other keys
        are not processed twice.
        """
        sort_key = F.struct(*self.order)
        key_window = Window.partitionBy(*self.key).orderBy("chunk")
        preceding_chunks = key_window.rowsBetween(Window.unboundedPreceding, -1)
        chunk_aggs, prefix_aggs = [], []
        for name, agg in aggregates.items():
            chunk_aggs.append(agg.over_chunk(agg.value, sort_key).alias(name))
            prefix_aggs.append(
                agg.over_rows(F.col(name)).over(preceding_chunks).alias(name)
            )
        chunks = (
            self.rows.filter("is_heavy").groupBy(*self.chunk_columns).agg(*chunk_aggs)
        )
        return chunks.select(
            *self.chunk_columns, F.struct(*prefix_aggs).alias("_carry")
        )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def _get_sample_fraction(threshold: int) -> float:
    return min(1.0, _SAMPLES_PER_HOT_KEY / threshold)


def _sample_split_points(
    df: DataFrame, order: tuple[str, ...], census: Census | None
) -> pa.Table | None:
    """Sample split points for hot keys, collecting them so that retried tasks see the same ones."""
    spark = df.sparkSession
    threshold = _get_hot_key_threshold(spark)
    if census:
        hot_keys = census.heavy
    else:
        sampled = df.select("_key_hash").sample(_get_sample_fraction(threshold), seed=0)
        hot_keys = _find_hot_keys(sampled.groupBy("_key_hash").count(), threshold)
    if not hot_keys.num_rows:
        return None
    hot_row_count = pc.sum(hot_keys["row_count"]).as_py()
    fraction = min(
        0.5, _CHUNKS_PER_HOT_KEY / threshold, 0.9 * MAX_SPLIT_POINTS / hot_row_count
    )
    hot_key_hashes = spark.createDataFrame(hot_keys.select(["_key_hash"]))
    split_points = (
        df.select("_key_hash", *order)
        .sample(fraction, seed=1)
        .join(F.broadcast(hot_key_hashes), "_key_hash", "left_semi")
        .orderBy(F.xxhash64(*order))
        .limit(MAX_SPLIT_POINTS)
        .toArrow()
    )
    return split_points if split_points.num_rows else None


def _find_hot_keys(counts: DataFrame, threshold: int) -> pa.Table:
    """Return the hashes of the hottest keys, with row counts estimated from sampled ``counts``.

    Total rows, which have a null hash, bypass the threshold filter.
    """
    return (
        counts.withColumn("row_count", F.col("count") / _get_sample_fraction(threshold))
        .filter((F.col("row_count") >= threshold) | F.isnull("_key_hash"))
        .orderBy(F.desc("row_count"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def _collapse_duplicates(df: DataFrame, hot_records: pa.Table) -> DataFrame:
    """Collapse each of the ``hot_records`` to one row, as duplicates cannot be split across chunks.

    The duplicates are counted map-side, and all other rows pass through without a shuffle.
    """
    uncollapsed = df.withColumn("copies", F.lit(1))
    if not hot_records.num_rows:
        return uncollapsed
    hot_records_df = F.broadcast(df.sparkSession.createDataFrame(hot_records))
    join_keys = hot_records.column_names
    collapsed = df.join(hot_records_df, join_keys, "left_semi").groupBy(*df.columns)
    collapsed = checkpoint_dataframe(collapsed.agg(F.count("*").alias("copies")))
    return uncollapsed.join(hot_records_df, join_keys, "left_anti").unionByName(
        collapsed
    )


def _with_chunk_id(
    df: DataFrame, order: tuple[str, ...], split_points: pa.Table
) -> DataFrame:
    """Add ``chunk``, the number of the key's split points at or before the row, by binary search."""
    split_lists = (
        split_points.sort_by([(name, "ascending") for name in order])
        .group_by("_key_hash", use_threads=False)
        .aggregate([([], "count_all"), *((name, "list") for name in order)])
    )
    split_points_by_key = df.sparkSession.createDataFrame(split_lists).select(
        "_key_hash",
        F.arrays_zip(*(F.col(f"{name}_list").alias(name) for name in order)).alias(
            "_cuts"
        ),
    )
    df = df.join(F.broadcast(split_points_by_key), "_key_hash", "left").withColumns(
        {
            "is_heavy": F.isnotnull("_cuts"),
            "_place": F.struct(*order),
            "_reached": F.lit(0),
        }
    )
    for bit in reversed(range(pc.max(split_lists["count_all"]).as_py().bit_length())):
        candidate = F.col("_reached") + 2**bit
        should_advance = F.get("_cuts", candidate - 1) <= F.col("_place")
        df = df.withColumn(
            "_reached", F.when(should_advance, candidate).otherwise(F.col("_reached"))
        )
    # The optimizer inlines join key expressions, and this one would triple in size with every step.
    # Wrapping it in a generator prevents that.
    chunk = F.explode(F.array("_reached"))
    return df.withColumn("chunk", chunk).drop(
        "_key_hash", "_cuts", "_place", "_reached"
    )
