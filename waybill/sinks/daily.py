"""An append-only table partitioned by day, with compaction of completed days.

Loads are stored in ``load=<name>/event_day=<day>``. Compaction rewrites all of a day's rows into a
few files in ``_compacted/event_day=<day>/generation=<n>``, along with a manifest of the merged
loads. One atomic rename commits both, so an interruption never loses or duplicates rows.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waybill.session import run_in_parallel
from waybill.sinks.folders import Folder
from waybill.sinks.tables import AppendTable, filter_days_between

COMPACTED_DIR = "_compacted"
MERGED_LOADS_FILE = "_loads.json"
TARGET_FILE_BYTES = 256 << 20
_DAY_SCHEMA = (
    "event_day date, compacted boolean, load_count bigint, merged_files bigint"
)


@dataclass
class _DayPartition:
    """Metadata for one day. ``merged`` maps each compacted load to its original file count."""

    name: str
    generation: int = 0
    merged: Counter[str] = field(default_factory=Counter)
    loaded: set[str] = field(default_factory=set)

    def load_count(self) -> int:
        return len({*self.loaded, *self.merged})

    def compacted_folder(self, generation: int) -> str:
        return f"{COMPACTED_DIR}/event_day={self.name}/generation={generation}"

    def compacted_folders(self) -> list[str]:
        return [self.compacted_folder(self.generation)] if self.generation else []

    def load_folders(self, merged: bool = False) -> list[str]:
        loads = (
            load for load in sorted(self.loaded) if (load in self.merged) == merged
        )
        return [f"load={load}/event_day={self.name}" for load in loads]


class DailyTable(AppendTable):
    """An append-only table of named loads, partitioned by ``event_day``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema, ["event_day"])

    def append_each(self, df: DataFrame, load_col: Column) -> None:
        """Append multiple loads, named by ``load_col``, in one pass. Existing loads are skipped."""
        df = df.select(*self.schema.names, load_col.alias("load")).hint(
            "rebalance", "load"
        )
        with self.folder.scratch() as staging_dir:
            df.write.partitionBy("load", "event_day").parquet(staging_dir.path)
            for load in sorted(staging_dir.values_of("load")):
                self.adopt(staging_dir / f"load={load}", load)

    def days(self) -> list[date]:
        """Return the days that contain data, oldest first."""
        return [
            date.fromisoformat(day.name) for day in _list_day_partitions(self.folder)
        ]

    def load_counts(self) -> dict[str, int]:
        """Return the number of loads that contributed rows to each day."""
        return {day.name: day.load_count() for day in _list_day_partitions(self.folder)}

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        df = self._with_loads(_list_day_partitions(self.folder))
        return (df if loads is None else df.filter(F.col("load").isin([*loads]))).drop(
            "load"
        )

    def read_days(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read an inclusive date range, pruning all other partitions."""
        return self._with_loads(
            _list_day_partitions(self.folder, first_day, last_day)
        ).drop("load")

    def compact(self) -> None:
        """Compact every day that has uncompacted loads, except the latest day.

        Safe to run concurrently with appends. No files are deleted; see ``compacted_away``.
        """
        completed_days = _list_day_partitions(self.folder)[:-1]
        tasks = [
            partial(self._compact, day) for day in completed_days if day.load_folders()
        ]
        run_in_parallel(self._spark, *tasks)

    def file_report(self) -> DataFrame:
        """Return each day's load count, size, and file counts before and after compaction."""
        days = _list_day_partitions(self.folder)
        day_stats = []
        for day in days:
            status = (date.fromisoformat(day.name), not day.load_folders())
            day_stats.append((*status, day.load_count(), day.merged.total()))
        file_stats_df = (
            self._with_files(days)
            .groupBy("event_day", "is_merged", "file_path")
            .agg(F.max("file_size").alias("file_size"))
            .groupBy("event_day")
            .agg(
                F.count_if(~F.col("is_merged")).alias("new_files"),
                F.count("*").alias("files_after"),
                F.sum("file_size").alias("bytes_after"),
            )
        )
        report_df = self._spark.createDataFrame(day_stats, _DAY_SCHEMA).join(
            file_stats_df, "event_day"
        )
        files_before = (F.col("merged_files") + F.col("new_files")).alias(
            "files_before"
        )
        return report_df.select(
            "event_day",
            "compacted",
            "load_count",
            files_before,
            "files_after",
            "bytes_after",
        )

    def _compact(self, day: _DayPartition) -> None:
        num_files = max(sum(self._file_sizes(day)) // TARGET_FILE_BYTES, 1)
        file_counts = Counter(day.merged)
        for load in sorted(day.loaded - day.merged.keys()):
            file_counts[load] = len(
                (self.folder / f"load={load}/event_day={day.name}").sizes("part-*")
            )
        with (
            self.folder / day.compacted_folder(day.generation + 1)
        ).drafted() as staging_dir:
            self._with_loads([day]).drop("event_day").coalesce(num_files).write.parquet(
                staging_dir.path
            )
            staging_dir.write_text(MERGED_LOADS_FILE, json.dumps(file_counts))

    def _file_sizes(self, day: _DayPartition) -> list[int]:
        folders = day.compacted_folders() + day.load_folders()
        return [
            size for name in folders for size in (self.folder / name).sizes("part-*")
        ]

    def _with_loads(self, days: list[_DayPartition]) -> DataFrame:
        df = self._scan([]).withColumn("load", F.lit(""))
        for _, scan_df in self._scans(days):
            df = df.unionByName(scan_df.select(df.columns))
        return df

    def _with_files(self, days: list[_DayPartition]) -> DataFrame:
        """Return the event day and source file metadata of each row."""
        files_df = self._scan([]).selectExpr(
            "event_day", "false AS is_merged", "'' AS file_path", "0L AS file_size"
        )
        for is_merged, scan_df in self._scans(days):
            file_cols = (F.lit(is_merged), "_metadata.file_path", "_metadata.file_size")
            files_df = files_df.union(scan_df.select("event_day", *file_cols))
        return files_df

    def _scans(self, days: list[_DayPartition]) -> Iterator[tuple[bool, DataFrame]]:
        """Yield ``(is_merged, df)`` for any uncompacted loads, then for any compacted files."""
        schema = StructType([*self.schema, StructField("load", StringType())])
        for is_merged, folders in (
            (False, [name for day in days for name in day.load_folders()]),
            (True, [name for day in days for name in day.compacted_folders()]),
        ):
            if folders:
                base_dir = self.folder / COMPACTED_DIR if is_merged else self.folder
                reader = self._spark.read.schema(schema).option(
                    "basePath", base_dir.path
                )
                yield is_merged, reader.parquet(
                    *((self.folder / name).path for name in folders)
                )


def compacted_away(spark: SparkSession, path: str) -> list[str]:
    """List the directories of a daily table that compaction has superseded.

    Once they are deleted, reading the full table requires ``DailyTable``; a plain Parquet reader
    will miss the compacted rows.
    """
    table_dir = Folder(spark, path)
    superseded = []
    for day in _list_day_partitions(table_dir):
        superseded += day.load_folders(merged=True)
        superseded += map(day.compacted_folder, range(1, day.generation))
    return [(table_dir / name).path for name in superseded]


def _list_day_partitions(
    table_dir: Folder, first_day: date | None = None, last_day: date | None = None
) -> list[_DayPartition]:
    def parse_partition_values(path: str) -> list[str]:
        return [part.partition("=")[2] for part in path.split("/") if "=" in part]

    loads_by_day = defaultdict(set)
    generations = defaultdict(int)
    for load, day in map(
        parse_partition_values, table_dir.matches("load=*/event_day=*")
    ):
        loads_by_day[day].add(load)
    for day, generation in map(
        parse_partition_values,
        table_dir.matches(f"{COMPACTED_DIR}/event_day=*/generation=*"),
    ):
        generations[day] = max(generations[day], int(generation))
    names = sorted({*loads_by_day, *generations})
    if first_day or last_day:
        names = filter_days_between(names, first_day, last_day)
    days = [
        _DayPartition(name, generations[name], loaded=loads_by_day[name])
        for name in names
    ]
    for day in days:
        for name in day.compacted_folders():
            day.merged.update(
                json.loads((table_dir / name).read_text(MERGED_LOADS_FILE))
            )
    return days
