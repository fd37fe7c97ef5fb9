"""Parquet tables with atomic, idempotent writes.

Each write is staged in a hidden directory, then renamed to a path that identifies it. Readers never
see a partial write, and retrying a committed write is a no-op because its path already exists.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waybill.session import cached
from waybill.sinks.folders import Folder


def save(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as a new table and read it back to durably truncate the lineage."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it as the next version of ``path`` if the block succeeds."""
    table_dir = Folder(spark, path)
    with (
        table_dir / f"version={_get_latest_version(table_dir) + 1}"
    ).drafted() as staging_dir:
        yield staging_dir.path


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest version committed by ``next_version``."""
    return f"{path}/version={_get_latest_version(Folder(spark, path))}"


def _get_latest_version(table_dir: Folder) -> int:
    return max(map(int, table_dir.values_of("version")), default=-1)


def filter_days_between(
    days: Iterable[str], first_day: date | None, last_day: date | None
) -> list[str]:
    """Filter ISO date strings to an inclusive range. Either bound may be None."""
    first_day, last_day = first_day or date.min, last_day or date.max
    return [day for day in days if first_day <= date.fromisoformat(day) <= last_day]


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the directories of a snapshot or merge table superseded by at least two newer copies.

    A run cleans up only its own writes, so these accumulate across runs. They cannot be identified
    by age: an old version may still hold the current copy of a partition.
    """
    table_dir = Folder(spark, path)
    paths_by_partition = defaultdict(list)
    for version in sorted(table_dir.values_of("version"), key=int):
        version_dir = table_dir / f"version={version}"
        partitions = [name for name in version_dir.names() if "=" in name]
        for name in partitions:
            paths_by_partition[name].append((version_dir / name).path)
        if not partitions:
            paths_by_partition[None].append(version_dir.path)
    return sorted(
        folder for folders in paths_by_partition.values() for folder in folders[:-2]
    )


class Table:
    """A directory of Parquet files with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark

    def _write(
        self, rows: DataFrame, staging_dir: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        rows.select(self.schema.names).write.partitionBy(*partition_by).parquet(
            staging_dir.path
        )

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in subfolders]
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self._spark.range(0).select(*null_cols).limit(0)
        reader = self._spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)

    def _versions(self) -> list[int]:
        return sorted(int(version) for version in self.folder.values_of("version"))

    def _version(self, version: int) -> Folder:
        return self.folder / f"version={version}"


class AppendTable(Table):
    """An append-only table of named loads, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def append(self, rows: DataFrame, load: int | str) -> None:
        """Append ``rows`` as ``load``, unless that load already exists."""
        target_dir = self.folder / f"load={load}"
        if not target_dir.exists():
            with target_dir.drafted() as staging_dir:
                self._write(rows, staging_dir, self._partition_by)

    def adopt(self, source_dir: Folder, load: int | str) -> None:
        """Move ``source_dir`` into the table as ``load``, unless that load already exists.

        The directory must match this table's layout.
        """
        target_dir = self.folder / f"load={load}"
        if not target_dir.exists():
            source_dir.publish_as(target_dir)

    def loads(self) -> list[str]:
        """Return the names of all committed loads."""
        return self.folder.values_of("load")

    def read(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        return self._scan(
            f"load={load}" for load in (self.loads() if loads is None else loads)
        )


class SnapshotTable(Table):
    """A table that is fully rewritten on each write, such as one with a row per facility.

    Each instance retains the last two versions it wrote and never deletes pre-existing versions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._written: list[Folder] = []

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, unless that version or a later one already exists."""
        if any(existing >= version for existing in self._versions()):
            return
        target_dir = self._version(version)
        with target_dir.drafted() as staging_dir:
            self._write(rows, staging_dir)
        self._written.append(target_dir)
        if len(self._written) > 2:
            self._written.pop(0).remove()

    def newest(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return _get_latest_version(self.folder)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one earlier than ``before``."""
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        return self._scan(f"version={version}" for version in versions[-1:])


class MergeTable(Table):
    """A copy-on-write table that rewrites only the partitions affected by a change.

    Each version stores the partitions it changed, and reads use the latest copy of each partition.
    Each instance retains the last two copies it wrote per partition. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str,
    ):
        """``partition_by`` must name a non-null date or integer column."""
        super().__init__(spark, path, schema)
        self._partition_by = partition_by
        self._written: dict[str, list[int]] = {}
        self._last_written: int | None = None
        # Partitions are never added to a committed version, so its listing can be cached.
        self._partitions_in = cache(
            lambda version: self._version(version).values_of(partition_by)
        )

    def next_version(self) -> int:
        """Return the lowest version number that can still be committed."""
        return (
            _get_latest_version(self.folder)
            if self._last_written is None
            else self._last_written
        ) + 1

    def partitions(self) -> dict[str, int]:
        """Map each partition value, as a string, to the latest version that contains it."""
        return {
            value: version
            for version in self._versions()
            for value in self._partitions_in(version)
        }

    def loads(self) -> set[str]:
        """Return the names of all committed loads."""
        version_dirs = map(self._version, self._versions())
        return {
            load
            for version_dir in version_dirs
            for load in version_dir.values_of("_load")
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        versions = self.partitions()
        selected = (
            versions.keys() if partitions is None else versions.keys() & set(partitions)
        )
        return self._scan(
            self._copy_name(versions[value], value) for value in sorted(selected)
        )

    def replace(
        self,
        rows: DataFrame,
        emptying: Iterable[str] = (),
        version: int | None = None,
        loads: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``emptying``.

        Passing a ``version``, such as a micro-batch ID, makes the call idempotent. The names in
        ``loads`` are committed atomically with the rows and are then returned by ``loads()``.
        """
        min_version = self.next_version()
        version = min_version if version is None else version
        if version < min_version:
            return
        with self._version(version).drafted() as staging_dir:
            self._write(
                rows.hint("rebalance", self._partition_by),
                staging_dir,
                [self._partition_by],
            )
            for value in emptying:
                (staging_dir / f"{self._partition_by}={value}").create()
            for load in loads:
                (staging_dir / f"_load={load}").create()
            changed_partitions = staging_dir.values_of(self._partition_by)
        self._last_written = version
        for value in changed_partitions:
            self._retire_copies(value, version)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``."""
        if not self._versions():
            self.replace(merge_fn(self.read(), changes_df), version=version)
            return
        with cached(changes_df):
            if partitions := self.partitions_of(changes_df):
                self.replace(
                    merge_fn(self.read(partitions), changes_df), partitions, version
                )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``, as strings."""
        return [
            str(value)
            for (value,) in rows.select(self._partition_by).distinct().collect()
        ]

    def _copy_name(self, version: int, value: str) -> str:
        return f"version={version}/{self._partition_by}={value}"

    def _retire_copies(self, value: str, latest_version: int) -> None:
        written_versions = self._written.setdefault(value, [])
        written_versions.append(latest_version)
        if len(written_versions) > 2:
            oldest_dir = self._version(written_versions.pop(0))
            (oldest_dir / f"{self._partition_by}={value}").remove()
            if not oldest_dir.values_of(
                self._partition_by
            ) and not oldest_dir.values_of("_load"):
                oldest_dir.remove()
