"""An append-only Parquet table that persists streaming state for later micro-batches."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import DAY, HOUR, to_window_index
from waybill.sinks.tables import Table

# Upper bound on hours since the epoch; it falls after the year 9999.
MAX_EPOCH_HOUR = 10**8
RECENT_HOURS = 3


class HourlyLog(Table):
    """A log partitioned by the hour of ``time_col``, so a batch reads only the hours it needs.

    Rows older than a batch's latest ``RECENT_HOURS`` hours are partitioned by day, so a backlog
    does not produce one small file per hour. A retried batch appends its rows again. To deduplicate
    on read, pass ``key`` columns that uniquely identify a row within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, f"{schema}, batch bigint")
        self._filed_by, self._key = time_col, key

    def append(self, df: DataFrame, batch_id: int, latest_hour: int) -> None:
        """Append the rows of one micro-batch."""
        hour = to_window_index(self._filed_by, HOUR)
        day = to_window_index(self._filed_by, DAY)
        period = F.when(
            hour > latest_hour - RECENT_HOURS, F.concat(F.lit("hour"), hour)
        ).otherwise(F.concat(F.lit("day"), day))
        df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        output_df = df.select(*self.schema.names, period.alias("period"))
        output_df.write.partitionBy("period").parquet(self.folder.path, mode="append")

    def periods(self, hours: Collection[int]) -> list[str]:
        """Return the ``period`` partitions that overlap ``hours``."""
        partitions = self.folder.values_of("period")
        return [
            name
            for name in partitions
            if any(hour in hours for hour in _period_to_hours(name))
        ]

    def read(self, hours: Collection[int], before: int | None = None) -> DataFrame:
        """Read the partitions that overlap ``hours``, which may include rows from other hours.

        If ``before`` is set, return only rows with a lower batch ID.
        """
        df = self._scan(f"period={name}" for name in self.periods(hours))
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return df.dropDuplicates(["batch", *self._key]) if self._key else df


def _period_to_hours(period: str) -> range:
    if period.startswith("hour"):
        start_hour = int(period.removeprefix("hour"))
        num_hours = 1
    else:
        start_hour = int(period.removeprefix("day")) * (DAY // HOUR)
        num_hours = DAY // HOUR
    return range(start_hour, start_hour + num_hours)
