"""DataFrame and column helpers shared by the operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.session import new_run_path
from waybill.sinks.folders import Folder

NUM_SALTS = 1024
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def deterministic_salt(*columns: Column | str, salts: int = NUM_SALTS) -> Column:
    """Hash ``columns`` to a salt in ``range(salts)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(salts)).cast("int")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def staged(df: DataFrame, job: str) -> DataFrame:
    """Materialise ``df`` as a Parquet staging table in the shared directory.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    """
    return _written(df, new_run_path(df.sparkSession, job))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function like ``staged`` whose tables are deleted when the context exits."""
    with ExitStack() as cleanup_stack:

        def stage(df: DataFrame, job: str) -> DataFrame:
            folder = Folder(spark, new_run_path(spark, job))
            cleanup_stack.callback(folder.remove)
            return _written(df, folder.path)

        yield stage


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query ends.

    In a chain of ``staged`` tables they would otherwise accumulate until garbage collection.
    """
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "true"
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, False)


def salted_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` on ``join_key``, salting the key to handle skew in ``df``.

    ``join_key`` must be unique in ``lookup``. Rows are salted by the ``salt_by`` columns, and each
    lookup row is replicated only for the salts that occur with its key, so a rare key costs one
    copy. ``df`` is read twice.
    """
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, deterministic_salt(*salt_by))
    salts_by_key = salted.groupBy(join_key).agg(F.collect_set(salt_col).alias(salt_col))
    replicated = lookup.join(salts_by_key, join_key).withColumn(
        salt_col, F.explode(salt_col)
    )
    return salted.join(replicated, [join_key, salt_col], "left").drop(salt_col)
