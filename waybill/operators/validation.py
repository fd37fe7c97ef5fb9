"""Schema validation of typed events, and repair and monitoring of dead letters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.events import failed_check_names
from waybill.functions.times import utc_day, window_start
from waybill.operators.facilities import with_facility_lookup
from waybill.schema import EVENT_FIELDS, RECORD_ID, Field


def list_violations(fields: Iterable[Field] = EVENT_FIELDS) -> Column:
    """Return the comma-separated names of fields that are required but null, or not in their enum."""
    return failed_check_names(
        (field.name, _is_field_invalid(field)) for field in fields
    )


def list_missing_columns(fields: Iterable[Field] = EVENT_FIELDS) -> Column:
    """Return the comma-separated names of required fields that are null."""
    return failed_check_names(
        (field.name, F.isnull(field.name)) for field in fields if field.required
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Set each event's ``route`` to valid or rejected, and list failing fields in ``violations``.

    Defaults are applied to valid events. Rejected events keep their original values.
    """
    is_valid = F.col("violations") == ""
    defaults = {
        field.name: F.coalesce(field.name, F.when(is_valid, field.default))
        for field in EVENT_FIELDS
        if field.default is not None
    }
    return events.withColumn("violations", list_violations()).withColumns(
        {
            **defaults,
            "violation_count": F.when(is_valid, 0).otherwise(
                F.size(F.split("violations", ","))
            ),
            "route": F.when(is_valid, "valid").otherwise("rejected"),
        }
    )


def repair_dead_letters(dead_letters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Deduplicate dead letters and fill a null facility type or region from the facility lookup.

    The sender's values are never overwritten. ``missing_columns`` lists required fields still null.
    """
    filled_columns = {
        name: F.coalesce(name, f"lookup.{name}") for name in ("facility_type", "region")
    }
    return (
        with_facility_lookup(dead_letters.dropDuplicates([*RECORD_ID]), facilities)
        .withColumns(filled_columns)
        .withColumn("missing_columns", list_missing_columns())
        .drop("lookup")
    )


def compute_dead_letter_queue_depth(
    dead_letters: DataFrame, alert_above: int = 100
) -> DataFrame:
    """Return new dead letters, cumulative depth and an alert flag per non-empty five-minute window.

    The running total is partitioned by day, so the global window only sees one row per day.
    """
    window_counts = (
        dead_letters.groupBy(window_start("rowtime").alias("window_start"))
        .agg(F.count("*").alias("new_letters"))
        .withColumn("day", utc_day("window_start"))
    )
    preceding_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily_offsets = (
        window_counts.groupBy("day")
        .agg(F.sum("new_letters").alias("letters"))
        .select(
            "day", F.zeroifnull(F.sum("letters").over(preceding_days)).alias("carried")
        )
    )
    intraday_total = F.sum("new_letters").over(
        Window.partitionBy("day").orderBy("window_start")
    )
    return (
        window_counts.join(daily_offsets, "day")
        .select(
            "window_start",
            "new_letters",
            (F.col("carried") + intraday_total).alias("depth"),
        )
        .withColumn("alert", F.col("depth") > alert_above)
    )


def _is_field_invalid(field: Field) -> Column:
    value = F.col(field.name)
    is_unknown_symbol = ~value.isin(*field.symbols) if field.symbols else F.lit(False)
    return F.when(value.isNull(), field.required).otherwise(is_unknown_symbol)
