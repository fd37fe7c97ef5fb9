"""Tests that streams write rows directly to output partitions without buffering them to sort."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.samples import event, append_to_tables
from waybill.sinks.layout import EVENT_BUCKETS
from waybill.sources.tables import stream_events
from waybill.streaming import core
from waybill.streaming.runtime import finish

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(("own_setting", "begun"), [(None, EVENT_BUCKETS), ("0", 0)])
def test_bucket_writes_start_before_last_row_unless_disabled_in_session(
    spark, tmp_path, output, own_setting, begun
):
    session = spark.newSession()
    if own_setting:
        session.conf.set(MAX_FILE_WRITERS_SETTING, own_setting)
    rows = [event(facility_id=f"F{i}") for i in range(60)] + [event(item_count=0)]
    events = stream_events(
        session, append_to_tables(tmp_path / "data", order_events=rows)
    )
    fail_on_last_row = F.when(
        F.col("item_count") == 0, F.raise_error("order_id")
    ).otherwise("C1")
    with pytest.raises(StreamingQueryException):
        finish(
            core.start_enrichment(
                events.withColumn("customer_id", fail_on_last_row), output
            )
        )
    assert len(list(Path(output).glob("bucket=*"))) == begun
    assert session.conf.get(MAX_FILE_WRITERS_SETTING, None) == own_setting
