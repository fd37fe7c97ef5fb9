"""Test that the warehouse load writes a multi-day backlog without sorting by day."""

from datetime import date

from tests.comparing import values
from tests.samples import DAYS, event, append_to_tables
from waybill.operators.enrich import enrich
from waybill.sinks.daily import DailyTable
from waybill.sources.tables import stream_events
from waybill.streaming.runtime import finish
from waybill.streaming.warehouse import Warehouse


def test_load_uses_concurrent_writers_for_day_partitions(
    spark, tmp_path, output, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_append = DailyTable.append
    writer_limits = []

    def spy_append(table, df, load_id):
        writer_limits.append(int(df.sparkSession.conf.get(conf_key)))
        original_append(table, df, load_id)

    monkeypatch.setattr(DailyTable, "append", spy_append)
    data_dir = append_to_tables(
        tmp_path / "data", order_events=[event(day * DAYS) for day in range(14)]
    )
    warehouse = Warehouse(session, output)
    finish(warehouse.start_event_load(enrich(stream_events(session, data_dir))))
    assert min(writer_limits) > 14
    assert values(warehouse.events(), "event_day") == [
        date(2025, 3, day) for day in range(6, 20)
    ]
    assert session.conf.get(conf_key, None) is None
