"""Tests for warehouse compaction, date range reads and job reruns."""

import shutil
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, records, run_sql, values
from tests.samples import (
    DAYS,
    HOURS,
    event,
    kept,
    append_to_tables,
    stall,
    read_table_rows,
)
from waybill.plans import dashboard, flows
from waybill.plans.catalog import QUERIES
from waybill.sinks.daily import DailyTable, compacted_away
from waybill.sinks.folders import Folder

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (6, 7, 8))


def get_scanned_days(df) -> set[str]:
    return {file.partition("event_day=")[2][:10] for file in df.inputFiles()}


def test_compaction_preserves_rows_and_load_history(spark, output, monkeypatch):
    table = DailyTable(spark, output, "amount int, event_day date")

    def append_load(load_id: str, amount: int, *days: date) -> None:
        values_sql = ", ".join(f"({amount}, DATE '{day}')" for day in days)
        table.append(
            spark.sql(f"FROM VALUES {values_sql} AS rows (amount, event_day) SELECT *"),
            load_id,
        )

    append_load("a", 1, FIRST)
    append_load("b", 2, FIRST, SECOND)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_text", lambda *_: 1 / 0)
        table.compact()
    assert values(table.read(), "amount") == [1, 2, 2]

    table.compact()
    files = set(Path(output).rglob("*"))
    table.compact()
    assert set(Path(output).rglob("*")) == files

    append_load("c", 3, FIRST)
    assert values(table.read(), "amount") == [1, 2, 2, 3]
    table.compact()
    for folder in compacted_away(spark, output):
        shutil.rmtree(folder)
    append_load("a", 99, FIRST)
    assert values(table.read(), "amount") == [1, 2, 2, 3]
    assert values(table.read(["a"]), "amount") == [1]
    report = values(
        table.file_report(), "compacted", "load_count", "files_before", "files_after"
    )
    assert report == [(False, 1, 1, 1), (True, 3, 3, 1)]
    assert len(list(Path(output).rglob("part-*"))) == 2


def test_single_day_read_and_file_report_do_not_list_data_files(
    spark, output, monkeypatch
):
    table = DailyTable(spark, output, "amount int, event_day date")
    assert table.file_report().isEmpty()
    values_sql = f"(1, DATE '{FIRST}'), (2, DATE '{SECOND}')"
    table.append(
        spark.sql(f"FROM VALUES {values_sql} AS rows (amount, event_day) SELECT *"), "a"
    )
    table.compact()

    listed_paths = []
    original_matches = Folder.matches

    def spy_matches(folder: Folder, pattern: str) -> list[str]:
        listed_paths.extend(paths := original_matches(folder, pattern))
        return paths

    monkeypatch.setattr(Folder, "matches", spy_matches)
    monkeypatch.setattr(
        Folder, "sizes", lambda *_: pytest.fail("sized files one by one")
    )
    active_patterns = (
        f"_compacted/event_day={FIRST}/*/part-*",
        f"load=a/event_day={SECOND}/part-*",
    )
    sizes = [
        sum(file.stat().st_size for file in Path(output).glob(pattern))
        for pattern in active_patterns
    ]
    report = values(table.file_report(), "event_day", "files_before", "bytes_after")
    assert report == [(FIRST, 1, sizes[0]), (SECOND, 1, sizes[1])]

    monkeypatch.setattr(
        Folder, "read_text", lambda *_: pytest.fail("opened another day's loads")
    )
    assert values(table.read_days(SECOND, SECOND), "amount") == [2]
    assert not [path for path in listed_paths if "/part-" in path]


def test_compaction_report_matches_stored_partitions(spark, awkward_dir):
    rows_by_day = defaultdict(list)
    for row in kept(read_table_rows(awkward_dir)):
        rows_by_day[row["rowtime"].date()].append(row)
    report = records(flows.warehouse_compaction_job(spark, awkward_dir))
    assert sorted(stats["event_day"] for stats in report) == sorted(rows_by_day)
    for stats in report:
        rows = rows_by_day[stats["event_day"]]
        item_counts = [
            row["item_count"] for row in rows if row["item_count"] is not None
        ]
        assert stats["compacted"] == (stats["event_day"] < max(rows_by_day))
        assert stats["load_count"] == len({row["rowtime"].hour for row in rows})
        assert stats["order_count"] == len({row["order_id"] for row in rows})
        assert (stats["row_count"], stats["item_total"]) == (
            len(rows),
            sum(item_counts),
        )
        assert stats["files_before"] >= stats["load_count"] and stats["bytes_after"] > 0
        assert stats["files_after"] == (
            1 if stats["compacted"] else stats["files_before"]
        )


def test_dashboard_reflects_new_events_and_prunes_partitions(spark, tmp_path, output):
    initial_rows = [
        event(10, order_value=None),
        stall(DAYS),
        event(2 * DAYS),
        event(3 * DAYS),
    ]
    for rows in (
        initial_rows,
        [event(20, order_value=10.0), event(HOURS, order_value=40.0)],
    ):
        data_dir = append_to_tables(tmp_path / "data", order_events=rows)
        dashboard_df = dashboard.warehouse_dashboard_job(spark, data_dir, output)
    assert_same_rows(
        dashboard_df, run_sql(dashboard.WAREHOUSE_DASHBOARD_JOB_SQL, data_dir)
    )
    filtered_df = dashboard.warehouse_dashboard_job(
        spark, data_dir, output, last_day=FIRST
    )
    assert get_scanned_days(filtered_df) == {str(FIRST)}
    assert values(filtered_df, "tile", "label", "tile_value") == [
        ("avg_order_value", "F1", 20),
        ("sla_breaches", "2025-03-06", 0),
        ("state_share", "ORDER_CREATED", 1),
        ("throughput", "F1", 3),
    ]


def test_each_tile_reads_date_range_from_streaming_warehouse(spark, tmp_path, output):
    rows = [event(10), stall(DAYS), event(2 * DAYS, order_value=5.0), event(3 * DAYS)]
    data_dir = append_to_tables(tmp_path / "data", order_events=rows)
    flows.warehouse_sink_job(spark, data_dir, output)
    for tile_query in (
        dashboard.facility_throughput,
        dashboard.sla_breach_trend,
        dashboard.order_state_distribution,
        dashboard.avg_order_value,
    ):
        warehouse_df = tile_query(spark, "no raw events", output, SECOND, THIRD)
        assert get_scanned_days(warehouse_df) == {str(SECOND), str(THIRD)}
        assert_same_rows(warehouse_df, tile_query(spark, data_dir, None, SECOND, THIRD))


def test_reach_table_adds_and_overwrites_day_partitions(spark, tmp_path, output):
    initial_dir = append_to_tables(
        tmp_path / "early", order_events=[event(0), event(DAYS)]
    )
    update_dir = append_to_tables(
        tmp_path / "late",
        order_events=[event(DAYS, order_id=order_id) for order_id in "AB"],
    )
    for data_dir in (initial_dir, update_dir):
        reach_df = dashboard.distinct_reach_rollup(spark, data_dir, output)
    totals_df = reach_df.filter("rollup_level IN ('day', 'all')")
    assert values(totals_df, "event_day", "approx_orders") == [
        (None, 3),
        (FIRST, 1),
        (SECOND, 2),
    ]


@pytest.mark.parametrize(
    "name", ["contract_check", "order_event_publish", "keyed_bucket_layout"]
)
def test_rerun_overwrites_previous_output(spark, tmp_path, side_by_side, name):
    def check(name):
        for seconds in (0, HOURS):
            rows = [event(seconds), event(seconds, region=None)]
            data_dir = append_to_tables(tmp_path / name / "data", order_events=rows)
            result_df = QUERIES[name](spark, data_dir, str(tmp_path / name / "output"))
        assert_same_rows(result_df, QUERIES[name](spark, data_dir))

    side_by_side(check)
