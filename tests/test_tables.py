"""Tests for exactly-once table writes, backfills, corrections and the warehouse."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows, run_sql, values
from tests.samples import (
    DAYS,
    HOURS,
    timestamp_at,
    epoch_ms,
    event,
    create_df,
    append_to_tables,
    read_table_rows,
)
from waybill.batch.backfill import FeatureHistory, MetricsHistory
from waybill.batch.corrections import CorrectedMetrics
from waybill.batch.intake import read_valid_events
from waybill.operators.enrich import enrich
from waybill.operators.features import (
    compute_metrics_and_features,
    compute_rolling_features,
)
from waybill.operators.metrics import facility_metrics
from waybill.plans.features import ML_FEATURES_BACKFILL_SQL, ml_features_backfill
from waybill.plans.flows import dead_letter_replay
from waybill.plans.ingest import contract_check
from waybill.schema import RECORD_ID
from waybill.session import new_run_path, shared_folder
from waybill.sinks.folders import Folder
from waybill.sinks.reports import read_reports, write_report
from waybill.sinks.tables import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    superseded_folders,
)
from waybill.streaming.warehouse import ENRICHED_EVENTS, Warehouse

SCHEMA = "part int, amount bigint"


def create_amounts_df(spark, *rows: tuple[int, int]) -> DataFrame:
    values_sql = ", ".join(f"({part}, {amount}L)" for part, amount in rows)
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS amounts (part, amount)")


def test_append_is_idempotent_per_load_id(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    for load_id, amount in (("a", 1), ("b", 2), ("a", 3)):
        table.append(create_amounts_df(spark, (0, amount)), load_id)
    assert values(table.read(), "amount") == [1, 2]
    assert values(spark.read.parquet(output), "amount") == [1, 2]


def test_failed_write_leaves_no_partial_output(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    failing_df = spark.range(1).select(
        F.lit(0).alias("part"),
        F.raise_error("out of disk").cast("bigint").alias("amount"),
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, "a")
    assert list(Path(output).iterdir()) == []


def test_second_writer_cannot_overwrite_existing_file(spark, output):
    folder = Folder(spark, output)
    folder.write_text("note", "first")
    with pytest.raises(OSError, match="another writer"):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "first"


def test_snapshot_table_expires_only_versions_from_current_run(spark, output):
    SnapshotTable(spark, output, SCHEMA).write(
        create_amounts_df(spark, (0, 0)), version=0
    )
    table = SnapshotTable(spark, output, SCHEMA)
    for version, amount in ((1, 1), (2, 2), (3, 3), (3, 99)):
        table.write(create_amounts_df(spark, (0, amount)), version)
    assert sorted(table.folder.values_of("version")) == ["0", "2", "3"]
    assert values(table.read(), "amount") == [3]
    assert values(table.read(before=3), "amount") == [2]


def test_merge_rewrites_only_affected_partitions(spark, output):
    table = MergeTable(spark, output, SCHEMA, partition_by="part")
    table.merge(
        create_amounts_df(spark, (1, 10), (2, 20), (3, 30)),
        DataFrame.unionByName,
        version=0,
    )
    for _ in range(2):
        table.merge(create_amounts_df(spark, (2, 21)), DataFrame.unionByName, version=1)
    table.replace(create_amounts_df(spark, (4, 40)), emptying=["3"])
    assert table.partitions() == {"1": 0, "2": 1, "3": 2, "4": 2}
    assert values(table.read(), "amount") == [10, 20, 21, 40]


def test_load_ids_are_retained_after_their_rows_are_overwritten(spark, output):
    table = MergeTable(spark, output, SCHEMA, partition_by="part")
    for amount, load_id in enumerate("abcd"):
        table.replace(create_amounts_df(spark, (1, amount)), loads=[load_id])
    assert table.loads() == set("abcd")
    assert len(list(Path(output).glob("*/part=1"))) == 2


def test_superseded_folders_exclude_current_rows_and_load_ids(spark, output):
    for version, rows in enumerate([[(1, 10), (2, 20)], [(2, 21)], [(2, 22)]]):
        changes = create_amounts_df(spark, *rows)
        MergeTable(spark, f"{output}/merged", SCHEMA, "part").replace(
            changes, loads=[str(version)]
        )
        SnapshotTable(spark, f"{output}/whole", SCHEMA).write(changes, version)
    assert superseded_folders(spark, f"{output}/merged") == [
        f"{output}/merged/version=0/part=2"
    ]
    assert superseded_folders(spark, f"{output}/whole") == [f"{output}/whole/version=0"]


def test_reports_are_returned_in_run_order(spark, output):
    for late_count in (3, None):
        write_report(spark, output, {"late_rows": late_count})
    assert read_reports(spark, output) == [{"late_rows": 3}, {"late_rows": None}]


def test_run_path_is_under_configured_checkpoint_dir(spark):
    assert new_run_path(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_metrics_backfill_overwrites_only_requested_days(spark, output):
    table = MetricsHistory(spark, output)
    times = [0, DAYS - 0.001, DAYS, 2 * DAYS]
    table.backfill(enrich(create_df(spark, map(event, times))))
    doubled_df = enrich(create_df(spark, map(event, times * 2)))
    for _ in range(2):
        table.backfill(
            doubled_df, first_day=date(2025, 3, 7), last_day=date(2025, 3, 7)
        )
    assert values(table.read(), "total_orders", by="window_start") == [1, 1, 2, 1]


def test_feature_backfill_preserves_previous_day(spark, output):
    rows = [event(HOURS), event(DAYS - 60), event(DAYS + 60)]
    table = FeatureHistory(spark, output)
    all_events = enrich(create_df(spark, rows))
    table.backfill(all_events)
    table.backfill(enrich(create_df(spark, rows[2:])))
    assert_same_rows(table.read(), compute_rolling_features(all_events))


def test_feature_backfill_refreshes_windows_spanning_midnight(spark, output):
    table = FeatureHistory(spark, output)
    expired_rows = [event(-HOURS), event(-60), event(DAYS + 60)]
    table.backfill(enrich(create_df(spark, [*expired_rows, event(60)])))
    for day_rows in ([event(60), event(120), event(DAYS - 1)], [event(HOURS)]):
        table.backfill(enrich(create_df(spark, day_rows)))
        assert_same_rows(
            table.read(),
            compute_rolling_features(create_df(spark, expired_rows + day_rows)),
        )


def test_incremental_feature_backfill_matches_full_backfill(spark, awkward_dir, output):
    ml_features_backfill(spark, awkward_dir, output, first_day=date(2025, 3, 7))
    actual = ml_features_backfill(spark, awkward_dir, output, last_day=date(2025, 3, 6))
    expected = run_sql(ML_FEATURES_BACKFILL_SQL, awkward_dir)
    assert_same_rows(actual, expected)
    assert_same_rows(ml_features_backfill(spark, awkward_dir, output), expected)


def test_shared_aggregation_matches_separate_metrics_and_features(spark, awkward_dir):
    enriched = enrich(create_df(spark, read_table_rows(awkward_dir)))
    metrics, features = compute_metrics_and_features(enriched)
    assert_same_rows(metrics, facility_metrics(enriched).toArrow())
    assert_same_rows(features, compute_rolling_features(enriched).toArrow())


def test_corrections_are_order_independent_and_idempotent(spark, output):
    event_time_ms = epoch_ms(timestamp_at(10))
    on_time = event(11, event_timestamp=event_time_ms, order_value=10.0)
    late = event(2 * DAYS, event_timestamp=event_time_ms, order_value=30.0)
    for rows in ([late], [on_time, late], [on_time]):
        CorrectedMetrics(spark, output).load(enrich(create_df(spark, rows), RECORD_ID))
    columns = (
        "window_start",
        "total_orders",
        "avg_order_value",
        "load_count",
        "last_load_day",
    )
    corrected = CorrectedMetrics(spark, output).read()
    assert values(corrected, *columns) == [
        (timestamp_at(0), 2, 20.0, 2, date(2025, 3, 8))
    ]


@pytest.mark.parametrize(
    "loads",
    [
        pytest.param([[0, 1, 2], [1, 2, 3, 3]], id="overlapping"),
        pytest.param([[0, 3, 3], [1, 2]], id="interleaved"),
        pytest.param([[0, 1, 2, 3], [3, 3], [3]], id="further-copy"),
    ],
)
def test_corrected_metrics_are_independent_of_load_boundaries(
    spark, tmp_path, side_by_side, loads
):
    rows = [event(10 + i, order_value=10.0 * i) for i in range(4)]

    def check(loads):
        path = str(tmp_path / "".join(map(str, loads[0])))
        for row_indices in loads:
            events = create_df(spark, [rows[i] for i in row_indices])
            CorrectedMetrics(spark, path).load(enrich(events, RECORD_ID))
        corrected = CorrectedMetrics(spark, path).read()
        assert values(corrected, "total_orders", "avg_order_value", "load_count") == [
            (5, 18.0, 1)
        ]

    side_by_side(check)


def test_correction_can_be_retried_after_failure_before_commit(
    spark, output, monkeypatch
):
    events = enrich(create_df(spark, [event(10), event(20)]), RECORD_ID)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergeTable, "replace", lambda *_, **__: 1 / 0)
        CorrectedMetrics(spark, output).load(events)
    CorrectedMetrics(spark, output).load(events)
    assert values(CorrectedMetrics(spark, output).read(), "total_orders") == [2]


def test_valid_and_rejected_counts_sum_to_input_count(spark, awkward_dir, output):
    rejected_count = contract_check(spark, awkward_dir, output).count()
    tiers = values(read_valid_events(spark, output), "priority_tier")
    assert len(tiers) + rejected_count == len(read_table_rows(awkward_dir))
    assert set(tiers) == {"STANDARD", "EXPRESS", "PRIORITY"}


def test_warehouse_table_allows_new_columns_but_rejects_type_changes(spark, output):
    warehouse = Warehouse(spark, output)
    df = spark.sql("SELECT 1 AS items, DATE '2025-03-06' AS event_day")
    warehouse.create_table("orders", df.schema).append(df, 0)
    evolved_df = df.withColumn("tier", F.lit("EXPRESS"))
    warehouse.create_table("orders", evolved_df.schema).append(evolved_df, 1)
    assert values(warehouse.read("orders"), "items", "tier") == [
        (1, None),
        (1, "EXPRESS"),
    ]
    with pytest.raises(ValueError, match="orders.items"):
        warehouse.create_table("orders", StructType.fromDDL("items string"))


def test_repaired_dead_letters_are_replayed_once_and_others_stay_queued(
    spark, tmp_path, output
):
    repairable = event(order_id="repairable", region=None)
    rows = [
        event(order_id="sound"),
        repairable,
        repairable,
        event(order_id="unlisted", facility_id="F9", region=None),
        event(order_id="nameless", customer_id=None),
    ]
    facility_rows = [
        {"facility_id": "F1", "facility_type": "DARK_KITCHEN", "region": "east"}
    ]
    data_dir = append_to_tables(
        tmp_path / "data", order_events=rows, facilities=facility_rows
    )
    warehouse = Warehouse(spark, output)
    for expected_replayed in (["repairable"], []):
        dead_letters = dead_letter_replay(spark, data_dir, output)
        assert (
            values(dead_letters.filter("status = 'replayed'"), "order_id")
            == expected_replayed
        )
        assert values(warehouse.dead_letters.read(), "order_id") == [
            "nameless",
            "unlisted",
        ]
        assert values(
            warehouse.read(ENRICHED_EVENTS), "order_id", "facility_type", "region"
        ) == [
            ("repairable", "WAREHOUSE", "east"),
            ("sound", "WAREHOUSE", "north"),
        ]
