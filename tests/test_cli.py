"""Tests for the command-line interface."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.comparing import values
from waybill import cli
from waybill.operators.messages import ORDER_EVENT_FORMAT
from waybill.plans.catalog import QUERIES, get_query_options
from waybill.schema import EVENT_COLUMNS, names
from waybill.sources.topics import BrokerTopic
from waybill.streaming.broker import TopicFlow


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_query(capsys):
    cli.main(["list"])
    headings = capsys.readouterr().out.splitlines()[::2]
    assert [heading.split()[0] for heading in headings] == list(QUERIES)


def test_every_query_option_has_a_flag():
    assert {option for name in QUERIES for option in get_query_options(name)} == set(
        cli.QUERY_OPTIONS
    )


def test_run_prints_the_result(small_dir, capsys):
    cli.main(["run", "order_state_distribution", "--data", small_dir])
    assert "DELIVERED" in capsys.readouterr().out


def test_run_forwards_options_and_saves_the_result(spark, small_dir, tmp_path, output):
    save_path = str(tmp_path / "saved")
    options = ["--output", output, "--first-day", "2025-03-09", "--save", save_path]
    cli.main(["run", "facility_metrics_backfill", "--data", small_dir, *options])
    days = values(spark.read.parquet(output), "event_day")
    assert set(days) == {date(2025, 3, 9)}
    assert spark.read.parquet(save_path).count() == len(days)


def test_run_rejects_unsupported_query_option(small_dir):
    with pytest.raises(SystemExit, match="tier_mix does not take --every"):
        cli.main(["run", "tier_mix", "--data", small_dir, "--every", "5"])


def test_topics_accepts_schemas_and_ids_at_runtime(tmp_path, monkeypatch):
    flows, schema_path = [], tmp_path / "order.avsc"
    schema_path.write_text(json.dumps(ORDER_EVENT_FORMAT.avro_schema()))
    monkeypatch.setattr(BrokerTopic, "follow", lambda topic, spark: None)
    monkeypatch.setattr(TopicFlow, "run", lambda flow, messages: flows.append(flow))
    options = [
        "--schemas",
        f"17={schema_path}",
        "--enriched-id",
        "31",
        "--dead-letters",
        "refused",
    ]
    cli.main(
        ["topics", "--servers", "broker:9092", "--checkpoints", str(tmp_path), *options]
    )
    (flow,) = flows
    assert (flow.order_format.schema_id, flow.enriched_format.schema_id) == (17, 31)
    assert names(flow.order_format.fields) == EVENT_COLUMNS
    assert flow.dead_letters.name == "refused"


def test_superseded_lists_directories_without_deleting_them(tmp_path, capsys):
    for version in (8, 9, 10):
        (tmp_path / f"version={version}").mkdir()
    cli.main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [f"{tmp_path}/version=8"]
    assert len(list(tmp_path.iterdir())) == 3


def test_timestamp_without_offset_defaults_to_utc():
    assert cli.instant("2025-03-08") == datetime(2025, 3, 8, tzinfo=UTC)
