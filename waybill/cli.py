"""CLI for listing and running queries, running the Kafka jobs, and table maintenance."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from waybill.operators.messages import order_format
from waybill.plans.catalog import QUERIES, get_query_options
from waybill.session import build_session
from waybill.sinks.daily import compacted_away
from waybill.sinks.tables import superseded_folders
from waybill.sources.topics import BrokerTopic
from waybill.streaming import broker
from waybill.streaming.warehouse import Warehouse


def seconds(text: str) -> timedelta:
    """Parse a duration in seconds."""
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def schema_files(text: str) -> dict[int, str]:
    """Load Avro schemas from an ``ID=FILE,ID=FILE`` list, keyed by schema ID."""
    pairs = (pair.split("=", 1) for pair in text.split(","))
    return {int(schema_id): Path(file).read_text() for schema_id, file in pairs}


# Query parameters other than the Spark session and the data directory.
QUERY_OPTIONS = {
    "output": (
        str,
        "folder for the job's tables and checkpoints; a stream resumes from it",
    ),
    "every": (
        seconds,
        "keep a stream running, with one micro-batch per this many seconds",
    ),
    "first_day": (date.fromisoformat, "first UTC day to rebuild or to show"),
    "last_day": (date.fromisoformat, "last UTC day to rebuild or to show"),
    "warehouse": (str, "read this warehouse's stored tables and not the raw events"),
    "partitions": (
        int,
        "write no window until this many topic partitions have been heard",
    ),
    "finished": (
        bool,
        "no more input will follow, so write the windows that are still waiting",
    ),
    "schemas": (
        schema_files,
        "the order topic's Avro schemas as ID=FILE,..., oldest first",
    ),
    "subject": (str, "the topic's name in the schema history"),
    "cut": (instant, "models learn from the events before this time"),
    "hours": (int, "hours to forecast from the cut"),
    "stop_at": (instant, "event time at which the restart drill stops its first run"),
}
ORDER_TOPIC = "order-events"
# Default name and message format of each output topic.
TOPICS = {
    "enriched": ("enriched-events", broker.ENRICHED_FORMAT),
    "metrics": ("facility-metrics", broker.METRIC_FORMAT),
    "features": ("ml-features", broker.FEATURE_FORMAT),
    "dead_letters": ("dead-letters", broker.DEAD_LETTER_FORMAT),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_queries(_: argparse.Namespace) -> None:
    lines = []
    for name, query in QUERIES.items():
        lines.append(
            " ".join(
                [
                    name,
                    *(
                        f"[{_option_to_flag(option)}]"
                        for option in get_query_options(name)
                    ),
                ]
            )
        )
        lines.append(f"    {inspect.getdoc(query).splitlines()[0]}")
    print("\n".join(lines))


def _run_query(arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in QUERY_OPTIONS if name in arguments
    }
    if unsupported_flags := [
        _option_to_flag(name)
        for name in options
        if name not in get_query_options(arguments.query)
    ]:
        raise SystemExit(
            f"{arguments.query} does not take {', '.join(unsupported_flags)}"
        )
    result_df = QUERIES[arguments.query](
        build_session(arguments.master), arguments.data, **options
    )
    if arguments.explain:
        result_df.explain("formatted")
    elif arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=40)


def _run_topics(arguments: argparse.Namespace) -> None:
    options = json.loads(arguments.connector.read_text()) if arguments.connector else {}
    orders_topic, *sink_topics = (
        BrokerTopic(arguments.servers, getattr(arguments, role), options)
        for role in ("orders", *TOPICS)
    )
    formats = [order_format(arguments.schemas)]
    for role, (_, default_format) in TOPICS.items():
        schema_id = getattr(arguments, f"{role}_id")
        formats.append(
            default_format
            if schema_id is None
            else default_format.registered_as(schema_id)
        )
    spark = build_session(arguments.master)
    flow = broker.TopicFlow(
        spark, *sink_topics, arguments.checkpoints, arguments.every, *formats
    )
    flow.run(orders_topic.follow(spark))


def _compact(arguments: argparse.Namespace) -> None:
    Warehouse(build_session(arguments.master), arguments.warehouse).compact()


def _list_superseded(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    for list_folders in (superseded_folders, compacted_away):
        for folder in list_folders(spark, arguments.table):
            print(folder)


def _option_to_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waybill", description="Order fulfillment analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one query"
    )
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="QUERY", help="a name from `waybill list`"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    for name, (arg_type, help_text) in QUERY_OPTIONS.items():
        type_kwargs = (
            {"action": "store_true"} if arg_type is bool else {"type": arg_type}
        )
        run_parser.add_argument(
            _option_to_flag(name),
            default=argparse.SUPPRESS,
            help=help_text,
            **type_kwargs,
        )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    output_group.add_argument(
        "--save", metavar="FOLDER", help="write the result as new Parquet instead"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the result's plan instead"
    )

    topics_parser = subparsers.add_parser(
        "topics", parents=[spark_parser], help="run the core jobs on Kafka"
    )
    topics_parser.set_defaults(command=_run_topics)
    topics_parser.add_argument(
        "--servers", required=True, help="bootstrap servers, as host:port"
    )
    topics_parser.add_argument(
        "--checkpoints", required=True, help="folder for offsets and open windows"
    )
    topics_parser.add_argument("--every", type=seconds, help=QUERY_OPTIONS["every"][1])
    topics_parser.add_argument(
        "--connector", type=Path, help="JSON file of options for the connector"
    )
    topics_parser.add_argument(
        "--schemas", type=schema_files, help=QUERY_OPTIONS["schemas"][1]
    )
    topic_kwargs = {"metavar": "TOPIC", "help": "default: %(default)s"}
    topics_parser.add_argument("--orders", default=ORDER_TOPIC, **topic_kwargs)
    for role, (name, default_format) in TOPICS.items():
        topics_parser.add_argument(_option_to_flag(role), default=name, **topic_kwargs)
        help_text = f"the schema id of its values; default: {default_format.schema_id}"
        topics_parser.add_argument(
            _option_to_flag(f"{role}_id"), type=int, metavar="ID", help=help_text
        )

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[spark_parser],
        help="merge the small files of a warehouse's finished days",
    )
    compact_parser.set_defaults(command=_compact)
    compact_parser.add_argument(
        "warehouse", help="folder that holds the warehouse's tables"
    )

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[spark_parser],
        help="list a table's folders that are safe to delete",
    )
    superseded_parser.set_defaults(command=_list_superseded)
    superseded_parser.add_argument(
        "table", help="folder that holds the table's versions or loads"
    )
    return parser
