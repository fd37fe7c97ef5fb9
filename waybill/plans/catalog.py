"""The ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.plans import (
    dashboard,
    enrichment,
    features,
    feed,
    flows,
    fulfillment,
    ingest,
    lateness,
    metrics,
    order_streams,
    orders,
    predictions,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    enrichment,
    metrics,
    features,
    flows,
    lateness,
    dashboard,
    feed,
    orders,
    fulfillment,
    order_streams,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: member
    for subject in QUERY_MODULES
    for name, member in vars(subject).items()
    if inspect.isfunction(member)
    and member.__module__ == subject.__name__
    and name[0] != "_"
}


def get_query_options(name: str) -> list[str]:
    """The parameters that the query takes beyond the session and the data folder."""
    return list(inspect.signature(QUERIES[name]).parameters)[2:]


def get_reference_sql(name: str) -> str | None:
    """The SQL that states what the query returns, if there is any."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
