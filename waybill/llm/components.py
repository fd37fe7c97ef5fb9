"""Connected components of a graph, by repeated contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import salted_lookup
from waybill.session import checkpoint_dataframe

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``: the smallest reachable node.

    ``edges`` has the long columns ``one`` and ``other``; self-loops are ignored. Each iteration
    merges nodes that select the same neighbour, which shrinks any graph, including long chains, by
    a constant factor. Once at most ``max_local_edges`` edges remain, a single task computes their
    components in memory. Every iteration is checkpointed.
    """
    edges = checkpoint_dataframe(
        edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )
    num_edges = edges.count()
    if num_edges <= max_local_edges:
        return edges.repartition(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )

    node_mapping = checkpoint_dataframe(_merge_neighbours(edges, seed=num_edges))
    for src, dst in (("one", "other"), ("other", "one")):
        edges = salted_lookup(
            edges, node_mapping.withColumnRenamed("node", src), src, [dst]
        )
        edges = edges.select(F.col("merged").alias(src), dst).distinct()
    components = connected_components(edges, max_local_edges).withColumnRenamed(
        "node", "merged"
    )
    return salted_lookup(node_mapping, components, "merged", ["node"]).select(
        "node", F.coalesce("component", "merged").alias("component")
    )


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``merged`` node that it is contracted into.

    Each node selects the node with the lowest hash among itself and its neighbours. Nodes with the
    same selection are connected through it, and are merged into the smallest of them.
    """
    endpoints = F.array("one", "other")
    neighbours = edges.select(
        F.explode(endpoints).alias("node"), endpoints.alias("ends")
    ).select("node", F.explode("ends").alias("pick"))
    selections = checkpoint_dataframe(
        neighbours.groupBy("node").agg(
            F.min_by("pick", F.xxhash64(F.lit(seed), "pick")).alias("pick")
        )
    )
    representatives = selections.groupBy("pick").agg(F.min("node").alias("merged"))
    return salted_lookup(selections, representatives, "pick", ["node"]).select(
        "node", "merged"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.stack([batch["one"], batch["other"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
