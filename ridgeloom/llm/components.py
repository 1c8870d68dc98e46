"""Distributed connected components of an edge table, and the in-memory union-find that tasks run on local edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeloom.llm.groups import join_groups, materialize
from ridgeloom.runtime import memory_budget

EDGE_SCHEMA = "id bigint, other bigint"
# Memory used by one edge in a task's union-find.
BYTES_PER_EDGE = 128


def local_connected_components(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of the given edges and the smallest node id in each node's component."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def spanning_links(
    row_ids: np.ndarray, column_ids: np.ndarray, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Return at most one edge per id, preserving the connected components of the `adjacency` matrix."""
    rows, columns = np.nonzero(adjacency)
    nodes, roots = local_connected_components(row_ids[rows], column_ids[columns])
    return pa.record_batch(
        {"id": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        edges = pa.Table.from_batches(all_batches)
        nodes, roots = local_connected_components(
            edges["id"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"id": nodes, "component": roots})


def _components(edges_df: DataFrame, level: int) -> DataFrame:
    if edges_df.count() * BYTES_PER_EDGE <= memory_budget(edges_df.sparkSession):
        return materialize(
            edges_df.coalesce(1).mapInArrow(
                _resolve_components_locally, "id bigint, component bigint"
            ),
            "components",
        )

    def random_priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(level)).alias("draw"),
            F.col(node_col).alias("node"),
        )

    by_node = edges_df.union(edges_df.select("other", "id")).groupBy("id")
    hub = F.least(random_priority("id"), F.min(random_priority("other")))["node"]
    node_hubs_df = materialize(
        by_node.agg(hub.alias("hub"), F.count("*").alias("degree")), "hubs"
    )
    stars_df = materialize(
        node_hubs_df.groupBy("hub").agg(
            F.min("id").alias("star"), F.count("*").alias("members")
        ),
        "stars",
    )
    joined_df = join_groups(node_hubs_df, stars_df, "hub", "id").select(
        "id", "star", F.col("degree").alias("members")
    )
    node_stars_df = materialize(joined_df, "stars")
    for _ in edges_df.columns:
        edges_df = join_groups(edges_df, node_stars_df, "id", "other").selectExpr(
            "other AS id", "star AS other"
        )
    contracted_df = edges_df.filter("id != other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    star_components_df = _components(
        materialize(contracted_df.distinct(), "links"), level + 1
    ).withColumnRenamed("id", "star")
    resolved_df = stars_df.join(star_components_df, "star", "left").withColumn(
        "component", F.coalesce("component", "star")
    )
    return materialize(
        join_groups(
            node_hubs_df, materialize(resolved_df, "stars"), "hub", "id"
        ).select("id", "component"),
        "components",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a materialized `id, component` table for all nodes of the `id, other` edges.

    Each component is labelled with its smallest id. At each level, every node joins the star of the neighbour (or
    itself) with the lowest random priority, and the stars are contracted. This removes a constant fraction of the
    nodes, so even a long chain needs few levels. Once the remaining edges fit the memory budget, a single task
    resolves them. No data is collected to the driver.
    """
    return _components(materialize(edges_df.select("id", "other"), "links"), 0)
