"""Connected components of graphs represented as edge lists with bigint node columns `a` and `b`."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wardlake.operators.joins import lookup_join
from wardlake.scratch import materialize

# A single task needs about 100 MB and one second to process this many edges.
MAX_EDGES_IN_A_TASK = 500_000


def _merge_into_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a representative: the node with the lowest sort key among itself and its neighbours."""
    node_pairs = array(
        *[
            struct(col(x).alias("node"), col(y).alias("near"))
            for x in "ab"
            for y in "ab"
        ]
    )
    # ID order collapses a star centred on its smallest node in one iteration; hash order shrinks chains geometrically.
    sort_key = xxhash64("near", lit(iteration)) if iteration % 2 else col("near")
    return (
        edges.select(inline(node_pairs))
        .groupBy("node")
        .agg(min_by("near", sort_key).alias("component"))
    )


def _contract_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their representatives in `merged`, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        mapping = merged.select(
            col("node").alias(endpoint), col("component").alias(f"new_{endpoint}")
        )
        relabelled = lookup_join(
            relabelled, mapping, endpoint, row_id=other_endpoint, sample_from=edges
        )
    canonical_edges = relabelled.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    )
    return canonical_edges.filter(col("a") != col("b")).distinct()


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings by applying `earlier`, then `later` where it has a match."""
    lookup = later.select(
        col("node").alias("component"), col("component").alias("_final")
    )
    joined = lookup_join(earlier, lookup, "component", "left", row_id="node")
    return joined.select("node", coalesce("_final", "component").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the edge list, with `component` set to the ID of one node in its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration merges nodes into neighbours and
    drops the resulting self-loops. It takes a logarithmic number of progressively cheaper iterations, and no component
    has to fit in a single task.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_merge_into_neighbours(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    return reduce(_compose_mappings, reversed(mappings))


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in the edge list, with `component` set to the smallest node ID in its component.

    The graph is contracted as in `connected_components` until at most `MAX_EDGES_IN_A_TASK` edges remain.
    A single task then processes the remainder, which avoids a long tail of nearly empty iterations.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while edges.count() > MAX_EDGES_IN_A_TASK:
        mappings.append(materialize(_merge_into_neighbours(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    last_mapping = materialize(
        connected_components_per_group(edges.withColumn("graph", lit(0)), "graph").drop(
            "graph"
        )
    )
    if not mappings:
        return last_mapping
    components = materialize(
        reduce(_compose_mappings, reversed(mappings), last_mapping)
    )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = lookup_join(components, min_nodes, "component", row_id="node")
    return materialize(joined.select("node", col("smallest").alias("component")))


def connected_components_per_group(edges: DataFrame, group_col: str) -> DataFrame:
    """Compute the components of independent graphs, one per bigint `group_col` value, in a single shuffle.

    Returns `group_col`, `node` and `component` (the component's smallest node ID). Each task holds one batch plus one
    group in memory, so the number of edges per group must be bounded; otherwise use `connected_components`.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def label_components(edge_array: np.ndarray) -> pa.RecordBatch:
            groups, group_codes = np.unique(edge_array[0], return_inverse=True)
            node_ids, node_codes = np.unique(
                edge_array[1:].ravel(), return_inverse=True
            )
            node_keys, endpoints = np.unique(
                np.tile(group_codes, 2) * len(node_ids) + node_codes,
                return_inverse=True,
            )
            a, b = endpoints.reshape(2, -1)
            root = np.arange(len(node_keys))
            while not np.array_equal(root[a], root[b]):
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while not np.array_equal(root, root[root]):
                    root = root[root]
            group_idx, node_idx = np.divmod(node_keys, len(node_ids))
            return pa.record_batch(
                [groups[group_idx], node_ids[node_idx], node_ids[node_idx[root]]],
                [group_col, "node", "component"],
            )

        pending = np.empty((3, 0), dtype=np.int64)
        for batch in batches:
            pending = np.hstack(
                [pending, np.vstack([column.to_numpy() for column in batch.columns])]
            )
            last_group_start = np.searchsorted(pending[0], pending[0, -1])
            if last_group_start:
                yield label_components(pending[:, :last_group_start])
                pending = pending[:, last_group_start:]
        if pending.size:
            yield label_components(pending)

    grouped = edges.select(
        *[col(column).cast("long") for column in (group_col, "a", "b")]
    )
    grouped = grouped.repartition(group_col).sortWithinPartitions(group_col)
    return grouped.mapInArrow(
        label_batches, f"{group_col} long, node long, component long"
    )
