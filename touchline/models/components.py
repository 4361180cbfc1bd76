"""Connected components by iterative graph contraction.

Each task contracts the components within its own chunk of edges. A node that appears in several chunks links
their local roots, and those links form the much smaller graph of the next pass. Roots are chosen by a hash that
is reseeded on each pass, so even a long chain shrinks by a constant factor every time. No task needs all edges
of a node or of a component. Iteration stops when the remaining edges fit in one task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.sql import exprs
from touchline.runtime import checkpoint, get_max_pool_rows


def connected_components(edges: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """Return the ``component`` of every ``node`` in the edge columns ``a`` and ``b``.

    The component ID is an arbitrary member node. ``near`` lists columns whose values tend to be shared within a
    component; it is a partitioning hint that only reduces the number of passes. ``edges`` should be materialized
    or checkpointed.
    """
    return _label_components(edges, near, pass_no=0)


def index_nodes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode two node columns together, returning the distinct nodes and each column's indices."""
    encoded = pa.concat_arrays(left.chunks + right.chunks).dictionary_encode()
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), 2)


def min_connected_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges between ``src`` and ``dst``."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components(
    edges: DataFrame, locality_cols: Sequence[str], pass_no: int
) -> DataFrame:
    max_rows = get_max_pool_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield _contract_edges(pa.Table.from_batches(buffer))
                buffer = []
        if sum(map(len, buffer)):
            yield _contract_edges(pa.Table.from_batches(buffer))

    sort_cols = [*locality_cols, "a", "b"]
    is_last_pass = edges.count() <= max_rows
    partitioned = (
        edges.coalesce(1)
        if is_last_pass
        else edges.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )
    hashed = partitioned.selectExpr(
        "a", "b", f"xxhash64({pass_no}, a) AS a_lot", f"xxhash64({pass_no}, b) AS b_lot"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_roots = checkpoint(
        hashed.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
    )
    if is_last_pass:
        return local_roots.withColumnRenamed("root", "component")

    parents = local_roots.groupBy("node").agg(*exprs("min(root) AS parent"))
    root_edges = (
        local_roots.join(parents, "node")
        .filter("root != parent")
        .selectExpr("parent AS a", "root AS b")
    )
    root_edges = checkpoint(root_edges.distinct())
    if root_edges.isEmpty():
        return checkpoint(parents.withColumnRenamed("parent", "component"))
    parent_components = _label_components(
        root_edges, (), pass_no + 1
    ).withColumnRenamed("node", "parent")
    labelled = parents.join(parent_components, "parent", "left")
    return checkpoint(
        labelled.selectExpr("node", "coalesce(component, parent) AS component")
    )


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash in its component within ``edges``."""
    nodes, src, dst = index_nodes(edges["a"], edges["b"])
    hashes = np.empty(len(nodes), dtype=np.int64)
    hashes[src], hashes[dst] = edges["a_lot"].to_numpy(), edges["b_lot"].to_numpy()
    hash_order = np.argsort(hashes)
    rank = np.argsort(hash_order)
    root = min_connected_nodes(len(nodes), rank[src], rank[dst])
    return pa.record_batch(
        {"node": nodes.take(hash_order), "root": nodes.take(hash_order[root])}
    )
