"""Connected components for arbitrarily large graphs with 64-bit integer node ids.

Each iteration points every node to its smallest neighbour, applies pointer jumping, and updates the
endpoints of the remaining edges (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
Connected Components", 2019). The edge count never grows, and the number of iterations is
logarithmic in graph size, or O(log^2 n) in the worst case. Between iterations, each task also
contracts the edges in its own partition.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from wattline.llm.salting import explode_salts, salt, salt_bitmask
from wattline.sources.folders import materialize, create_scratch_folder

EDGE_SCHEMA = "node bigint, parent bigint"

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `root` (smallest node in the component) for each non-root `node`.

    Each row of `edges` connects a `node` to a smaller `parent`. An iteration's tables are deleted
    once the next one's are materialized, so storage does not grow with the number of iterations.
    """
    folder = None
    while True:
        previous_folder = folder
        folder = create_scratch_folder(edges.sparkSession, "components")
        edges = materialize(
            edges.distinct().mapInArrow(_contract_partition, EDGE_SCHEMA),
            "links",
            folder,
        )
        if previous_folder:
            previous_folder.remove()
        unconverged = materialize(_find_unconverged_nodes(edges), "unsettled", folder)
        if unconverged.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        edges = _compress_paths(edges, unconverged)


def contract_to_stars(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, preserving connectivity. Each array has shape (2, n_edges)."""
    buffer, n_buffered = [], 0
    for edges in edge_batches:
        if edges.size:
            buffer.append(edges)
            n_buffered += edges.shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node to the smallest node reachable through `edges`."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another edge, with their smallest parent as `least`."""
    as_child = edges.select(col("node").alias("end"), col("parent").alias("least"))
    as_parent = edges.select(col("parent").alias("end"), salt("node"))
    endpoints = as_child.unionByName(as_parent, allowMissingColumns=True)
    nodes = endpoints.groupBy("end").agg(
        F.min("least").alias("least"), count("*").alias("degree"), salt_bitmask()
    )
    return nodes.filter(col("least").isNotNull() & (col("degree") > 1)).drop("degree")


def _compress_paths(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Run one iteration. Avoid broadcast joins, as both sides are far larger in memory than on disk."""
    node_lookup = unconverged.select(
        col("end").alias("node"), col("least").alias("above_node")
    )
    parent_lookup = explode_salts(unconverged).withColumnsRenamed(
        {"end": "parent", "least": "above_parent"}
    )
    joined = (
        edges.join(node_lookup.hint("merge"), "node", "left")
        .select("*", salt("node"))
        .join(parent_lookup.hint("merge"), ["parent", "salt"], "left")
    )
    has_smaller_parent = col("above_node") != col("parent")
    src = when(has_smaller_parent, col("above_node")).otherwise(col("node"))
    dst = coalesce("above_parent", "parent")
    return joined.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
