"""Price matrices and pairwise node correlations for load zones.

A node may belong to many zones, and the hub belongs to all of them.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from wattline import schemas
from wattline.functions.numeric import pieces
from wattline.models.dependence import pairwise_correlations
from wattline.operators.partitioning import spread, whole, join_summary
from wattline.operators.series import Series, apply_per_series
from wattline.sources.folders import materialize

# Salt buckets used to distribute the join fan-out of nodes that belong to many zones.
_NUM_SALT_BUCKETS = 128

# Approximate number of nodes per tile when computing correlations.
TILE_NODES = 64

_CORRELATION_SCHEMA = schemas.struct(
    node_a=schemas.TEXT, node_b=schemas.TEXT, n=schemas.LONG, correlation=schemas.DOUBLE
)


def zone_members(zone_nodes: DataFrame) -> DataFrame:
    """Return the distinct (zone, node) pairs."""
    return zone_nodes.select("zone_id", "node_id").distinct()


def join_zone_members(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Join each price row to every zone its node belongs to.

    The join output is skewed although neither input is, so adaptive query execution cannot detect
    it. Salting distributes the hub's fan-out across tasks. The merge hint is needed because the
    planner's size estimate ignores the salt explosion, so it would broadcast the salted members.
    """
    salted_members = members.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_prices = prices.withColumn("salt", pmod(F.hash("ts"), _NUM_SALT_BUCKETS))
    return salted_prices.join(salted_members.hint("merge"), ["node_id", "salt"]).drop(
        "salt"
    )


def zone_matrix(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Pivot a single market to one row per zone and hour, with a price array ordered by node ID."""
    zone_window = Window.partitionBy("zone_id").orderBy("node_id")
    n_nodes = count("*").over(whole(zone_window)).cast("int")
    indexed_members = members.withColumns(
        {"place": row_number().over(zone_window), "width": n_nodes}
    )
    sparse_rows = (
        join_zone_members(prices, indexed_members)
        .groupBy("zone_id", "ts", "width")
        .agg(
            sort_array(collect_list(struct("place", "pml"))).alias("cells"),
            count("pml").cast("int").alias("n_priced"),
        )
    )
    # Densify the array by inserting a null for each node missing since the previous cell.
    densify_sql = """
        flatten(transform(cells, (cell, i) -> array_append(
            array_repeat(double(NULL), cell.place - 1 - coalesce(get(cells, i - 1).place, 0)),
            cell.pml
        ))) || array_repeat(double(NULL), width - element_at(cells, -1).place)
    """
    return sparse_rows.select(
        "zone_id", "ts", expr(densify_sql).alias("prices"), "n_priced"
    )


def zone_correlations(
    prices: DataFrame, members: DataFrame, nodes_per_tile: int = TILE_NODES
) -> DataFrame:
    """Compute the Pearson correlation of each node pair in a zone over their shared hours.

    To avoid generating a row per pair and hour, each zone is split into tiles of nodes. A task
    computes the correlation matrix for a pair of tiles, so task size is independent of zone size.
    """
    tile_counts = members.groupBy("zone_id").agg(
        pieces(count("*"), nodes_per_tile).alias("n_tiles")
    )
    tiled_members = members.join(tile_counts, "zone_id").withColumn(
        "tile", pmod(F.hash("node_id"), "n_tiles")
    )
    tile_prices = (
        join_zone_members(prices.where(col("pml").isNotNull()), tiled_members)
        .withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .select(
            "zone_id",
            least("tile", "other").alias("first_tile"),
            greatest("tile", "other").alias("second_tile"),
            "tile",
            "node_id",
            "ts",
            "pml",
        )
    )
    keys = ("zone_id", "first_tile", "second_tile")
    pairs = apply_per_series(
        spread(tile_prices, keys), keys, _correlate_tiles, _CORRELATION_SCHEMA
    )
    pairs = materialize(
        pairs.select("zone_id", *_CORRELATION_SCHEMA.names), "node-correlations"
    )
    zone_stats = pairs.groupBy("zone_id").agg(
        F.min("correlation").alias("zone_min"), avg("correlation").alias("zone_mean")
    )
    return join_summary(pairs, zone_stats, ["zone_id"])


def _correlate_tiles(cells: Series) -> Series:
    node_index, nodes = pd.factorize(cells["node_id"], sort=True)
    hour_index, hours = pd.factorize(cells["ts"])
    matrix = np.full((len(nodes), len(hours)), np.nan)
    matrix[node_index, hour_index] = cells["pml"]
    tiles = np.zeros(len(nodes), int)
    tiles[node_index] = cells["tile"]

    shared_hours, correlations = pairwise_correlations(matrix)
    pair_mask = (tiles[:, None] != tiles) | (
        cells["first_tile"] == cells["second_tile"]
    )
    index_a, index_b = np.triu(pair_mask & (shared_hours > 0), k=1).nonzero()
    return {
        "node_a": nodes[index_a],
        "node_b": nodes[index_b],
        "n": shared_hours[index_a, index_b],
        "correlation": correlations[index_a, index_b],
    }
