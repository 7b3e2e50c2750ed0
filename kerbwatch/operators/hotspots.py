"""Aggregate bottlenecks on a spatial grid and cluster adjacent hotspot cells into zones."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import is_valid_coordinate
from kerbwatch.operators.congestion import PAST_FIRST_STOP_FILTER, bottleneck_count_aggs
from kerbwatch.scale.joins import join_null_safe
from kerbwatch.scale.scratch import stage

CELLS_PER_DEGREE = 200

# Tile side length, in cells, for each zone merge pass. The last size covers the globe.
_TILE_SIZES = (256, 4096, 131_072)
_GRID_WIDTH = _TILE_SIZES[-1]
_ROW_SHIFT = 90 * CELLS_PER_DEGREE
_COL_SHIFT = 180 * CELLS_PER_DEGREE


def build_heatmap(scored_pings: DataFrame) -> DataFrame:
    """Count pings and bottlenecks across all routes for each grid cell with a bottleneck."""
    bottleneck_route_id = F.expr(
        "IF(is_congestion_bottleneck AND route_id != '', route_id, NULL)"
    )
    return (
        scored_pings.where(PAST_FIRST_STOP_FILTER)
        .where(is_valid_coordinate("vehicle_lat", "vehicle_lon"))
        .groupBy(
            F.floor(F.col("vehicle_lat") * CELLS_PER_DEGREE)
            .cast("int")
            .alias("cell_row"),
            F.floor(F.col("vehicle_lon") * CELLS_PER_DEGREE)
            .cast("int")
            .alias("cell_col"),
        )
        .agg(
            *bottleneck_count_aggs(
                "total_pings", "bottleneck_pings", "bottleneck_rate_percentage"
            ),
            F.count_distinct(bottleneck_route_id).alias("route_count"),
        )
        .where("bottleneck_pings > 0")
    )


def filter_hotspot_cells(
    cells: DataFrame, min_bottlenecks: int = 2, max_pings_per_bottleneck: int = 20
) -> DataFrame:
    """Keep the heatmap cells that meet both the bottleneck count and rate thresholds."""
    bottleneck_count = F.col("bottleneck_pings")
    return cells.where(
        (bottleneck_count >= min_bottlenecks)
        & (bottleneck_count * max_pings_per_bottleneck >= F.col("total_pings"))
    )


def label_connected_zones(cells: DataFrame) -> DataFrame:
    """Label each cell with its zone (8-connected component) and the zone's totals.

    Cells are first merged within small tiles. Only boundary cells can touch another tile, so the
    next pass, with larger tiles, processes only those. Three passes cover the globe for any zone
    shape, and task size is bounded by the grid rather than by data volume.
    """
    grid_cells = cells.selectExpr(
        "cell_row",
        "cell_col",
        "bottleneck_pings",
        f"bigint(cell_row) + {_ROW_SHIFT} AS y",
        f"bigint(cell_col) + {_COL_SHIFT} AS x",
    )
    cell_id = F.col("y") * _GRID_WIDTH + F.col("x")
    labelled_cells = stage(grid_cells.withColumns({"cell": cell_id, "zone": cell_id}))
    for prev_size, tile_size in zip((1, *_TILE_SIZES), _TILE_SIZES, strict=False):
        zone_mapping = (
            labelled_cells.where(
                f"y % {prev_size} IN (0, {prev_size - 1}) OR x % {prev_size} IN (0, {prev_size - 1})"
            )
            .selectExpr(
                f"y DIV {tile_size} AS tile_y",
                f"x DIV {tile_size} AS tile_x",
                "cell",
                "zone",
            )
            .groupBy("tile_y", "tile_x")
            .applyInPandas(_merge_adjacent_zones, "zone long, merged long")
        )
        joined = labelled_cells.join(zone_mapping, "zone", "left")
        labelled_cells = stage(
            joined.withColumn("zone", F.coalesce("merged", "zone")).drop("merged")
        )
    zone_totals = labelled_cells.groupBy("zone").agg(
        F.count("*").alias("zone_cells"),
        F.sum("bottleneck_pings").alias("zone_bottleneck_pings"),
    )
    return join_null_safe(labelled_cells, zone_totals, ["zone"]).selectExpr(
        "cell_row",
        "cell_col",
        f"int(zone DIV {_GRID_WIDTH}) - {_ROW_SHIFT} AS zone_row",
        f"int(zone % {_GRID_WIDTH}) - {_COL_SHIFT} AS zone_col",
        "zone_cells",
        "zone_bottleneck_pings",
    )


def _merge_adjacent_zones(tile: pd.DataFrame) -> pd.DataFrame:
    """Map the tile's zones to their smallest connected zone ID using union-find.

    Zones whose ID does not change are omitted.
    """
    zone_by_cell = dict(zip(tile["cell"].tolist(), tile["zone"].tolist(), strict=True))
    parent = {zone: zone for zone in zone_by_cell.values()}

    def find_root(zone: int) -> int:
        while parent[zone] != zone:
            parent[zone] = parent[parent[zone]]
            zone = parent[zone]
        return zone

    for cell, zone in zone_by_cell.items():
        for neighbour in (
            cell + 1,
            cell + _GRID_WIDTH - 1,
            cell + _GRID_WIDTH,
            cell + _GRID_WIDTH + 1,
        ):
            if neighbour in zone_by_cell:
                min_root, max_root = sorted(
                    (find_root(zone), find_root(zone_by_cell[neighbour]))
                )
                parent[max_root] = min_root
    zone_mapping = [(zone, find_root(zone)) for zone in parent if parent[zone] != zone]
    return pd.DataFrame(zone_mapping, columns=["zone", "merged"], dtype="int64")
