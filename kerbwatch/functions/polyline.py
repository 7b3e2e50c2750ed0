"""Executor-side projection of a batch of positions onto a polyline.

Positions have ``lat`` and ``lon``; segments run from ``lat0``, ``lon0`` to ``lat1``, ``lon1``.
Distances use a planar approximation centred on the position. Consecutive segments are indexed in
a bounding-box tree. The search prunes boxes that are too far away, so the cost per position is
logarithmic in the number of segments.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbwatch.functions.geo import METRES_PER_DEGREE

_SEGMENTS_PER_LEAF = 16
_TREE_FANOUT = 8
_PAIRS_PER_BLOCK = 1_000_000


class Projections(NamedTuple):
    """Arrays of equal shape, with one entry per (position, segment) pair."""

    position: np.ndarray
    piece: np.ndarray
    fraction: np.ndarray
    distance_m: np.ndarray


def min_distances(positions: pa.Table, segments: pa.Table) -> np.ndarray:
    """Return the distance from each position to its nearest segment, in metres."""
    distances = np.full(len(positions), np.inf)
    for block in _project(positions, segments, radius_m=None):
        np.fmin.at(
            distances, block.position[:, 0], np.fmin.reduce(block.distance_m, axis=1)
        )
    return distances


def find_closest_approaches(
    positions: pa.Table, segments: pa.Table, radius_m: float
) -> Projections:
    """Find the local minima of each position's distance to the polyline, within ``radius_m``."""
    blocks = []
    for block in _project(positions, segments, radius_m):
        padded = np.pad(block.distance_m, ((0, 0), (1, 1)), constant_values=np.inf)
        is_local_min = (block.distance_m <= padded[:, :-2]) & (
            block.distance_m < padded[:, 2:]
        )
        blocks.append(
            [column[is_local_min & (block.distance_m <= radius_m)] for column in block]
        )
    return Projections(*map(np.concatenate, zip(*blocks, strict=True)))


def _project(
    positions: pa.Table, segments: pa.Table, radius_m: float | None
) -> Iterator[Projections]:
    """Yield blocks of projections, with one row per position and candidate leaf box.

    Candidates are the boxes within ``radius_m`` or, if it is None, those that may contain the
    nearest segment.
    """
    # Pad the last leaf by repeating the last segment.
    slots = np.arange(
        math.ceil(len(segments) / _SEGMENTS_PER_LEAF) * _SEGMENTS_PER_LEAF
    )
    leaves = np.minimum(slots, len(segments) - 1).reshape(-1, _SEGMENTS_PER_LEAF)
    lat0, lon0, lat1, lon1 = (
        segments[c].to_numpy()[leaves] for c in ("lat0", "lon0", "lat1", "lon1")
    )
    lats, lons = (positions[c].to_numpy()[:, None] for c in ("lat", "lon"))
    tree = _build_bbox_tree(np.hstack([lat0, lat1]), np.hstack([lon0, lon1]))

    # Size blocks for the worst case, where every leaf is a candidate for every position.
    block_size = math.ceil(_PAIRS_PER_BLOCK / leaves.size)
    for start in range(0, len(positions), block_size):
        lat = lats[start : start + block_size]
        lon = lons[start : start + block_size]
        cos_lat = np.cos(np.radians(lat))
        row, box = _find_candidate_boxes(
            tree, lat[:, 0], lon[:, 0], cos_lat[:, 0], radius_m
        )

        x = (lon0[box] - lon[row]) * cos_lat[row]
        y = lat0[box] - lat[row]
        dx = (lon1[box] - lon0[box]) * cos_lat[row]
        dy = lat1[box] - lat0[box]
        squared_length = dx * dx + dy * dy
        fraction = np.clip(
            -(x * dx + y * dy) / np.where(squared_length, squared_length, 1), 0, 1
        )
        distance = _planar_distance_m(x + fraction * dx, y + fraction * dy)
        position = np.broadcast_to(start + row[:, None], distance.shape)
        yield Projections(position, leaves[box], fraction, distance)


def _build_bbox_tree(lats: np.ndarray, lons: np.ndarray) -> list[np.ndarray]:
    """Return the tree levels, top first. Each box stores its min, max and first vertex per axis."""
    vertices = np.stack([lats, lons])
    levels = [np.stack([vertices.min(axis=2), vertices.max(axis=2), vertices[:, :, 0]])]
    while levels[0].shape[2] > _TREE_FANOUT:
        low, high, first = levels[0]
        starts = np.arange(0, low.shape[1], _TREE_FANOUT)
        bounds = np.minimum.reduceat(low, starts, 1), np.maximum.reduceat(
            high, starts, 1
        )
        levels.insert(0, np.stack([*bounds, first[:, starts]]))
    return levels


def _find_candidate_boxes(
    tree: list[np.ndarray],
    lat: np.ndarray,
    lon: np.ndarray,
    cos_lat: np.ndarray,
    radius_m: float | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (position, leaf box) index pairs that remain after pruning by distance."""
    row = np.arange(len(lat))
    box = np.zeros(len(lat), np.int64)
    radii = np.full(len(lat), radius_m or np.inf)
    for level in tree:
        row = row.repeat(_TREE_FANOUT)
        box = (box[:, None] * _TREE_FANOUT + np.arange(_TREE_FANOUT)).ravel()
        row = row[box < level.shape[2]]
        box = box[box < level.shape[2]]
        (low, high, first), point = level[:, :, box], np.stack([lat[row], lon[row]])
        if radius_m is None:
            np.fmin.at(
                radii,
                row,
                _planar_distance_m(
                    (first - point)[1] * cos_lat[row], (first - point)[0]
                ),
            )
        box_offset = point - np.clip(point, low, high)
        is_near = (
            _planar_distance_m(box_offset[1] * cos_lat[row], box_offset[0])
            <= radii[row]
        )
        row, box = row[is_near], box[is_near]
    return row, box


def _planar_distance_m(
    east_degrees: np.ndarray, north_degrees: np.ndarray
) -> np.ndarray:
    return np.sqrt(east_degrees**2 + north_degrees**2) * METRES_PER_DEGREE
