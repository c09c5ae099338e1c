"""3D spatial grid and bounding-box expressions over Cartesian ``x``, ``y``, ``z`` coordinates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

AXES = ("x", "y", "z")

# Margin added to Euclidean distance bounds so that rounding error never excludes a true match.
TOLERANCE_KM = 1e-9


def grid_cell_index(edge_km: Column | float) -> Column:
    """Return the 3D index of the grid cell containing the point ``x``, ``y``, ``z``."""
    return array(*(floor(col(axis) / edge_km) for axis in AXES))


def grid_cells_between(low: Column, high: Column) -> Column:
    """Return all grid cells from corner ``low`` to ``high``, inclusive. Meant for small ranges."""

    def map_axis(axis: int, func: Callable[[Column], Column]) -> Column:
        return transform(sequence(low[axis], high[axis]), func)

    cells = map_axis(
        0, lambda i: map_axis(1, lambda j: map_axis(2, lambda k: array(i, j, k)))
    )
    return flatten(flatten(cells))


def bounding_box() -> Column:
    """Aggregate ``x``, ``y``, ``z`` points into a struct of ``low`` and ``high`` box corners."""
    return struct(
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )


def point_bounding_box() -> Column:
    """Return the zero-size bounding box of the point ``x``, ``y``, ``z``."""
    return struct(struct(*AXES).alias("low"), struct(*AXES).alias("high"))


def cell_bounding_box(cell: Column, edge_km: Column | float) -> Column:
    """Return the bounding box of a grid cell."""
    low, high = (
        struct(
            *(((cell[i] + offset) * edge_km).alias(axis) for i, axis in enumerate(AXES))
        )
        for offset in (0, 1)
    )
    return struct(low.alias("low"), high.alias("high"))


def grid_cells_within_radius(
    box: Column, radius_km: Column | float, edge_km: Column | float
) -> Column:
    """Return the grid cells that may contain a point within ``radius_km`` of a bounding box."""
    low = array(*(floor((box["low"][axis] - radius_km) / edge_km) for axis in AXES))
    high = array(*(floor((box["high"][axis] + radius_km) / edge_km) for axis in AXES))
    return grid_cells_between(low, high)


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between a point in box ``a`` and a point in box ``b``."""
    return _euclidean_norm(
        lambda ax: greatest(
            a["low"][ax] - b["high"][ax], b["low"][ax] - a["high"][ax], lit(0.0)
        )
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between a point in box ``a`` and a point in box ``b``."""
    return _euclidean_norm(
        lambda ax: greatest(a["high"][ax] - b["low"][ax], b["high"][ax] - a["low"][ax])
    )


def _euclidean_norm(component: Callable[[str], Column]) -> Column:
    x, y, z = map(component, AXES)
    return sqrt(x * x + y * y + z * z)
