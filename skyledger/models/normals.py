"""Daily mean temperatures, station-to-region assignment, and initial seasonal normals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    cos,
    explode_outer,
    hypot,
    isnotnull,
    lit,
    regr_sxy,
    sin,
    some,
    when,
)

from skyledger.functions import cubes
from skyledger.functions.geo import to_cartesian, position
from skyledger.functions.stations import station_id
from skyledger.models.seasonal import day_angle, year_angle
from skyledger.operators.hourly import station_window
from skyledger.operators.quality import filter_fault_free_temperatures
from skyledger.operators.skew import prepare_skew_join_lookup
from skyledger.schema import STATION
from skyledger.sources.scratch import checkpoint

# Daily weather is correlated over about a thousand kilometres. A region is a 3D grid cell plus the
# stations within a margin around it, so that cell boundaries do not separate neighbours.
REGION_KM = 1500.0
MARGIN_KM = 600.0

# Ridge penalty on the harmonic coefficients, with the weight of about this many readings. It
# stabilizes the fit when the readings cover only a small part of the cycle.
WAVE_PRIOR = 2.0

_PRODUCTS = ("ss", "cc", "sc", "st", "ct")


def daily_means(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``mean_temperature`` and ``extra_aggs`` per station and date from valid readings.

    Each station's diurnal harmonic is fitted to its within-day variation and removed from every
    mean, so days with readings from only part of the day are corrected rather than dropped.
    """
    valid_df = filter_fault_free_temperatures(observations)
    terms_df = _with_wave_terms(valid_df, day_angle(col("hour")), "temperature")
    daily_df = terms_df.groupBy(*STATION, "obs_date").agg(
        *_wave_aggregates(), *extra_aggs
    )
    mean = _fit_level_and_wave(lambda product: F.sum(product).over(station_window()))[0]
    return checkpoint(
        daily_df.withColumn("mean_temperature", mean).drop(*"sct", *_PRODUCTS)
    )


def regional_normals(daily_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per reporting station and ``region`` that includes it.

    ``home`` marks the station's primary region. ``seasons`` holds the station's intercept and the
    region's annual harmonic. ``east`` and ``north`` are offsets from the region's centre in km.
    Regions depend only on position, and a station without coordinates forms its own region.
    """
    terms_df = _with_wave_terms(daily_df, year_angle("obs_date"), "mean_temperature")
    sites = stations.select("station_id", position().alias("site"))
    point_box = cubes.point_bounding_box()
    cell = col("cube")
    nearby_cells = when(
        isnotnull("site"),
        cubes.grid_cells_within_radius(point_box, MARGIN_KM, REGION_KM),
    )
    region_id = when(cell.isNotNull(), concat_ws("/", cell.cast("array<string>")))
    members = checkpoint(
        terms_df.groupBy(*STATION)
        .agg(*_wave_aggregates())
        .withColumn("station_id", station_id())
        .join(sites, "station_id", "left")
        .withColumns(to_cartesian(col("site")))
        .withColumn("cube", explode_outer(nearby_cells))
        .filter(
            cubes.min_box_distance(point_box, cubes.cell_bounding_box(cell, REGION_KM))
            <= MARGIN_KM
        )
        .withColumn("region", coalesce(region_id, "station_id"))
        .withColumn("home", cell.isNull() | (cell == cubes.grid_cell_index(REGION_KM)))
        .withColumns(_offset_from_cell_centre(cell))
    )
    regions = members.groupBy("region").agg(
        some("home").alias("inhabited"),
        *(F.sum(product).alias(product) for product in _PRODUCTS)
    )
    coefficients = array(*_fit_level_and_wave(col)).alias("seasons")
    return (
        members.drop(*_PRODUCTS)
        .join(prepare_skew_join_lookup(regions.filter("inhabited")), "region")
        .select(*STATION, "region", "home", "east", "north", coefficients)
    )


def normal_temperature() -> Column:
    """Return the seasonal normal on ``obs_date`` from the row's ``seasons`` coefficients."""
    angle = year_angle("obs_date")
    coefficients = col("seasons")
    return coefficients[0] + coefficients[1] * sin(angle) + coefficients[2] * cos(angle)


def _with_wave_terms(df: DataFrame, angle: Column, value_column: str) -> DataFrame:
    return df.withColumns({"s": sin(angle), "c": cos(angle), "t": col(value_column)})


def _wave_aggregates() -> list[Column]:
    means = [avg(term).alias(term) for term in "sct"]
    return means + [regr_sxy(*product).alias(product) for product in _PRODUCTS]


def _fit_level_and_wave(
    pooled_sum: Callable[[str], Column],
) -> tuple[Column, Column, Column]:
    """Return the row's intercept and the sine and cosine coefficients of the pooled fit."""
    ss, cc, sc, st, ct = map(pooled_sum, _PRODUCTS)
    ss, cc = ss + WAVE_PRIOR, cc + WAVE_PRIOR
    sin_coef = (cc * st - sc * ct) / (ss * cc - sc * sc)
    cos_coef = (ss * ct - sc * st) / (ss * cc - sc * sc)
    return col("t") - sin_coef * col("s") - cos_coef * col("c"), sin_coef, cos_coef


def _offset_from_cell_centre(cell: Column) -> dict[str, Column]:
    """Return east and north offsets of ``x``, ``y``, ``z`` from a cell's centre; 0 if no cell."""
    (a, b, c), (x, y, z) = (cell[axis] + 0.5 for axis in range(3)), map(col, cubes.AXES)
    xy_norm = hypot(a, b)
    east = (a * y - b * x) / xy_norm
    north = (xy_norm * z - c * (a * x + b * y) / xy_norm) / hypot(xy_norm, c)
    return {"east": coalesce(east, lit(0.0)), "north": coalesce(north, lit(0.0))}
