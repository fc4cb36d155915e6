"""Coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripkit.functions.timing import ColumnOrName, _col

# Service-area box of the city, in degrees; bounds are inclusive.
SERVICE_AREA = {"min_lon": -74.3, "max_lon": -73.6, "min_lat": 40.4, "max_lat": 41.0}


def bad_point(lon: ColumnOrName, lat: ColumnOrName, box: dict | None = None) -> Column:
    """True when a point is missing (NULL or NaN) or outside the service-area box."""
    b = box or SERVICE_AREA
    lon_c, lat_c = _col(lon), _col(lat)
    missing = lon_c.isNull() | lat_c.isNull() | F.isnan(lon_c) | F.isnan(lat_c)
    inside = lon_c.between(b["min_lon"], b["max_lon"]) & lat_c.between(b["min_lat"], b["max_lat"])
    return missing | ~F.coalesce(inside, F.lit(False))


def grid_cell(coord: ColumnOrName, cells_per_degree: int = 1000) -> Column:
    """Grid index of a coordinate: floor(coord * cells_per_degree) in double arithmetic."""
    return F.floor(_col(coord) * F.lit(float(cells_per_degree))).cast("bigint")
