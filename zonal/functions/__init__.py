"""Column-level helpers: every function returns a ``pyspark.sql.Column``."""

from zonal.functions.text import digits_of, name_key, parse_price
from zonal.functions.geo import (
    geometry_parts,
    geometry_valid,
    haversine_m,
    part_edges,
)

__all__ = [
    "digits_of",
    "name_key",
    "parse_price",
    "geometry_parts",
    "geometry_valid",
    "haversine_m",
    "part_edges",
]
