"""Shortest distances on the WGS-84 ellipsoid, in built-in expressions only.

The closed form is P. D. Thomas's second-order expansion in the flattening ("Spheroidal geodesics", 1970).
It is good to a millimetre across a city. The expansion diverges for points on opposite sides of the
globe; there the shortest of the paths that leave in all directions is taken, which is good to a few parts
in a million.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

Position = tuple[Column, Column]

_F = f"{FLATTENING!r}D"
_NEAR_ANTIPODAL_ARC = f"{math.radians(175)!r}D"

# Each step is a projection of its own, so that a term that is used many times is computed once.
# _b1 and _b2 are the reduced latitudes and _arc the angle between the points on the auxiliary sphere.
_INTERMEDIATE_TERMS = (
    {"_mid": "pow(sin((_b1 + _b2) / 2), 2)", "_half": "pow(sin((_b2 - _b1) / 2), 2)"},
    {"_hav": "_half + greatest(1 - _half - _mid, 0) * pow(sin(_dlon / 2), 2)"},
    {
        "_arc": "2 * asin(sqrt(if(_hav > 1, 1, _hav)))",
        "_sin": "2 * sqrt(_hav * (1 - _hav))",
        "_e": "2 - 4 * _hav",
        "_u": "try_divide(2 * _mid * (1 - _half), 1 - _hav)",
        "_v": "try_divide(2 * _half * (1 - _mid), _hav)",
    },
    {"_t": "try_divide(_arc, _sin)", "_x": "_u + _v", "_y": "_u - _v"},
)

_SERIES_EXPANSION_SQL = f"""
    _sin * (_t - {_F} / 4 * (_t * _x - _y) + {_F} * {_F} / 64 * (
        _x * (4 * _t * _t * _e + (_t - (4 * _t * _t - 1) * _e / 2) * _x)
        - _y * (8 * _t * _t + _e * _y)
        + 4 * _t * _t * _x * _y))
"""

# Half a meridian, adjusted for each heading by the way from the exact antipode to the second point.
_ANTIPODAL_DISTANCE_SQL = f"""
    pi() * (1 - {_F} / 2 + {_F} * {_F} / 16) + array_min(transform(sequence(0, 900), tenth ->
        pi() * {_F} / 2 * cos(_b1) * cos(_b2) * pow(sin(radians(tenth / 10)), 2)
        - sqrt(greatest(pow(pi() - _arc, 2) - pow(_b1 + _b2, 2), 0)) * sin(radians(tenth / 10))
        - abs(_b1 + _b2) * (1 - {_F} * cos(_b1) * cos(_b2)) * cos(radians(tenth / 10))))
"""

_DISTANCE_KM_SQL = f"""
    {EQUATORIAL_RADIUS_KM}D * CASE
        WHEN _arc = 0 THEN 0 WHEN _arc > {_NEAR_ANTIPODAL_ARC} THEN {_ANTIPODAL_DISTANCE_SQL} ELSE {_SERIES_EXPANSION_SQL} END
"""


def _reduced_latitude(degrees: Column) -> Column:
    return F.atan((1 - FLATTENING) * F.tan(F.radians(degrees)))


def with_distance_km(
    rows: DataFrame, name: str, start: Position, end: Position
) -> DataFrame:
    """Add the distance between two (latitude, longitude) pairs in degrees.

    It is exactly 0 between equal positions and null if a coordinate is null.
    """
    angles = {
        "_b1": _reduced_latitude(start[0]),
        "_b2": _reduced_latitude(end[0]),
        "_dlon": F.radians(end[1] - start[1]),
    }
    rows = rows.withColumns(angles)
    for step in _INTERMEDIATE_TERMS:
        rows = rows.selectExpr(
            "*", *[f"{formula} AS {term}" for term, formula in step.items()]
        )
    terms = [*angles, *(term for step in _INTERMEDIATE_TERMS for term in step)]
    return rows.withColumn(name, F.expr(_DISTANCE_KM_SQL)).drop(*terms)
