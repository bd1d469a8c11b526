"""Sunrise and sunset times from NOAA's solar position approximation, accurate to a few minutes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    cos,
    dayofyear,
    degrees,
    lit,
    nanvl,
    radians,
    signum,
    sin,
    struct,
    try_divide,
)

from venuescout.functions.text import lookup

# Solar zenith angle of each event in degrees, negative before noon. Dawn and dusk use civil twilight.
SUN_EVENTS = {"dawn": -96.0, "sunrise": -90.833, "sunset": 90.833, "dusk": 96.0}

# Fourier coefficients over the year (Spencer, 1971): a constant, then cosine and sine of each harmonic.
_DECLINATION_RADIANS = (
    0.006918,
    -0.399912,
    0.070257,
    -0.006758,
    0.000907,
    -0.002697,
    0.00148,
)
_EQUATION_OF_TIME_RADIANS = (0.000075, 0.001868, -0.032077, -0.014615, -0.040849)

_MINUTES_PER_DEGREE = 4


def _fourier_series(coefficients: Sequence[float], angle: Column) -> Column:
    constant, *rest = coefficients
    harmonics = enumerate(zip(rest[::2], rest[1::2]), start=1)
    return sum(
        (a * cos(n * angle) + b * sin(n * angle) for n, (a, b) in harmonics),
        lit(constant),
    )


def solar_parameters(date: Column) -> Column:
    """Compute a date's solar `declination` and the UTC minute of solar `noon` at longitude 0."""
    angle = (dayofyear(date) - 1) * (2 * math.pi / 365)
    noon = (
        12 * 60
        - degrees(_fourier_series(_EQUATION_OF_TIME_RADIANS, angle))
        * _MINUTES_PER_DEGREE
    )
    return struct(
        _fourier_series(_DECLINATION_RADIANS, angle).alias("declination"),
        noon.alias("noon"),
    )


def sun_event_utc_minute(event: Column, solar: Column, point: Column) -> Column:
    """Return an event's time at a point in minutes after UTC midnight, or null if polar day or night prevents it."""
    zenith = radians(lookup(event, SUN_EVENTS))
    latitude = radians(point.y)
    cos_hour_angle = try_divide(
        cos(zenith) - sin(latitude) * sin(solar.declination),
        cos(latitude) * cos(solar.declination),
    )
    hour_angle = signum(zenith) * degrees(acos(cos_hour_angle))
    return nanvl(solar.noon + (hour_angle - point.x) * _MINUTES_PER_DEGREE, lit(None))
