"""Naming a mean box colour by fixed, ordered rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour names, in rule order, and the name of an empty region.
COLOR_NAMES = ["black", "white", "gray", "red", "green", "blue", "yellow", "other"]
EMPTY_REGION = "unknown"

# Rule thresholds on the truncated channel means.
DARK_BELOW = 40
LIGHT_ABOVE = 215
GRAY_SPREAD_BELOW = 25
CHANNEL_LOW_BELOW = 100


def color_name(
    r: Column | str, g: Column | str, b: Column | str, pixel_count: Column | str
) -> Column:
    """Name a colour; the first matching rule wins.

    An empty region is 'unknown'; then black (max < 40), white (min > 215),
    gray (max - min < 25), red/green/blue (that channel is the max and the
    other two are below 100), yellow (red and green both equal the max),
    else other.
    """
    r, g, b, n = (F.col(c) if isinstance(c, str) else c for c in (r, g, b, pixel_count))
    hi = F.greatest(r, g, b)
    lo = F.least(r, g, b)
    low = F.lit(CHANNEL_LOW_BELOW)
    return (
        F.when(n.isNull() | (n <= 0), F.lit(EMPTY_REGION))
        .when(hi < DARK_BELOW, F.lit("black"))
        .when(lo > LIGHT_ABOVE, F.lit("white"))
        .when(hi - lo < GRAY_SPREAD_BELOW, F.lit("gray"))
        .when((r == hi) & (g < low) & (b < low), F.lit("red"))
        .when((g == hi) & (r < low) & (b < low), F.lit("green"))
        .when((b == hi) & (r < low) & (g < low), F.lit("blue"))
        .when((r == hi) & (g == hi), F.lit("yellow"))
        .otherwise(F.lit("other"))
    )


def name_color_py(r: int, g: int, b: int, pixel_count: int) -> str:
    """The same rules in plain Python, for use inside Python workers."""
    if pixel_count <= 0:
        return EMPTY_REGION
    hi, lo = max(r, g, b), min(r, g, b)
    if hi < DARK_BELOW:
        return "black"
    if lo > LIGHT_ABOVE:
        return "white"
    if hi - lo < GRAY_SPREAD_BELOW:
        return "gray"
    if r == hi and g < CHANNEL_LOW_BELOW and b < CHANNEL_LOW_BELOW:
        return "red"
    if g == hi and r < CHANNEL_LOW_BELOW and b < CHANNEL_LOW_BELOW:
        return "green"
    if b == hi and r < CHANNEL_LOW_BELOW and g < CHANNEL_LOW_BELOW:
        return "blue"
    if r == hi and g == hi:
        return "yellow"
    return "other"
