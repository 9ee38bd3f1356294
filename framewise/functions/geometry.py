"""Column builders for box geometry: corners, size, centre, ratio, cell.

All of them are native expressions, so they stay inside whole-stage codegen.
Sizes are multiplied as bigint so large corners cannot overflow an int.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_THIRD = 1.0 / 3.0
TWO_THIRDS = 2.0 / 3.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def truncate_corner(value: Column | str) -> Column:
    """Float corner to int, toward zero (-0.9 gives 0); NaN or overflow gives null."""
    return _c(value).try_cast("int")


def box_side(lo: Column | str, hi: Column | str) -> Column:
    """max(hi - lo, 1) as int; null when a corner is null."""
    lo, hi = _c(lo).cast("bigint"), _c(hi).cast("bigint")
    return (
        F.when(lo.isNotNull() & hi.isNotNull(), F.greatest(hi - lo, F.lit(1)))
        .cast("bigint")
        .try_cast("int")
    )


def box_area(width: Column | str, height: Column | str) -> Column:
    """width * height as int, computed in bigint."""
    return (_c(width).cast("bigint") * _c(height).cast("bigint")).try_cast("int")


def box_center(lo: Column | str, side: Column | str) -> Column:
    """Minimum corner plus half the (clamped) size, as double."""
    return _c(lo).cast("double") + _c(side).cast("double") / F.lit(2.0)


def area_ratio(area: Column | str, frame_w: Column | str, frame_h: Column | str) -> Column:
    """Box area over max(frame area, 1); it can exceed 1."""
    frame_area = F.greatest(
        _c(frame_w).cast("bigint") * _c(frame_h).cast("bigint"), F.lit(1).cast("bigint")
    )
    return _c(area).cast("double") / frame_area.cast("double")


def normalize(value: Column | str, size: Column | str) -> Column:
    """value / size, not clamped; a zero size gives null."""
    return F.try_divide(_c(value).cast("double"), _c(size).cast("double"))


def _third(value: Column, low: str, mid: str, high: str) -> Column:
    return (
        F.when(value < F.lit(ONE_THIRD), F.lit(low))
        .when(value < F.lit(TWO_THIRDS), F.lit(mid))
        .otherwise(F.lit(high))
    )


def position_region(x_norm: Column | str, y_norm: Column | str) -> Column:
    """The 3x3 cell of a normalised centre, such as 'top-left'.

    Strict '<' at 1/3 and 2/3, so exactly 1/3 is middle or center; values
    outside [0, 1] fall in the edge cells; a null centre gives null.
    """
    x, y = _c(x_norm), _c(y_norm)
    cell = F.concat(
        _third(y, "top", "middle", "bottom"), F.lit("-"), _third(x, "left", "center", "right")
    )
    return F.when(x.isNotNull() & y.isNotNull(), cell)


def geometry_columns(
    x_min: Column | str,
    y_min: Column | str,
    x_max: Column | str,
    y_max: Column | str,
    frame_w: Column | str,
    frame_h: Column | str,
) -> dict[str, Column]:
    """All derived geometry columns from integer corners and frame size."""
    width = box_side(x_min, x_max)
    height = box_side(y_min, y_max)
    area = box_area(width, height)
    cx = box_center(x_min, width)
    cy = box_center(y_min, height)
    cx_n = normalize(cx, frame_w)
    cy_n = normalize(cy, frame_h)
    return {
        "width": width,
        "height": height,
        "area_pixels": area,
        "bbox_area_ratio": area_ratio(area, frame_w, frame_h),
        "center_x": cx,
        "center_y": cy,
        "center_x_norm": cx_n,
        "center_y_norm": cy_n,
        "position_region": position_region(cx_n, cy_n),
    }


def clip_span(lo: Column | str, hi: Column | str, size: Column | str) -> tuple[Column, Column]:
    """Clip a [lo, hi) span to [0, size)."""
    return F.greatest(_c(lo), F.lit(0)), F.least(_c(hi), _c(size))
