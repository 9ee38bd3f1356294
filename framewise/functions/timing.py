"""Frame times and 10-second windows measured from the start of each video."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FALLBACK_FPS = 25.0
WINDOW_SECONDS = 10


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(value: Column | str) -> Column:
    """NaN and infinities become null, so that they sort and floor like a missing value."""
    v = _c(value)
    return F.when(~F.isnan(v) & (F.abs(v) < float("inf")), v)


def effective_fps(fps: Column | str, fallback: float = FALLBACK_FPS) -> Column:
    """The container frame rate when above 0, else the fallback (also for null or NaN)."""
    v = _c(fps).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (v > 0), v).otherwise(F.lit(float(fallback)))


def frame_timestamp(frame_number: Column | str, fps: Column | str) -> Column:
    """Seconds into the video: frame_number / effective fps."""
    return _c(frame_number).cast("double") / effective_fps(fps)


def window_index(timestamp_sec: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Tumbling window number floor(t / seconds) as int; half-open, null for null/NaN/inf."""
    t = finite_or_null(timestamp_sec)
    return F.floor(t / F.lit(float(seconds))).try_cast("int")


def window_start(timestamp_sec: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """First second of the window, floor(t / seconds) * seconds, as bigint; null beyond its range."""
    t = finite_or_null(timestamp_sec)
    return F.try_multiply(F.floor(t / F.lit(float(seconds))), F.lit(seconds)).cast("bigint")
