"""Array expressions over interleaved pixel arrays (row-major, three channel
values per pixel). They run as JVM higher-order functions, per row, with no
Python involved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def frame_is_valid(pixels: str = "pixels", height: str = "height", width: str = "width") -> Column:
    """Pixels present and exactly height x width x 3 values long."""
    return F.coalesce(
        F.col(pixels).isNotNull()
        & (F.size(pixels) == F.col(height).cast("long") * F.col(width).cast("long") * F.lit(3)),
        F.lit(False),
    )


def swap_first_and_third(pixels: str = "pixels") -> Column:
    """Swap each pixel's first and third value (BGR <-> RGB)."""
    arr = F.col(pixels)
    return F.transform(arr, lambda x, i: F.element_at(arr, i + 3 - (i % 3) * 2))


def channel_sum(offset: int, pixels: str = "pixels") -> Column:
    """Sum of every third value starting at ``offset`` (one colour channel),
    as a 64-bit integer."""
    return F.aggregate(
        F.transform(F.col(pixels), lambda x, i: F.when(i % 3 == offset, x.cast("long")).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"),
        lambda acc, v: acc + v,
    )
