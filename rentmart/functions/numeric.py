"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentmart import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_bin(c, width: int = config.PRICE_BIN_WIDTH) -> Column:
    """Nearest multiple of ``width``, halves away from zero (2099 gives 2000, 2100 gives 2200).

    Exact integer arithmetic, so no float rounding can move a value across a bin edge.
    """
    p = _col(c).cast("long")
    half = width // 2
    magnitude = F.floor((F.abs(p) + F.lit(half)) / F.lit(width)) * F.lit(width)
    return (F.when(p < 0, -magnitude).otherwise(magnitude)).cast("int")


def to_decimal(c, precision: int, scale: int) -> Column:
    """Round half away from zero into ``decimal(precision, scale)``; NULL when it does not fit."""
    return _col(c).try_cast(f"decimal({precision},{scale})")
