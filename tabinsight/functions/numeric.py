"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_measure(c, scale: int | None = 2) -> Column:
    """Half-up rounding of a reported measure (Spark rounds the decimal form of a double)."""
    c = _as_col(c)
    return c if scale is None else F.round(c, scale)


def null_flag(c) -> Column:
    """1 when the value is null, otherwise 0 (NaN is a value)."""
    return F.when(_as_col(c).isNull(), 1).otherwise(0)


def clean_number(c) -> Column:
    """The value as double, with NaN turned into null."""
    d = _as_col(c).cast("double")
    return F.when(~F.isnan(d), d)


def abs_error(label, prediction) -> Column:
    return F.abs(_as_col(label) - _as_col(prediction))
