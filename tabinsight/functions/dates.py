"""Date parsing and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that may hold a date: four-digit year, two-digit month and day, nothing else.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date_text(text) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real calendar day."""
    t = _as_col(text)
    return t.rlike(_ISO_DATE_TEXT) & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def parse_date(text, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """Text to date.

    Dates, timestamps and strings are accepted.  A string becomes a date only when it
    is exactly ``yyyy-MM-dd`` naming a real day (surrounding spaces make it invalid);
    otherwise the result is null, or with ``strict=True`` the job fails on the first
    non-null invalid text.
    """
    t = _as_col(text)
    if fmt == "yyyy-MM-dd":
        ok = valid_date_text(t)
        parsed = F.when(ok, F.try_to_date(t, fmt))
    else:
        ok = F.try_to_date(t, fmt).isNotNull()
        parsed = F.try_to_date(t, fmt)
    if strict:
        return F.when(t.isNull() | ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit("invalid date text: "), t.cast("string")))
        ).cast("date")
    return parsed


def parse_any_date(c, dtype, strict: bool = False) -> Column:
    """Parse a column of type string, date or timestamp into a date."""
    name = dtype.simpleString() if hasattr(dtype, "simpleString") else str(dtype)
    if name == "date":
        return _as_col(c)
    if name.startswith("timestamp"):
        return F.to_date(_as_col(c))
    return parse_date(c, strict=strict)


def date_parts(date_col) -> tuple[Column, Column]:
    """Calendar year and month of a date."""
    d = _as_col(date_col)
    return F.year(d), F.month(d)


def days_since(date_col, as_of: str) -> Column:
    """Days from the date up to ``as_of``; negative for later dates."""
    return F.datediff(F.lit(as_of).cast("date"), _as_col(date_col))
