"""Number formatting for the text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: Column | str) -> Column:
    """A double as report text: ``2.0``, ``301.5``, ``1.0E7``, ``1.5E-4``.

    Uses Spark's own double-to-string conversion, which prints the shortest
    digits that read back as the value, keeps one digit after the point and
    switches to ``mEn`` below 0.001 and from 10^7 up.
    """
    return _col(c).cast("double").cast("string")


def float32_percent(part: Column | str, total: Column | str) -> Column:
    """Whole-number percentage as shown by the classic share report.

    The share is computed in 32-bit floats, ``float(part) / float(total) * 100``
    with every step rounded to float, and its exact value is then rounded half
    up.  So 1 of 8 shows 13, 21 of 40 shows 52, and two shares can sum to 101.
    Each float step is evaluated in double and rounded to float, which gives the
    correctly rounded float result for a single division or multiplication.
    """
    ratio = (_col(part).cast("float").cast("double") / _col(total).cast("float").cast("double")).cast("float")
    pct = (ratio.cast("double") * F.lit(100.0)).cast("float")
    return F.round(pct.cast("double"), 0).cast("bigint")
