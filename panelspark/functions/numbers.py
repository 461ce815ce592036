"""Turning text cells into numbers without ever raising.

Two rules are used by the study's sources:

* ``read_number``: a cell is a number only when the whole (trimmed) text is a
  decimal number; ``..``, ``n/a``, empty text and thousands separators give
  null.
* ``scrub_number``: first delete every character other than digits, ``.`` and
  ``-``, then read what is left. ``'1,2'`` reads 12, ``'-0.42*'`` reads -0.42,
  a Unicode minus is lost, and ``'1.2e-3'`` becomes ``'1.2-3'``, which is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that it is missing like every other gap."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def read_number(c: str | Column) -> Column:
    """A text cell as a double when it is exactly a decimal number, else null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def scrub_number(c: str | Column) -> Column:
    """Delete everything but digits, '.' and '-', then read the rest; null if unreadable."""
    rest = F.regexp_replace(_col(c).cast("string"), r"[^0-9.\-]", "")
    return F.when(rest != "", rest.try_cast("double"))


def to_number(c: str | Column, scrub: bool = False) -> Column:
    """``scrub_number`` or ``read_number``; numeric input passes with NaN as null."""
    return scrub_number(c) if scrub else read_number(c)


def guarded_log(c: str | Column, offset: float = 0.0) -> Column:
    """ln(x + offset), null unless x + offset > 0."""
    x = _col(c) + F.lit(offset) if offset else _col(c)
    return F.when(x > 0, F.log(x))
