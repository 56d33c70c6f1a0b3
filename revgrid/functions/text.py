"""Text rules: missing-value tokens, Unicode white space and number-shaped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell tokens that mean "missing" (matched exactly, case-sensitive).
NULL_TOKENS = ("NA", "N/A", "")

# Unicode white space: every character for which Python's str.isspace() is
# true, in code-point order (U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A whole number: optional sign, digits, optionally a point and only zeros.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or empty once white space is stripped."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def whole_number(c: str | Column) -> Column:
    """Parse number-shaped text as a BIGINT (``'7.0'`` gives 7); else null."""
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0*$", "")
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("long"))


def decimal_number(c: str | Column) -> Column:
    """Parse plain decimal text (sign, point and exponent allowed) as a DOUBLE; else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER_PATTERN), c.try_cast("double"))


def is_nan_or_null(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | F.isnan(c)
