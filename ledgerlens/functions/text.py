"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Spark's trim() only strips ASCII spaces unless told more, but
# collector text carries tabs and no-break spaces that Python's str.strip removes.
# Trimming these characters is far cheaper than a pattern, which is tried at every place.
_WS = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
       "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def utrim(col) -> Column:
    """Strip leading and trailing Unicode white space (like Python's ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_WS))


def blank_to_null(col) -> Column:
    c = utrim(col)
    return F.when(c != "", c)


def has_unicode_digit(col) -> Column:
    """True when text holds any decimal digit, Thai and other scripts included."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\p{Nd}")


def utrim_sql(expr: str) -> str:
    """``utrim`` as Spark SQL text."""
    return f"btrim({expr}, '{_WS}')"
