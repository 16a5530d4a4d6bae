"""Strict conversions from feed text to the catalogue's typed columns.

All conversions are native column expressions, so they stay inside whole-stage
code generation.  A value that does not convert becomes null; the audits report
those rows (a null input stays null and is never a failure).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindle.schemas import CONDITION_GRADES, FORMAT_LABELS

# ASCII white space removed around integer text: space, tab, LF, CR, VT, FF.
ASCII_SPACE = " \t\n\r\x0b\x0c"
_INT_TEXT = r"^[+-]?[0-9]+\z"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c) -> Column:
    """Text to 32-bit integer: optional sign and decimal digits, surrounding
    ASCII white space ignored ('0' -> 0, ' 1987' -> 1987); anything else
    ('1987.0', '19x7', '', out of range) -> null."""
    t = F.btrim(_col(c), F.lit(ASCII_SPACE))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def to_long(c) -> Column:
    """Text to 64-bit integer, by the rules of ``to_int``."""
    t = F.btrim(_col(c), F.lit(ASCII_SPACE))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def to_format(c) -> Column:
    """Keep a format label only when it is one of the known labels exactly."""
    c = _col(c)
    return F.when(c.isin(*FORMAT_LABELS), c)


def to_condition(c) -> Column:
    """Keep a condition grade only when it is one of the known grades exactly."""
    c = _col(c)
    return F.when(c.isin(*CONDITION_GRADES), c)


def duration_seconds(c) -> Column:
    """'m:ss' to seconds: the text before the first colon times 60 plus the text
    between the first and second colon.  '3:75' -> 255, '1:02:03' -> 62,
    '-1:30' -> -30; '245' and '' fail (null)."""
    c = _col(c)
    minutes = to_int(F.split_part(c, F.lit(":"), F.lit(1))).cast("long")
    seconds = to_int(F.split_part(c, F.lit(":"), F.lit(2))).cast("long")
    total = minutes * 60 + seconds
    return F.when(total.between(_INT_MIN, _INT_MAX), total.cast("int"))


def converts(raw, typed) -> Column:
    """True unless a non-null text failed its conversion."""
    return _col(raw).isNull() | _col(typed).isNotNull()
