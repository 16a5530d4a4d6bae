"""The feeds' delimited-text dialect, parsed with native column expressions.

Fields are separated by ';'.  A double quote opens a quoted part anywhere in a
field and the next lone double quote closes it; inside, ';' is literal and
'""' is one quote; the quote characters themselves are dropped.  The bare
token NULL is null, a quoted "NULL" is the text NULL and an empty field is the
empty string.  One final carriage return is dropped.

The whole parse is three regular-expression calls per line (validate, split,
unquote), so it runs in the JVM inside whole-stage code generation.  Records whose
quoted parts span lines are put together by ``spindle.sources.records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.schemas import FEED_COLUMNS

# A quoted part: opening quote, any non-quote or doubled quote, closing quote.
# Possessive quantifiers keep the first (left-to-right) reading of the quotes.
_QUOTED = r'"(?:[^"]|"")*+"'
_FIELD = rf'(?:[^;"]++|{_QUOTED})*+'
_LINE = rf"^{_FIELD}(?:;{_FIELD})*+\z"
# A quoted part with its content, and whether a quote follows it directly
# (then the two quotes were an escaped quote).
_UNQUOTE = r'"([^"]*)"(?=("?))'


def _unquote(field: Column) -> Column:
    return F.when(field == "NULL", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(field, _UNQUOTE, "$1$2"))


def split_line(line: Column) -> tuple[Column, Column]:
    """(well_formed, fields) of one line; fields is null when a quoted part is
    left open."""
    text = F.regexp_replace(line, r"\r\z", "")
    well_formed = text.rlike(_LINE) & (text != "")
    raw = F.regexp_extract_all(F.concat(text, F.lit(";")), F.lit(f"({_FIELD});"), 1)
    fields = F.when(well_formed, F.transform(raw, _unquote))
    return well_formed, fields


def expected_count(feed: Column) -> Column:
    """Number of fields in a record of the feed."""
    expr = None
    for name, cols in FEED_COLUMNS.items():
        expr = (F.when(feed == name, len(cols)) if expr is None
                else expr.when(feed == name, len(cols)))
    return expr


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse delivered feed lines (header lines skipped).

    ``ok`` is true when every quoted part is closed and the field count is
    that of the line's feed; ``fields`` holds the values then, else null.
    """
    body = lines.where(F.col("line_no") > 1)
    well_formed, fields = split_line(F.col("line"))
    ok = well_formed & (F.size(fields) == expected_count(F.col("feed")))
    ok = F.coalesce(ok, F.lit(False))
    return body.select("line_id", "file_name", "line_no", "feed", ok.alias("ok"),
                       F.when(ok, fields).alias("fields"))


def bind_feed(parsed: DataFrame, feed: str) -> DataFrame:
    """The ok lines of one feed as its declared columns, all text, by position."""
    rows = parsed.where((F.col("feed") == feed) & F.col("ok"))
    cols = [F.col("fields")[i].alias(name) for i, name in enumerate(FEED_COLUMNS[feed])]
    return rows.select(*cols, F.col("file_name").alias("src_file"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse, with their file and line number."""
    return parsed.where(~F.col("ok")).select("line_id", "file_name", "line_no", "feed")
