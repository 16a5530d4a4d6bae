"""Text rules of the catalogue: genre lists, address and link patterns, titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-value pattern of a valid email address (case-sensitive): local part of
# ASCII letters, digits, . _ % + - and the Spanish accented letters, '@', a
# domain of the same letters without _ % +, then a dot and an ASCII top level
# of two or more letters that ends the value.
EMAIL_PATTERN = (
    r"^[A-Za-z0-9áÁéÉíÍóÓúÚüÜñÑ._%+-]+@[A-Za-z0-9áÁéÉíÍóÓúÚüÜñÑ.-]+\.[A-Za-z]{2,}\z"
)

# Whole-value pattern of a valid web link: lower-case http:// or https://, one
# character that is neither ASCII white space nor / $ . ? #, any one character,
# then no ASCII white space to the end.
URL_PATTERN = r"(?s)^(http|https)://[^\s/$.?#].[^\s]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_list(c) -> Column:
    """Bracketed genre-list text to an array of genre names.

    Brackets are stripped from both ends, every ' & ' is deleted, the rest is
    split at commas; each piece loses brackets at its ends, every single quote
    and surrounding spaces.  "['Folk, World, & Country']" gives Folk, World,
    Country; "['Stage & Screen']" gives StageScreen; '[]' gives no genres.
    """
    body = F.replace(F.btrim(_col(c), F.lit("[]")), F.lit(" & "), F.lit(""))
    pieces = F.when(body == "", F.array().cast("array<string>")).otherwise(
        F.split(body, ",", -1))
    return F.transform(
        pieces,
        lambda p: F.btrim(F.replace(F.btrim(p, F.lit("[]")), F.lit("'"), F.lit("")),
                          F.lit(" ")),
    )


def is_valid_email(c) -> Column:
    return _col(c).rlike(EMAIL_PATTERN)


def is_valid_url(c) -> Column:
    return _col(c).rlike(URL_PATTERN)


def _fold_title(title: str | None) -> str | None:
    if title is None:
        return None
    folded = unicodedata.normalize("NFKC", title).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normal_title(titles: pd.Series) -> pd.Series:
    """Merge key of a title: Unicode NFKC, full case folding, white space
    trimmed and inner runs collapsed to one space.  Spark has no full case
    folding or NFKC, so this small vectorised helper runs in the tasks."""
    return titles.map(_fold_title)
