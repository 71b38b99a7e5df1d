"""Text matching rules for clinical names, titles and credentials.

Titles and credentials are compared the way the hospital's database compares
them: case does not matter and trailing spaces do not matter, but leading
spaces, punctuation and accents do. Fragment searches ignore case only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c) -> Column:
    """Lower case without trailing spaces: the comparison key of titles and credentials."""
    return F.lower(F.rtrim(_col(c)))


def equals_loosely(c, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces."""
    return match_key(c) == match_key(F.lit(value))


def in_loosely(c, values: Iterable[str]) -> Column:
    """``c`` equals one of ``values`` ignoring case and trailing spaces."""
    keys = [match_key(F.lit(v)) for v in values]
    return match_key(c).isin(*keys)


def contains_ignoring_case(c, fragment: str) -> Column:
    """``c`` contains ``fragment`` anywhere, ignoring case; no wildcard characters."""
    return F.lower(_col(c)).contains(F.lower(F.lit(fragment)))


def length_without_trailing_spaces(c) -> Column:
    """Characters (code points) before any trailing spaces, as ``bigint``."""
    return F.length(F.rtrim(_col(c))).cast("long")


def name_key(c) -> Column:
    """Normal form of a person's name: trimmed, inner space runs collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), " +", " "))


def name_with_title(name, title) -> Column:
    """``name,title`` with no space; NULL when either part is NULL."""
    return F.concat(_col(name), F.lit(","), _col(title))
