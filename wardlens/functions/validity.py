"""The encounter validity rule and the report cut-off time.

An encounter counts in the clinical reports when it is not soft-deleted and
has an admission time that is not in the future. A NULL deletion flag is not
"not deleted": a comparison with NULL is never true, so such rows are invalid.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of=None) -> Column:
    """The cut-off as a ``timestamp_ntz`` literal; ``None`` means the current local time.

    Literals are folded at planning time, so predicates on them reach the
    Parquet scan as pushed filters.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    elif isinstance(as_of, _dt.date):
        as_of = f"{as_of.isoformat()} 00:00:00"
    return F.lit(str(as_of)).cast("timestamp_ntz")


def valid_encounter(as_of=None, start: str = "start_dts", deleted: str = "deleted_ind") -> Column:
    """Filter predicate: not deleted (flag non-NULL and not 1), dated, not in the future.

    Evaluates to NULL for a NULL flag, which a filter treats as false. Use
    :func:`is_valid_encounter` where a true/false column is needed.
    """
    start_c = F.col(start)
    return (F.col(deleted) != 1) & start_c.isNotNull() & (start_c <= as_of_column(as_of))


def is_valid_encounter(as_of=None, start: str = "start_dts", deleted: str = "deleted_ind") -> Column:
    """The validity rule as a non-NULL boolean column."""
    return F.coalesce(valid_encounter(as_of, start, deleted), F.lit(False))


def not_deleted(deleted: str = "deleted_ind") -> Column:
    """Undeleted: the flag is present and is not 1."""
    return F.col(deleted) != 1
