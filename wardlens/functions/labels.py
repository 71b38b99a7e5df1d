"""Row labels: stay-duration text, admission periods and encounter defects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.dates import hours_crossed, ts_literal
from wardlens.functions.validity import as_of_column

# Texts of the stay-duration label, in the order its tests are made.
HOURS_IMPOSSIBLE = " hours: Not possible!"
HOURS = " hours"
FUTURE_START = "Future start date: Not possible!"
FUTURE_END = "Future end date: Not possible!"
UNKNOWN = "UNKNOWN"

# Kinds of stay-duration label, as reported by the duration summary.
DURATION_KINDS = [
    "hours",
    "hours: Not possible!",
    "Future start date: Not possible!",
    "Future end date: Not possible!",
    "UNKNOWN",
]


def duration_kind(start: str = "start_dts", end: str = "end_dts", as_of=None) -> Column:
    """Which duration label an encounter gets; the first test that holds wins.

    A comparison with NULL is false, so a past stay of zero length, or one with
    a missing time and nothing in the future, is ``UNKNOWN``.
    """
    s, e, now = F.col(start), F.col(end), as_of_column(as_of)
    return (
        F.when(s > e, F.lit(DURATION_KINDS[1]))
        .when(s < e, F.lit(DURATION_KINDS[0]))
        .when(s > now, F.lit(FUTURE_START))
        .when(e > now, F.lit(FUTURE_END))
        .otherwise(F.lit(UNKNOWN))
    )


def duration_label(start: str = "start_dts", end: str = "end_dts", as_of=None) -> Column:
    """Stay length in hour boundaries, or the reason no length is possible."""
    s, e, now = F.col(start), F.col(end), as_of_column(as_of)
    h = hours_crossed(s, e).cast("string")
    return (
        F.when(s > e, F.concat(h, F.lit(HOURS_IMPOSSIBLE)))
        .when(s < e, F.concat(h, F.lit(HOURS)))
        .when(s > now, F.lit(FUTURE_START))
        .when(e > now, F.lit(FUTURE_END))
        .otherwise(F.lit(UNKNOWN))
    )


def admission_period(start: str = "start_dts", cut_years: tuple[int, int] = (2005, 2011)) -> Column:
    """Period of an admission: before the first cut year, between the cuts, or after.

    With cuts 2005 and 2011 the labels are ``1:Before 2005``, ``2:2005-2010``
    and ``3:After 2010``; each period is half-open at its upper end.
    """
    first, second = cut_years
    lo = ts_literal(f"{first:04d}-01-01")
    hi = ts_literal(f"{second:04d}-01-01")
    s = F.col(start)
    return (
        F.when(s < lo, F.lit(f"1:Before {first}"))
        .when((s >= lo) & (s < hi), F.lit(f"2:{first}-{second - 1}"))
        .when(s >= hi, F.lit(f"3:After {second - 1}"))
        .otherwise(F.lit("UNKNOWN"))
    )


# Defects an encounter record can carry, in reporting order.
DEFECTS = [
    "deleted",
    "deleted_unknown",
    "no_start",
    "future_start",
    "no_end",
    "end_before_start",
    "future_end",
    "unknown_patient",
    "unknown_provider",
    "unknown_department",
]


def defect_tests(as_of=None, has_patient: str = "has_patient", has_provider: str = "has_provider",
                 has_department: str = "has_department") -> dict[str, Column]:
    """One non-NULL boolean per defect; the ``has_*`` columns flag a matched reference."""
    now = as_of_column(as_of)
    s, e, d = F.col("start_dts"), F.col("end_dts"), F.col("deleted_ind")

    def holds(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return {
        "deleted": holds(d == 1),
        "deleted_unknown": d.isNull(),
        "no_start": s.isNull(),
        "future_start": holds(s > now),
        "no_end": e.isNull(),
        "end_before_start": holds(e < s),
        "future_end": holds(e > now),
        "unknown_patient": ~holds(F.col(has_patient)),
        "unknown_provider": ~holds(F.col(has_provider)),
        "unknown_department": ~holds(F.col(has_department)),
    }


def defect_list(tests: dict[str, Column]) -> Column:
    """Names of the defects that hold, comma-joined in reporting order; '' when none."""
    return F.concat_ws(",", *[F.when(tests[name], F.lit(name)) for name in DEFECTS])
