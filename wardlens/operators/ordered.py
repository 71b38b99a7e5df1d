"""Ordered computations within groups that stay balanced when one group is huge.

A plain window ``partitionBy(patient_id)`` sends every row of a patient to one
task, so a single frequent visitor holding a third of all rows would stall the
whole job. The operators here cut just such groups into slices of time:

1. Groups with more than ``HOT_ROWS`` rows are looked up. There are at most as
   many of them as there are millions of rows, so they are safe to broadcast.
2. Their rows get the day of their time as a slice; all other groups stay whole.
3. Each slice is summed up, and what all earlier slices amount to joins it as one
   extra row that comes first. A window over (group, slice) then gives every row
   the same value as a window over the whole group.

Slices depend on nothing but the rows, so there is no sampling and nothing to
store, and a lost executor recomputes the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows up to which a group is one task's work.
HOT_ROWS = 1_000_000
# Width of a slice where groups are ordered by a number instead of a time.
NUMBERS_PER_SLICE = 1024
# NULL sorts lowest, before every slice of a time or number.
_NULL_SLICE = -(1 << 62)

# An order is a sequence of (column name, descending) pairs. NULL always sorts
# as the lowest value: first when ascending, last when descending.
Order = Sequence[tuple[str, bool]]


def sort_exprs(order: Order) -> list[Column]:
    """Sort expressions of an order, NULL lowest."""
    return [F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first() for name, descending in order]


def slice_hot_groups(df: DataFrame, group_cols: Sequence[str], time_col: str) -> DataFrame:
    """Add ``_slice``: the slice of ``time_col`` for rows of hot groups, NULL for all others."""
    kind = df.schema[time_col].dataType
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        at = F.unix_date(F.to_date(time_col)).cast("long")
    else:
        at = F.floor(F.col(time_col) / NUMBERS_PER_SLICE)
    hot = df.groupBy(*[F.col(g).alias(f"_hot_{g}") for g in group_cols]).agg(F.count(F.lit(1)).alias("_n"))
    hot = hot.where(F.col("_n") > HOT_ROWS)
    same = [F.col(g).eqNullSafe(F.col(f"_hot_{g}")) for g in group_cols]
    sliced = F.when(F.col("_n").isNotNull(), F.coalesce(at, F.lit(_NULL_SLICE)))
    return df.join(F.broadcast(hot), same, "left").select(*df.columns, sliced.alias("_slice"))


def grouped_running(df: DataFrame, group_cols: Sequence[str], order: Order, value: Column, combine: str,
                    out_col: str, with_current: bool = False) -> DataFrame:
    """Add ``out_col``: ``value`` combined over the earlier rows of the same group, NULL where there are none.

    ``combine`` is ``sum``, ``max`` or ``last``, the value of the nearest earlier row that has one.
    ``with_current`` lets the row itself take part. ``order`` must be unique within a group for
    exact results, and for ``last`` all its columns must have one direction. A ``_slice`` column
    of :func:`slice_hot_groups` is used and kept.
    """
    sliced = df if "_slice" in df.columns else slice_hot_groups(df, group_cols, order[0][0])
    valued = sliced.withColumn("_value", value)
    descending = order[0][1]
    position = F.struct(*[F.col(name) for name, _ in order])
    if combine == "last":
        known = valued.where(F.col("_value").isNotNull())
        total = F.min_by("_value", position) if descending else F.max_by("_value", position)
    else:
        known, total = valued, getattr(F, combine)("_value")

    def combined(column: str) -> Column:
        return F.last(column, ignorenulls=True) if combine == "last" else getattr(F, combine)(column)

    per_slice = known.where(F.col("_slice").isNotNull()).groupBy(*group_cols, "_slice").agg(total.alias("_total"))
    if combine == "last":
        # Slices without a value still need what comes before them.
        every = valued.where(F.col("_slice").isNotNull()).select(*group_cols, "_slice").distinct()
        per_slice = per_slice.unionByName(every, allowMissingColumns=True).groupBy(*group_cols, "_slice").agg(
            F.max("_total").alias("_total")
        )
    earlier = Window.partitionBy(*group_cols).orderBy(*sort_exprs([("_slice", descending)])).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_slice.select(*group_cols, "_slice", combined("_total").over(earlier).alias("_value"), F.lit(False).alias("_is_row"))
    rows = valued.withColumn("_is_row", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    before = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_is_row", *sort_exprs(order))
        .rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    )
    return rows.withColumn(out_col, combined("_value").over(before)).where("_is_row").select(*sliced.columns, out_col)


def grouped_prefix_sum(df: DataFrame, group_cols: Sequence[str], order: Order, weight: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over earlier rows of the same group, 0 for the first.

    Rows that tie on the whole ``order`` count each other as earlier in an unspecified
    way, so give a unique order (or pre-aggregate ties) for exact results.
    """
    summed = grouped_running(df, group_cols, order, F.col(weight), "sum", out_col)
    return summed.select(*df.columns, F.coalesce(out_col, F.lit(0)).cast("long").alias(out_col))


def grouped_row_number(df: DataFrame, group_cols: Sequence[str], order: Order, out_col: str = "row_num") -> DataFrame:
    """``row_number()`` within each group; ``order`` must be unique within a group."""
    numbered = grouped_running(df, group_cols, order, F.lit(1), "sum", out_col, with_current=True)
    return numbered.select(*df.columns, F.col(out_col).cast("long").alias(out_col))


def grouped_next(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                 is_candidate: Column, value_cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """For each row, ``value_cols`` of the first candidate row after it in its group.

    Rows ascend by ``order_cols``, NULL first, which must be unique within a group. Candidates
    are the rows where ``is_candidate`` holds; the result columns are named ``prefix + value``
    and are NULL when no candidate follows.
    """
    candidate = F.when(is_candidate, F.struct(*[F.col(c) for c in value_cols]))
    looked = grouped_running(df, group_cols, [(c, True) for c in order_cols], candidate, "last", "_next")
    return looked.select(*df.columns, *[F.col("_next")[c].alias(prefix + c) for c in value_cols])


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times, in chunks so a huge count never builds one big array."""
    n = F.col(count_col).cast("long")
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk).cast("int")
    return chunks.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), size))).drop("_chunk", "_rep")
