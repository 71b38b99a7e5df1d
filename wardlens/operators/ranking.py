"""Rankings that hold ties, built from aggregates rather than whole-group windows.

Per-patient rankings only need how many encounters share each start time, so
they aggregate first (map-side partial aggregation absorbs a frequent visitor)
and rank the much smaller (patient, start) table. Global dense ranks of counts
rank the distinct count values, of which there are few: counts summing to N
take at most sqrt(2N) + 1 distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.ordered import grouped_prefix_sum


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "ranking") -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col`` (a count), 1 for the largest.

    Only the distinct values are ranked in one task; counts that sum to N have
    at most sqrt(2N) + 1 distinct values, which bounds the broadcast table.
    """
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = values.withColumn(
        rank_col, F.dense_rank().over(Window.orderBy(F.col(value_col).desc())).cast("long")
    )
    return df.join(F.broadcast(ranked), on=value_col, how="left")


def first_rank_ties(df: DataFrame, group_cols: Sequence[str], order_col: str,
                    latest: bool, count_col: str = "n_tied") -> DataFrame:
    """Per group, the rank-1 value of ``order_col`` and how many rows hold it.

    NULL counts as the lowest value: it wins the earliest ranking whenever a
    group has one and wins the latest only when every value is NULL.
    Returns ``group_cols + [order_col, count_col]``, one row per group.
    """
    per_value = df.groupBy(*group_cols, order_col).agg(F.count(F.lit(1)).alias(count_col))
    key = F.struct(
        F.col(order_col).isNotNull().alias("dated"),
        F.col(order_col).alias("value"),
        F.col(count_col).alias("n"),
    )
    pick = F.max(key) if latest else F.min(key)
    best = per_value.groupBy(*group_cols).agg(pick.alias("_best"))
    return best.select(
        *group_cols, F.col("_best.value").alias(order_col), F.col("_best.n").alias(count_col)
    )


def tie_ranks(df: DataFrame, group_cols: Sequence[str], order_col: str, descending: bool,
              rank_col: str = "rank", count_col: str = "n_tied") -> DataFrame:
    """Per group and value of ``order_col``: the SQL ``RANK()`` of that value and its row count.

    The rank is 1 plus the rows of the group ordered before the value (NULL
    lowest), so equal values share a rank and leave a gap after them.
    """
    per_value = df.groupBy(*group_cols, order_col).agg(F.count(F.lit(1)).alias(count_col))
    before = grouped_prefix_sum(per_value, group_cols, [(order_col, descending)], count_col, "_before")
    return before.withColumn(rank_col, F.col("_before") + 1).drop("_before")
