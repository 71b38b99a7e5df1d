"""Merging versioned rows: the newest version of each key wins.

The encounter change feed delivers whole new versions of encounter rows.
Merging keeps, per key, the row with the greatest version time; a base row
without a version time loses to any feed row. Only the feed is aggregated (a
key that changes very often is reduced map-side); the current table, whose
keys are unique, meets it in one outer join, so the large side is shuffled
once and never sorted for an aggregation. Arrival order never matters: a late
row still wins if it is the newest, and a stale one never replaces a newer row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands in for a missing version time when versions are compared.
_NO_VERSION = "0001-01-01 00:00:00"


def latest_versions(rows: DataFrame, key: str, version_col: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``version_col``.

    A NULL version is older than any non-NULL one. Rows equal in key and
    version must be identical copies, so which copy survives does not matter.
    """
    payload = [c for c in columns if c not in (key, version_col)]
    newest = F.max(
        F.struct(
            F.col(version_col).isNotNull().alias("_has_version"),
            F.col(version_col).alias(version_col),
            *[F.col(c).alias(c) for c in payload],
        )
    ).alias("_v")
    merged = rows.groupBy(key).agg(newest)
    return merged.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in columns])


def merge_versions(base: DataFrame, updates: DataFrame, key: str, version_col: str,
                   columns: Sequence[str]) -> DataFrame:
    """Apply ``updates`` to ``base``: every key of either side, newest version winning.

    ``base`` holds at most one row per key and may lack ``version_col`` (its
    rows then carry NULL versions).
    """
    version_type = updates.schema[version_col].dataType
    if version_col not in base.columns:
        base = base.withColumn(version_col, F.lit(None).cast(version_type))
    newest = latest_versions(updates.select(*columns), key, version_col, columns)
    b = base.select(*columns).alias("b")
    u = newest.alias("u")
    floor = F.lit(_NO_VERSION).cast(version_type)
    take_update = F.col(f"u.{key}").isNotNull() & (
        F.col(f"b.{key}").isNull()
        | (F.coalesce(F.col(f"u.{version_col}"), floor) >= F.coalesce(F.col(f"b.{version_col}"), floor))
    )
    joined = b.join(u, F.col(f"b.{key}") == F.col(f"u.{key}"), "full")
    return joined.select(*[
        F.when(take_update, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in columns
    ])
