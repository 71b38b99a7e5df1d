"""Join helpers."""


from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def presence_flag(keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``(key, flag=true)`` for every distinct non-NULL key, ready for a left join."""
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
