"""The cut-off time of runs that may be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardlens.functions.validity import as_of_column


def fixed_cut_off(spark: SparkSession, root: str, as_of=None, finished: Callable[[str], bool] = lambda cut_off: False) -> str:
    """The cut-off of a restartable run: the one it was started with, else ``as_of``, else the current time.

    It is stored under ``root``, so that a resumed run keeps the cut-off of its first start. Once
    ``finished`` says that the run with the stored cut-off is complete, a new run begins.
    """
    path = f"{root.rstrip('/')}/_cut_off"
    try:
        stored = spark.read.schema("as_of string").json(path).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = None
    if stored is None or finished(stored.as_of):
        stored = spark.range(1).select(as_of_column(as_of).cast("string").alias("as_of")).first()
        spark.createDataFrame([stored], "as_of string").coalesce(1).write.mode("overwrite").json(path)
    return stored.as_of
