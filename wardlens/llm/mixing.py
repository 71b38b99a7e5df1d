"""Mixing document sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. A source whose target exceeds its own
size first contributes complete epochs; the rest of its target is a fraction of
one more epoch. For that fraction every document draws an exponential key scaled
by its quality weight, and the documents with the smallest keys whose sizes add up
to the remaining budget are taken (Efraimidis-Spirakis sampling). The last gap is
closed by the document that fits it best.

A source may hold most documents, so its keys are cut into many ranges. Running
totals are taken over ranges first and then inside each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.workdir import Scratch

WORDS = r"[^\x20\x09-\x0D]+"
# Ranges that the sampling keys of one source are cut into.
KEY_RANGES = 4096


def prose_likeness(text: Column, size: Column) -> Column:
    """Quality weight in (0, 1]: near 1 for words of usual length, low for strings of signs or endless words."""
    mean_length = F.length(text) / F.greatest(size, F.lit(1))
    return 1 / (1 + F.pow((mean_length - 6.5) / 6, F.lit(2)))


def source_targets(sources: DataFrame, weights: tuple[float, ...], total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size, ...)``, one row per source.

    Sources in code-point order, NULL last, take the weights in turn. They share
    ``total_share`` of all words by weight, but none more than ``max_epochs`` times
    its size; what that frees is shared again by weight. The common level per unit
    of weight is the highest that any number of capped sources gives.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), "_key")
    capped_before = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_cap", cap)
        .withColumn("_level", (total - capped_before) / open_weight)
        .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
        .drop("_weight", "_cap", "_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """How much of every row of ``docs`` (``doc_id``, ``source``, ``text``) the mix takes.

    Returns ``doc_id, size, source_size, target, taken, copies``: words of the text,
    words of its source, the source's target, words taken, and how often the whole
    document is taken. The same input and ``seed`` give the same mix.

    A NULL text has no words. A NULL source is a source of its own, and so is an
    empty one. Documents without words follow their keys like any other. Rows that
    repeat a ``doc_id`` are drawn together. Other columns are ignored; an empty
    table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    keyed = (
        docs.select("doc_id", "source", size.alias("size"), F.coalesce("text", F.lit("")).alias("_text"))
        .select("*", (-F.log(uniform) / prose_likeness(F.col("_text"), F.col("size"))).alias("_draw"))
        .select(
            "doc_id",
            "size",
            "source",
            # NULL and every text stay apart in one never-NULL join key.
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"),
            "_draw",
            F.floor((1 - F.exp(-F.col("_draw"))) * KEY_RANGES).alias("_range"),
        )
    )
    keyed = scratch.store(keyed)
    ranges = keyed.groupBy("_key", "_range").agg(F.first("source").alias("source"), F.sum("size").alias("_words"))
    ranges = scratch.store(ranges)
    sources = ranges.groupBy("_key").agg(F.first("source").alias("source"), F.sum("_words").alias("source_size"))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budgets = (
        source_targets(sources, weights, total_share, max_epochs)
        .withColumn("_epochs", epochs)
        .withColumn("_budget", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .drop("source")
    )
    before = F.sum("_words").over(Window.partitionBy("_key").orderBy("_range")) - F.col("_words")
    ranges = scratch.store(ranges.select("_key", "_range", before.alias("_before")).join(budgets, "_key"))

    running = F.col("_before") + F.sum("size").over(Window.partitionBy("_key", "_range").orderBy("_draw", "doc_id"))
    drawn = scratch.store(
        keyed.drop("source").join(ranges, ["_key", "_range"]).withColumn("_drawn", running <= F.col("_budget"))
    )
    gaps = drawn.groupBy("_key").agg(
        (F.first("_budget") - F.sum(F.when(F.col("_drawn"), F.col("size")).otherwise(0))).alias("_gap")
    )
    range_gaps = scratch.store(ranges.select("_key", "_range").join(gaps, "_key"))
    misfit = F.abs(F.col("size") - F.col("_gap"))
    closing = (
        drawn.where(~F.col("_drawn"))
        .join(range_gaps, ["_key", "_range"])
        .where(misfit < F.col("_gap"))
        .groupBy("_key")
        .agg(F.min(F.struct(misfit.alias("misfit"), "_draw", "_range", "doc_id")).alias("c"))
        .select("_key", "c._range", "c.doc_id", F.lit(True).alias("_closing"))
    )
    copies = F.col("_epochs") + (F.col("_drawn") | F.coalesce("_closing", F.lit(False))).cast("long")
    mixed = (
        drawn.join(scratch.store(closing), ["_key", "_range", "doc_id"], "left")
        .withColumn("copies", copies)
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
        )
        .checkpoint()
    )
    scratch.remove()
    return mixed


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``mix`` takes its document, in their own columns."""
    copies = mix.groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    copies = copies.withColumnRenamed("doc_id", "_doc_id")
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_doc_id")))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
