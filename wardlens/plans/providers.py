"""Provider reports: workload, credentials, shared patients and care networks.

Counts are taken per provider id on the encounter side first, so the busiest
provider is reduced by map-side partial aggregation before any join, and the
provider names are attached to the (small) aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import equals_loosely, name_with_title
from wardlens.functions.validity import not_deleted, valid_encounter
from wardlens.operators.ranking import dense_rank_desc


def provider_encounter_counts(encounters: DataFrame, min_count: int | None = None) -> DataFrame:
    """Encounters per provider id (NULL and unknown ids included), busiest first.

    With ``min_count``, only providers with more than that many encounters.
    """
    counts = encounters.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n_encounters"))
    if min_count is not None:
        counts = counts.where(F.col("n_encounters") > min_count)
    return counts.orderBy(F.col("n_encounters").desc()).select("n_encounters", "provider_id")


def provider_workload_ranking(providers: DataFrame, encounters: DataFrame, as_of=None) -> DataFrame:
    """Valid encounters per provider name and title, providers without any kept, densely ranked.

    Namesakes with the same title merge into one group; the label is
    ``name,title`` and is NULL when the title is NULL.
    """
    counts = (
        encounters.where(valid_encounter(as_of) & F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_provider = providers.select("provider_id", "provider_nm", "title").join(counts, "provider_id", "left")
    groups = per_provider.groupBy("provider_nm", "title").agg(
        F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n_encounters")
    )
    ranked = dense_rank_desc(groups, "n_encounters", "ranking")
    return ranked.orderBy("ranking").select(
        name_with_title("provider_nm", "title").alias("name_title"), "n_encounters", "ranking"
    )


def encounters_by_title(encounters: DataFrame, providers: DataFrame, title: str = "RN",
                        as_of=None) -> DataFrame:
    """Valid encounters whose attending provider holds ``title`` (case and trailing spaces ignored)."""
    prov = providers.where(equals_loosely("title", title)).select("provider_id", "provider_nm", "title")
    enc = encounters.where(valid_encounter(as_of)).select("encounter_id", "provider_id")
    return enc.join(prov, "provider_id").select(
        "encounter_id", name_with_title("provider_nm", "title").alias("name_title")
    )


def encounters_by_title_grouped(encounters: DataFrame, providers: DataFrame, title: str = "RN",
                                as_of=None) -> DataFrame:
    """The same encounters, found by filtering grouped rows, ordered by provider name.

    The credential test is written on the grouped rows; the optimizer moves it
    below the grouping, so only matching providers are joined.
    """
    enc = encounters.where(valid_encounter(as_of)).select("encounter_id", "provider_id")
    grouped = (
        enc.join(providers.select("provider_id", "provider_nm", "title"), "provider_id")
        .select("encounter_id", "provider_nm", "title")
        .distinct()
        .where(equals_loosely("title", title))
    )
    return grouped.orderBy(F.lower("provider_nm"), "encounter_id").select(
        "encounter_id", name_with_title("provider_nm", "title").alias("name_title")
    )


def patients_of(encounters: DataFrame, provider_id: int = 1) -> DataFrame:
    """Distinct patients with any encounter of the provider, whatever its flags."""
    return encounters.where(F.col("provider_id") == provider_id).select("patient_id").distinct()


def shared_patients_valid(encounters: DataFrame, providers: DataFrame, provider_id: int = 1,
                          as_of=None) -> DataFrame:
    """Per other provider name, the (provider, patient) pairs shared with ``provider_id``.

    Only valid encounters of the other providers count. Unknown providers form
    one NULL-named group with 0; namesakes add up their pairs.
    """
    others = (
        encounters.where(
            valid_encounter(as_of) & F.col("provider_id").isNotNull() & (F.col("provider_id") != provider_id)
        )
        .select("provider_id", "patient_id")
        .join(patients_of(encounters, provider_id), "patient_id", "left_semi")
        .distinct()
    )
    named = others.join(providers.select("provider_id", "provider_nm"), "provider_id", "left")
    return named.groupBy("provider_nm").agg(F.count("provider_nm").alias("n_patients"))


def shared_patients_undeleted(encounters: DataFrame, providers: DataFrame, provider_id: int = 1) -> DataFrame:
    """Distinct patients each other known provider name shares with ``provider_id``, most first.

    Encounters of the other providers count when they are not deleted; their
    dates are not tested.
    """
    others = (
        encounters.where(
            not_deleted() & F.col("provider_id").isNotNull() & (F.col("provider_id") != provider_id)
        )
        .select("provider_id", "patient_id")
        .join(patients_of(encounters, provider_id), "patient_id", "left_semi")
        .distinct()
    )
    named = others.join(providers.select("provider_id", "provider_nm"), "provider_id")
    return (
        named.groupBy("provider_nm")
        .agg(F.countDistinct("patient_id").alias("n_patients"))
        .orderBy(F.col("n_patients").desc())
    )


def providers_per_patient(encounters: DataFrame, patients: DataFrame, as_of=None) -> DataFrame:
    """Distinct providers over each known patient's valid encounters, most first."""
    counts = (
        encounters.where(valid_encounter(as_of))
        .groupBy("patient_id")
        .agg(F.countDistinct("provider_id").alias("n_providers"))
    )
    return (
        counts.join(patients.select("patient_id", "patient_nm"), "patient_id")
        .orderBy(F.col("n_providers").desc(), "patient_id")
        .select("patient_id", "patient_nm", "n_providers")
    )


def provider_title_workload(providers: DataFrame, encounters: DataFrame, as_of=None) -> DataFrame:
    """Providers, valid encounters and distinct patients per stored credential, zeros kept."""
    prov = providers.select("provider_id", "title")
    n_providers = prov.groupBy("title").agg(F.count(F.lit(1)).alias("n_providers"))
    valid = encounters.where(valid_encounter(as_of) & F.col("provider_id").isNotNull()).select(
        "provider_id", "patient_id"
    )
    per_title = (
        valid.join(prov, "provider_id")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("n_enc"), F.countDistinct("patient_id").alias("n_pat"))
        .withColumnRenamed("title", "_title")
    )
    joined = n_providers.join(per_title, n_providers["title"].eqNullSafe(per_title["_title"]), "left")
    return joined.select(
        "title",
        "n_providers",
        F.coalesce(F.col("n_enc"), F.lit(0)).cast("long").alias("n_encounters"),
        F.coalesce(F.col("n_pat"), F.lit(0)).cast("long").alias("n_patients"),
    )


def provider_patient_panel(encounters: DataFrame, as_of=None) -> DataFrame:
    """Per provider and patient: valid encounters and the first and last admission."""
    return (
        encounters.where(valid_encounter(as_of) & F.col("provider_id").isNotNull())
        .groupBy("provider_id", "patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_encounters"),
            F.min("start_dts").alias("first_start"),
            F.max("start_dts").alias("last_start"),
        )
    )


def provider_monthly_workload(encounters: DataFrame, as_of=None) -> DataFrame:
    """Valid encounters and distinct patients per provider id and calendar month of admission."""
    return (
        encounters.where(valid_encounter(as_of) & F.col("provider_id").isNotNull())
        .groupBy("provider_id", F.trunc(F.to_date("start_dts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("patient_id").alias("n_patients"))
    )


def provider_namesake_groups(providers: DataFrame) -> DataFrame:
    """Provider names, compared exactly, held by two or more provider ids."""
    return (
        providers.groupBy("provider_nm")
        .agg(
            F.count("provider_id").alias("n_providers"),
            F.min("provider_id").alias("min_provider_id"),
            F.max("provider_id").alias("max_provider_id"),
            F.countDistinct("title").alias("n_titles"),
        )
        .where(F.col("n_providers") >= 2)
    )


def approx_patients_per_provider(encounters: DataFrame, as_of=None, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct patients per provider over valid encounters (HLL sketches).

    Each group keeps a bounded, mergeable sketch instead of its patient ids,
    so the cost does not grow with the busiest provider's patient count. Small
    groups stay in the sketch's exact list mode, so they are not off by one;
    ``lg_config_k`` 12 gives about 1.6% relative standard error for large ones.
    """
    return (
        encounters.where(valid_encounter(as_of) & F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k)).cast("double").alias("n_patients_approx"))
    )
