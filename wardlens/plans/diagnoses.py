"""Diagnosis reports: cohorts, usage counts, entry audits and title look-ups.

The bridge table ``encounter_diagnoses`` is the largest table. It is reduced
(counted per diagnosis, or de-duplicated per encounter) before it meets the
diagnosis names, which are a small lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.dates import hours_crossed
from wardlens.functions.text import contains_ignoring_case, equals_loosely, in_loosely, length_without_trailing_spaces
from wardlens.functions.validity import as_of_column, valid_encounter


def diagnosis_cohort(encounters: DataFrame, patients: DataFrame, encounter_diagnoses: DataFrame,
                     diagnoses: DataFrame, providers: DataFrame, title: str = "Hypertension",
                     as_of=None) -> DataFrame:
    """Distinct patient name, admission and provider name of valid encounters carrying ``title``.

    Every diagnosis whose title matches (case and trailing spaces ignored)
    counts; unknown patients or providers give NULL names.
    """
    matching = diagnoses.where(equals_loosely("title", title)).select("diagnosis_id")
    diagnosed = (
        encounter_diagnoses.join(matching, "diagnosis_id", "left_semi")
        .select("encounter_id")
        .distinct()
    )
    enc = (
        encounters.where(valid_encounter(as_of))
        .select("encounter_id", "patient_id", "provider_id", "start_dts")
        .join(diagnosed, "encounter_id", "left_semi")
    )
    named = enc.join(patients.select("patient_id", "patient_nm"), "patient_id", "left").join(
        providers.select("provider_id", "provider_nm"), "provider_id", "left"
    )
    return named.select("patient_nm", "start_dts", "provider_nm").distinct()


def _with_counts(diagnoses: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        diagnoses.select("diagnosis_id", "code", "title")
        .join(counts, "diagnosis_id", "left")
        .select("code", "title", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n_diagnosed"))
        .orderBy(F.col("n_diagnosed").desc())
    )


def diagnosis_counts_all(diagnoses: DataFrame, encounter_diagnoses: DataFrame) -> DataFrame:
    """Bridge rows per diagnosis, unused diagnoses with 0, whatever the encounter's state."""
    counts = encounter_diagnoses.groupBy("diagnosis_id").agg(F.count(F.lit(1)).alias("n"))
    return _with_counts(diagnoses, counts)


def valid_bridge_counts(encounter_diagnoses: DataFrame, encounters: DataFrame, as_of=None) -> DataFrame:
    """Bridge rows over valid encounters per diagnosis id that has any."""
    valid_ids = encounters.where(valid_encounter(as_of)).select("encounter_id")
    return (
        encounter_diagnoses.join(valid_ids, "encounter_id", "left_semi")
        .groupBy("diagnosis_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def diagnosis_counts_valid(diagnoses: DataFrame, encounter_diagnoses: DataFrame, encounters: DataFrame,
                           as_of=None) -> DataFrame:
    """Bridge rows per diagnosis over valid encounters only, unused diagnoses with 0."""
    return _with_counts(diagnoses, valid_bridge_counts(encounter_diagnoses, encounters, as_of))


def unused_diagnoses(diagnoses: DataFrame, encounter_diagnoses: DataFrame, encounters: DataFrame,
                     as_of=None) -> DataFrame:
    """Diagnoses never recorded on a valid encounter."""
    used = valid_bridge_counts(encounter_diagnoses, encounters, as_of).select("diagnosis_id")
    return diagnoses.join(used, "diagnosis_id", "left_anti").select("code", "title", F.lit(0).cast("long").alias("n_diagnosed"))


def diagnosis_entered_by(encounter_diagnoses: DataFrame) -> DataFrame:
    """Who entered each bridge row, as text, '?' when unknown; sorted descending as text."""
    entered = F.coalesce(F.col("entered_by_provider_id").cast("string"), F.lit("?"))
    return encounter_diagnoses.select(
        "encounter_id", "encounter_diagnoses_id", "diagnosis_id", entered.alias("entered_by")
    ).orderBy(F.col("entered_by").desc(), "encounter_diagnoses_id")


def diagnoses_in_title_list(diagnoses: DataFrame,
                            titles: Sequence[str] = ("Shortness of breath", "Chest pain")) -> DataFrame:
    """Diagnoses whose title is one of ``titles`` (case and trailing spaces ignored)."""
    return diagnoses.where(in_loosely("title", titles)).select("diagnosis_id", "code", "title")


def diagnoses_title_like(diagnoses: DataFrame, fragment: str = "HYPER") -> DataFrame:
    """Diagnoses whose title contains ``fragment``, ignoring case."""
    return diagnoses.where(contains_ignoring_case("title", fragment)).select("diagnosis_id", "code", "title")


def diagnoses_title_not_like(diagnoses: DataFrame, fragment: str = "HYPER") -> DataFrame:
    """Diagnoses whose title does not contain ``fragment``, ignoring case."""
    return diagnoses.where(~contains_ignoring_case("title", fragment)).select("diagnosis_id", "code", "title")


def diagnoses_by_title_desc(diagnoses: DataFrame) -> DataFrame:
    """All diagnoses sorted by title descending, ignoring case."""
    return diagnoses.orderBy(F.lower("title").desc()).select("diagnosis_id", "code", "title")


def diagnosis_title_text_forms(diagnoses: DataFrame) -> DataFrame:
    """Standard text transforms of every title: case, length, trims, slices, replacement."""
    t = F.col("title")
    return diagnoses.select(
        "diagnosis_id",
        F.upper(t).alias("title_upper"),
        F.lower(t).alias("title_lower"),
        length_without_trailing_spaces(t).alias("title_len"),
        F.ltrim(t).alias("title_ltrim"),
        F.substring(t, 1, 2).alias("title_substring"),
        F.left(t, F.lit(2)).alias("title_left"),
        F.replace(t, F.lit("LO"), F.lit("P!")).alias("title_replaced"),
    )


def diagnosis_cohort_sizes(diagnoses: DataFrame, encounter_diagnoses: DataFrame, encounters: DataFrame,
                           as_of=None) -> DataFrame:
    """Per diagnosis: distinct valid encounters carrying it and their distinct patients."""
    pairs = encounter_diagnoses.select("encounter_id", "diagnosis_id").distinct()
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id")
    sizes = (
        pairs.join(valid, "encounter_id")
        .groupBy("diagnosis_id")
        .agg(F.count(F.lit(1)).alias("n_enc"), F.countDistinct("patient_id").alias("n_pat"))
    )
    return diagnoses.select("diagnosis_id", "code", "title").join(sizes, "diagnosis_id", "left").select(
        "diagnosis_id",
        "code",
        "title",
        F.coalesce(F.col("n_enc"), F.lit(0).cast("long")).alias("n_encounters"),
        F.coalesce(F.col("n_pat"), F.lit(0).cast("long")).alias("n_patients"),
    )


def diagnosis_monthly_incidence(encounter_diagnoses: DataFrame, encounters: DataFrame, as_of=None) -> DataFrame:
    """New cases per diagnosis and month: patients whose first valid encounter carrying it began then.

    Each (patient, diagnosis) pair is reduced to its earliest admission first,
    so a patient with many visits adds one row per diagnosis, not per visit.
    """
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id", "start_dts")
    first = (
        encounter_diagnoses.select("encounter_id", "diagnosis_id")
        .join(valid, "encounter_id")
        .groupBy("patient_id", "diagnosis_id")
        .agg(F.min("start_dts").alias("first_start"))
    )
    return first.groupBy("diagnosis_id", F.trunc(F.to_date("first_start"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_new_patients")
    )


def diagnosis_co_occurrence(encounter_diagnoses: DataFrame, encounters: DataFrame, diagnoses: DataFrame,
                            title: str = "Hypertension", as_of=None) -> DataFrame:
    """Other diagnoses of one diagnosis cohort: how many of its patients carry each, and what share.

    The cohort is the patients with a valid encounter carrying a diagnosis whose
    title matches ``title`` (case and trailing spaces ignored). Every other
    diagnosis recorded on their valid encounters is counted once per patient.
    The cohort is a semi join, so no pairs of diagnoses are ever formed; its
    size is counted once and divides the counts as a constant.
    """
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id")
    carried = encounter_diagnoses.select("encounter_id", "diagnosis_id").join(valid, "encounter_id").select(
        "patient_id", "diagnosis_id"
    ).distinct()
    matching = diagnoses.where(equals_loosely("title", title)).select("diagnosis_id")
    cohort = carried.join(matching, "diagnosis_id", "left_semi").select("patient_id").distinct()
    others = carried.join(matching, "diagnosis_id", "left_anti").join(
        cohort, "patient_id", "left_semi"
    )
    counts = others.groupBy("diagnosis_id").agg(F.count(F.lit(1)).alias("n_patients"))
    named = counts.join(diagnoses.select("diagnosis_id", "code", "title"), "diagnosis_id", "left")
    cohort_size = cohort.count()
    return named.select(
        "diagnosis_id", "code", "title", "n_patients",
        (F.col("n_patients") / F.lit(max(cohort_size, 1))).cast("double").alias("cohort_share"),
    )


def approx_diagnosis_patient_counts(encounter_diagnoses: DataFrame, encounters: DataFrame, as_of=None,
                                    lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct patients per diagnosis id over valid encounters (HLL sketches)."""
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id")
    return (
        encounter_diagnoses.select("encounter_id", "diagnosis_id")
        .join(valid, "encounter_id")
        .groupBy("diagnosis_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k)).cast("double").alias("n_patients_approx"))
    )


def entered_by_vs_attending(encounter_diagnoses: DataFrame, encounters: DataFrame) -> DataFrame:
    """Whether each diagnosis of an existing encounter was entered by its attending provider."""
    attending = encounters.select("encounter_id", F.col("provider_id").alias("attending_provider_id"))
    return encounter_diagnoses.select(
        "encounter_diagnoses_id", "encounter_id", "entered_by_provider_id"
    ).join(attending, "encounter_id").select(
        "encounter_diagnoses_id",
        "encounter_id",
        "attending_provider_id",
        "entered_by_provider_id",
        (F.col("attending_provider_id") == F.col("entered_by_provider_id")).alias("same_provider"),
    )


def diagnosis_stay_profile(diagnoses: DataFrame, encounter_diagnoses: DataFrame, encounters: DataFrame,
                           as_of=None) -> DataFrame:
    """Per diagnosis, the ended valid stays that carry it and their median and 90th percentile hours.

    Stays are counted per length first, so the running count that finds the
    percentiles covers a diagnosis's distinct lengths, not its stays.
    """
    ended = (F.col("end_dts") >= F.col("start_dts")) & (F.col("end_dts") <= as_of_column(as_of))
    stays = encounters.where(valid_encounter(as_of) & ended).select(
        "encounter_id", hours_crossed("start_dts", "end_dts").alias("hours")
    )
    carried = encounter_diagnoses.select("encounter_id", "diagnosis_id").distinct().join(stays, "encounter_id")
    lengths = carried.groupBy("diagnosis_id", "hours").agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("diagnosis_id").orderBy("hours"))
    total = F.sum("n").over(Window.partitionBy("diagnosis_id"))
    profile = lengths.select("diagnosis_id", "hours", "n", up_to.alias("up_to"), total.alias("total")).groupBy(
        "diagnosis_id"
    ).agg(
        F.sum("n").alias("n_stays"),
        F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("hours"))).alias("median_hours"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("hours"))).alias("p90_hours"),
    )
    return diagnoses.join(profile, "diagnosis_id", "left").select(
        "diagnosis_id", "code", "title", F.coalesce("n_stays", F.lit(0)).alias("n_stays"), "median_hours", "p90_hours"
    )


def entry_handoff_counts(encounter_diagnoses: DataFrame, encounters: DataFrame) -> DataFrame:
    """Diagnosis rows that one provider entered on another's encounters, per pair of the two."""
    attended = encounters.select("encounter_id", F.col("provider_id").alias("attending_provider_id"))
    return (
        encounter_diagnoses.select("encounter_id", "entered_by_provider_id")
        .join(attended, "encounter_id")
        .where(F.col("attending_provider_id") != F.col("entered_by_provider_id"))
        .groupBy("attending_provider_id", "entered_by_provider_id")
        .agg(F.count(F.lit(1)).alias("n_diagnoses"))
    )
