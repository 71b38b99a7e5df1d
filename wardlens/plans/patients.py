"""Patient reports: first and latest visits, rankings, ages, record numbers and genders.

Per-patient rankings aggregate encounters per (patient, start time) first and
rank that smaller table with sliced prefix sums, so a frequent visitor
is spread over many tasks; rows of tied encounters are re-emitted from the
tie counts instead of re-joining the encounter table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import DAYS_PER_YEAR, HOURS_PER_YEAR, days_crossed, hours_crossed, years_crossed
from wardlens.functions.text import name_key
from wardlens.functions.validity import as_of_column, is_valid_encounter, valid_encounter
from wardlens.operators.ordered import grouped_next, grouped_row_number, repeat_rows
from wardlens.operators.ranking import first_rank_ties, tie_ranks
from wardlens.sources.staging import staged_table

_PATIENT_COLUMNS = ["patient_id", "patient_nm", "dob", "gender_cd"]


def _rank_one_rows(encounters: DataFrame, patients: DataFrame, latest: bool) -> DataFrame:
    best = first_rank_ties(encounters.select("patient_id", "start_dts"), ["patient_id"], "start_dts", latest)
    named = best.join(patients.select("patient_id", "patient_nm"), "patient_id")
    return repeat_rows(named, "n_tied").select(
        "patient_id", "patient_nm", "start_dts", F.lit(1).cast("long").alias("enc_rnk")
    )


def first_encounters(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each known patient's earliest encounter, ties kept, oldest first.

    No validity test; a NULL start ranks lowest, so a patient with one returns it.
    """
    return _rank_one_rows(encounters, patients, latest=False).orderBy(
        F.col("start_dts").asc_nulls_first(), "patient_id"
    )


def latest_encounter_per_patient(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each known patient's most recent encounter, ties kept; NULL starts only if all are NULL."""
    return _rank_one_rows(encounters, patients, latest=True)


def patient_encounter_ranks(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every encounter of a known patient ranked by start, most recent first, ties sharing a rank."""
    ranks = tie_ranks(encounters.select("patient_id", "start_dts"), ["patient_id"], "start_dts",
                      descending=True, rank_col="enc_rnk")
    named = ranks.join(patients.select("patient_id", "patient_nm"), "patient_id")
    return repeat_rows(named, "n_tied").select("patient_id", "patient_nm", "start_dts", "enc_rnk")


def latest_encounter_staged(spark: SparkSession, patients: DataFrame, encounters: DataFrame,
                            name: str = "ranked_encounters") -> DataFrame:
    """The latest encounters per patient, read from a staged snapshot of the ranked encounters.

    The ranking is stored as a named session table, the rank-1 rows are read
    from it, and the table is released; the result keeps reading the snapshot.
    """
    with staged_table(spark, patient_encounter_ranks(patients, encounters), name) as staged:
        return staged.where(F.col("enc_rnk") == 1)


def encounter_row_numbers(encounters: DataFrame) -> DataFrame:
    """Each patient's encounters numbered 1, 2, 3 ... by start (NULL first), then encounter id."""
    return grouped_row_number(
        encounters.select("encounter_id", "patient_id", "start_dts"),
        ["patient_id"],
        [("start_dts", False), ("encounter_id", False)],
        "row_num",
    ).select("encounter_id", "patient_id", "start_dts", "row_num")


def patient_admission_gaps(encounters: DataFrame, as_of=None) -> DataFrame:
    """Per patient with two or more valid admissions: the gaps in days between consecutive ones.

    A gap is the midnights crossed from one admission to the next (admissions
    ordered by start, then encounter id, so equal starts give a gap of 0).
    Each admission looks forward to the next in slices of time, so
    a frequent visitor does not gather in one task.
    """
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id", "start_dts")
    paired = grouped_next(
        valid, ["patient_id"], ["start_dts", "encounter_id"],
        is_candidate=F.lit(True), value_cols=["start_dts"],
    ).where(F.col("next_start_dts").isNotNull())
    gaps = paired.select("patient_id", days_crossed("start_dts", "next_start_dts").alias("gap"))
    return gaps.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.max("gap").alias("max_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )


def patient_ages(patients: DataFrame, as_of=None) -> DataFrame:
    """Each patient's age at ``as_of`` five ways.

    By calendar years; by floor(days / 365.242199); and from hour boundaries
    divided by 8766, as a fraction, rounded half away from zero and truncated.
    """
    now = as_of_column(as_of)
    with_hours = patients.select(
        "patient_nm",
        "dob",
        years_crossed("dob", now).alias("age_by_year"),
        days_crossed("dob", now).alias("_days"),
        hours_crossed("dob", now).alias("_hours"),
    )
    decimal = F.col("_hours").cast("double") / F.lit(float(HOURS_PER_YEAR))
    return with_hours.select(
        "patient_nm",
        "dob",
        "age_by_year",
        F.floor(F.col("_days") / F.lit(DAYS_PER_YEAR)).cast("long").alias("age_by_day"),
        decimal.alias("age_decimal"),
        F.round(decimal, 0).cast("long").alias("age_rounded"),
        # Integral division truncates toward zero, also for birth dates after as_of.
        F.expr(f"_hours div {HOURS_PER_YEAR}").cast("long").alias("age_truncated"),
    )


def patients_with_mrn(patient_mrns: DataFrame) -> DataFrame:
    """Distinct patient ids that hold at least one medical record number."""
    return patient_mrns.select("patient_id").distinct()


def mrn_preview(patient_mrns: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` rows of the record-number table, for a quick look."""
    return patient_mrns.select("patient_id", "patient_mrn_id").limit(n)


def patients_multiple_mrns(patient_mrns: DataFrame, patients: DataFrame) -> DataFrame:
    """Patient ids holding two or more distinct record numbers, with their range."""
    counts = (
        patient_mrns.groupBy("patient_id")
        .agg(
            F.countDistinct("patient_mrn_id").alias("n_mrns"),
            F.min("patient_mrn_id").alias("min_mrn_id"),
            F.max("patient_mrn_id").alias("max_mrn_id"),
        )
        .where(F.col("n_mrns") >= 2)
    )
    return counts.join(patients.select("patient_id", "patient_nm"), "patient_id", "left").select(
        "patient_id", "patient_nm", "n_mrns", "min_mrn_id", "max_mrn_id"
    )


def _codes(gender_codes: DataFrame) -> DataFrame:
    return gender_codes.select("gender_code_id", "gender_title")


def _unused_codes(patients: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Gender codes no patient holds, shaped like a patient row with NULL patient columns.

    Patients are reduced to their distinct codes first, so the big side never
    shuffles on a key with only a handful of values.
    """
    used = patients.select(F.col("gender_cd").alias("gender_code_id")).where(
        F.col("gender_code_id").isNotNull()
    ).distinct()
    unused = gender_codes.select("gender_code_id", "gender_title").join(used, "gender_code_id", "left_anti")
    return unused.select(
        F.lit(None).cast("long").alias("patient_id"),
        F.lit(None).cast("string").alias("patient_nm"),
        F.lit(None).cast("timestamp_ntz").alias("dob"),
        F.lit(None).cast("long").alias("gender_cd"),
        "gender_title",
    )


def _patients_with_gender(patients: DataFrame, gender_codes: DataFrame, how: str) -> DataFrame:
    return patients.select(*_PATIENT_COLUMNS).join(
        _codes(gender_codes), F.col("gender_cd") == F.col("gender_code_id"), how
    ).select(*_PATIENT_COLUMNS, "gender_title")


def patient_gender_inner(patients: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Patients whose gender code exists, with its title."""
    return _patients_with_gender(patients, gender_codes, "inner")


def patient_gender_left(patients: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Every patient, with the title of the gender code when it exists."""
    return _patients_with_gender(patients, gender_codes, "left")


def patient_gender_right(patients: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Matched patients, plus one row per gender code no patient holds.

    Written as a broadcast inner join plus the unused codes, which gives the
    rows of a right outer join without shuffling patients on the gender key.
    """
    return patient_gender_inner(patients, gender_codes).unionByName(_unused_codes(patients, gender_codes))


def patient_gender_full(patients: DataFrame, gender_codes: DataFrame) -> DataFrame:
    """Every patient, plus one row per gender code no patient holds (a full outer join)."""
    return patient_gender_left(patients, gender_codes).unionByName(_unused_codes(patients, gender_codes))


def patient_visit_summary(patients: DataFrame, encounters: DataFrame, encounter_diagnoses: DataFrame,
                          as_of=None) -> DataFrame:
    """One row per patient: visits, valid visits, first and last valid admission, breadth of care."""
    enc = encounters.select(
        "encounter_id", "patient_id", "provider_id", "department_id", "start_dts",
        is_valid_encounter(as_of).alias("_valid"),
    )
    valid_start = F.when(F.col("_valid"), F.col("start_dts"))
    per_patient = enc.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.sum(F.col("_valid").cast("long")).alias("n_valid"),
        F.min(valid_start).alias("first_start"),
        F.max(valid_start).alias("last_start"),
        F.countDistinct(F.when(F.col("_valid"), F.col("provider_id"))).alias("n_providers"),
        F.countDistinct(F.when(F.col("_valid"), F.col("department_id"))).alias("n_departments"),
    )
    per_encounter = encounter_diagnoses.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("_n"))
    diagnosed = (
        enc.where(F.col("_valid"))
        .select("encounter_id", "patient_id")
        .join(per_encounter, "encounter_id")
        .groupBy("patient_id")
        .agg(F.sum("_n").alias("n_diagnoses"))
    )
    out = patients.select("patient_id", "patient_nm").join(per_patient, "patient_id", "left").join(
        diagnosed, "patient_id", "left"
    )
    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0).cast("long")).cast("long").alias(c)

    return out.select(
        "patient_id", "patient_nm", zero("n_encounters"), zero("n_valid"), "first_start", "last_start",
        zero("n_providers"), zero("n_departments"), zero("n_diagnoses"),
    )


def same_gender_pair_counts(patients: DataFrame) -> DataFrame:
    """Per gender code: patients holding it and the ordered pairs of different patients they form.

    The pair count n(n-1) is computed from the group size, never by listing
    the pairs; patients with a NULL code form no pairs.
    """
    counts = patients.where(F.col("gender_cd").isNotNull()).groupBy("gender_cd").agg(
        F.count(F.lit(1)).alias("n_patients")
    )
    return counts.withColumn("n_ordered_pairs", F.col("n_patients") * (F.col("n_patients") - 1))


def duplicate_patient_clusters(patients: DataFrame) -> DataFrame:
    """Patient records that may be the same person, one row per record, grouped into clusters.

    Records with equal normalised name and equal non-NULL birth date form a
    cluster named by its smallest patient id. Listing each record with its
    cluster keeps the output linear in the number of records, however large
    a cluster grows.
    """
    keyed = patients.where(F.col("dob").isNotNull()).select(
        "patient_id", name_key("patient_nm").alias("name_key"), "dob"
    )
    clusters = (
        keyed.groupBy("name_key", "dob")
        .agg(F.min("patient_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
        .where(F.col("cluster_size") >= 2)
    )
    return keyed.join(clusters, ["name_key", "dob"]).select(
        "patient_id", "cluster_id", "name_key", "dob", "cluster_size"
    )
