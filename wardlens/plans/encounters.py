"""Encounter reports: counts, look-ups, periods, stays, discharges and readmissions.

Every function takes the clinical tables as DataFrames and returns a lazy
DataFrame. ``as_of`` is the report cut-off (``None``: the current time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import day_range, days_crossed, hours_crossed, ts_literal, year_range
from wardlens.functions.labels import DURATION_KINDS, admission_period, duration_kind, duration_label
from wardlens.functions.validity import as_of_column, valid_encounter
from wardlens.operators.ordered import grouped_next, grouped_prefix_sum
from wardlens.operators.ranking import dense_rank_desc
from wardlens.sources.schemas import ENCOUNTER_COLUMNS


def department_count(departments: DataFrame) -> DataFrame:
    """Number of department rows."""
    return departments.agg(F.count(F.lit(1)).alias("n_departments"))


def patient_encounter_count(encounters: DataFrame, patient_id: int = 1) -> DataFrame:
    """One patient's encounters, whatever their flags or dates; 0 when there are none."""
    return encounters.where(F.col("patient_id") == patient_id).agg(F.count(F.lit(1)).alias("n_encounters"))


def patient_open_encounters(encounters: DataFrame, patient_id: int = 1) -> DataFrame:
    """One patient's encounters that have no discharge time, all columns as stored."""
    return encounters.where((F.col("patient_id") == patient_id) & F.col("end_dts").isNull()).select(
        *ENCOUNTER_COLUMNS
    )


def patient_closed_encounters(encounters: DataFrame, patient_id: int = 1) -> DataFrame:
    """Admission and discharge of one patient's encounters that have a discharge time."""
    return encounters.where((F.col("patient_id") == patient_id) & F.col("end_dts").isNotNull()).select(
        "start_dts", "end_dts"
    )


def patient_encounter_times(encounters: DataFrame, patient_id: int = 1) -> DataFrame:
    """One patient's admission and discharge times under the short names ``start`` and ``end``."""
    return encounters.where(F.col("patient_id") == patient_id).select(
        F.col("start_dts").alias("start"), F.col("end_dts").alias("end")
    )


def patient_department_encounters(encounters: DataFrame, patient_id: int = 1,
                                  department_id: int = 4) -> DataFrame:
    """One patient's encounters in one department."""
    return encounters.where(
        (F.col("patient_id") == patient_id) & (F.col("department_id") == department_id)
    ).select("patient_id", "department_id", "start_dts", "end_dts")


def encounters_and_or_filter(encounters: DataFrame, patient_id: int = 1, department_a: int = 2,
                             department_b: int = 4) -> DataFrame:
    """A patient's encounters in one department, plus every encounter of a second department.

    AND binds tighter than OR, so the second test applies to every patient.
    """
    p, d = F.col("patient_id"), F.col("department_id")
    return encounters.where(((p == patient_id) & (d == department_a)) | (d == department_b)).select(
        "patient_id", "department_id", "start_dts", "end_dts"
    )


def encounters_started_between(encounters: DataFrame, lo: str = "2009-05-23",
                               hi: str = "2011-05-11") -> DataFrame:
    """Encounters admitted from midnight of ``lo`` to midnight of ``hi``, both included."""
    s = F.col("start_dts")
    return encounters.where((s >= ts_literal(lo)) & (s <= ts_literal(hi))).select(
        "patient_id", "department_id", "start_dts", "end_dts"
    )


def encounters_on_day(encounters: DataFrame, day: str = "2011-04-02") -> DataFrame:
    """Encounters admitted on one calendar day, as a half-open range the scan can skip by."""
    lo, hi = day_range(day)
    s = F.col("start_dts")
    return encounters.where((s >= lo) & (s < hi)).select(*ENCOUNTER_COLUMNS)


def missing_discharge(encounters: DataFrame) -> DataFrame:
    """Every encounter with no discharge time."""
    return encounters.where(F.col("end_dts").isNull()).select("encounter_id", "start_dts", "end_dts")


def discharged_outside_year(encounters: DataFrame, year: int = 2011) -> DataFrame:
    """Encounters discharged in any calendar year but ``year``; NULL discharges excluded.

    Written as a range on the raw column rather than ``year(end_dts) <> y`` so
    that both bounds are pushed to the Parquet scan.
    """
    lo, hi = year_range(year)
    e = F.col("end_dts")
    return encounters.where((e < lo) | (e >= hi)).select("encounter_id", "start_dts", "end_dts")


def discharged_outside_range(encounters: DataFrame, lo: str = "1/1/2011",
                             hi: str = "12/31/2011") -> DataFrame:
    """Encounters discharged before midnight of ``lo`` or after midnight of ``hi``.

    ``hi`` is midnight, so discharges later on that day are returned too.
    """
    e = F.col("end_dts")
    return encounters.where((e < ts_literal(lo)) | (e > ts_literal(hi))).select(
        "encounter_id", "start_dts", "end_dts"
    )


def encounter_durations(encounters: DataFrame, as_of=None) -> DataFrame:
    """Every encounter labelled with its length in hours or why no length is possible."""
    return encounters.select(
        "encounter_id", "start_dts", "end_dts", duration_label(as_of=as_of).alias("duration")
    )


def duration_label_summary(encounters: DataFrame, as_of=None) -> DataFrame:
    """Encounters per kind of duration label, with the hour range of the two hour kinds.

    One pass with conditional aggregates, then one row per kind, all five present.
    """
    tagged = encounters.select(
        duration_kind(as_of=as_of).alias("kind"), hours_crossed("start_dts", "end_dts").alias("h")
    )
    aggs = []
    for i, kind in enumerate(DURATION_KINDS):
        is_kind = F.col("kind") == kind
        aggs.append(F.sum(F.when(is_kind, 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.min(F.when(is_kind, F.col("h"))).alias(f"lo{i}"))
        aggs.append(F.max(F.when(is_kind, F.col("h"))).alias(f"hi{i}"))
    totals = tagged.agg(*aggs)
    with_hours = {0, 1}
    rows = F.array(*[
        F.struct(
            F.lit(kind).alias("kind"),
            F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n_encounters"),
            (F.col(f"lo{i}") if i in with_hours else F.lit(None)).cast("long").alias("min_hours"),
            (F.col(f"hi{i}") if i in with_hours else F.lit(None)).cast("long").alias("max_hours"),
        )
        for i, kind in enumerate(DURATION_KINDS)
    ])
    return totals.select(F.inline(rows))


def admission_periods(encounters: DataFrame, cut_years: tuple[int, int] = (2005, 2011),
                      as_of=None) -> DataFrame:
    """Valid encounters and distinct patients per admission period."""
    valid = encounters.where(valid_encounter(as_of)).select(
        admission_period("start_dts", cut_years).alias("date_category"), "patient_id"
    )
    return valid.groupBy("date_category").agg(
        F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("patient_id").alias("n_patients")
    )


def department_encounters(encounters: DataFrame, departments: DataFrame, providers: DataFrame,
                          department_id: int = 1, as_of=None) -> DataFrame:
    """A department's valid encounters with a known provider, by provider name then start."""
    enc = encounters.where((F.col("department_id") == department_id) & valid_encounter(as_of)).select(
        "encounter_id", "department_id", "provider_id", "start_dts", "end_dts"
    )
    dept = (
        departments.where(F.col("department_id") == department_id).select("department_id", "department_nm")
    )
    prov = providers.select("provider_id", "provider_nm")
    return (
        enc.join(dept, "department_id")
        .join(prov, "provider_id")
        .orderBy(F.lower("provider_nm"), F.col("start_dts"))
        .select("department_nm", "encounter_id", "start_dts", "end_dts", "provider_nm")
    )


def department_admission_ranking(encounters: DataFrame, departments: DataFrame, lo: str = "1/1/2005",
                                 hi: str = "12/31/2011", as_of=None) -> DataFrame:
    """Departments densely ranked by valid admissions from midnight of ``lo`` to midnight of ``hi``.

    Admissions are counted per department id before the names are attached, so
    a department with a third of all visits is reduced map-side.
    """
    s = F.col("start_dts")
    counts = (
        encounters.where(valid_encounter(as_of) & (s >= ts_literal(lo)) & (s <= ts_literal(hi)))
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("n_admissions"))
    )
    named = counts.join(departments.select("department_id", "department_nm"), "department_id")
    return dense_rank_desc(named, "n_admissions", "ranking").orderBy("ranking").select(
        "department_nm", "n_admissions", "ranking"
    )


def encounter_discharge_extremes(encounters: DataFrame) -> DataFrame:
    """Earliest and latest discharge over all encounters, with row counts."""
    return encounters.agg(
        F.min("end_dts").alias("min_end_dts"),
        F.max("end_dts").alias("max_end_dts"),
        F.count(F.lit(1)).alias("n_encounters"),
        F.count("end_dts").alias("n_with_end"),
    )


def encounter_length_of_stay(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Stay length in midnights and hour boundaries crossed, for encounters of known patients."""
    enc = encounters.select("patient_id", "start_dts", "end_dts")
    return enc.join(patients.select("patient_id", "patient_nm"), "patient_id").select(
        "patient_id",
        "patient_nm",
        "start_dts",
        "end_dts",
        days_crossed("start_dts", "end_dts").alias("los_days"),
        hours_crossed("start_dts", "end_dts").alias("los_hours"),
    )


def ended_stay(as_of=None):
    """Discharged by ``as_of``, and not before the admission."""
    return (F.col("end_dts") >= F.col("start_dts")) & (F.col("end_dts") <= as_of_column(as_of))


def length_of_stay_percentiles(encounters: DataFrame, departments: DataFrame, as_of=None,
                               accuracy: int = 10000) -> DataFrame:
    """Per department: stays, mean, median and 90th percentile of stay hours over valid encounters.

    Only stays that end at or after their start, and by ``as_of``, count. Percentiles come from a
    bounded quantile sketch per department (rank error at most 1/``accuracy``
    of the stays), so a department with a third of all visits holds no list
    of its values.
    """
    stays = encounters.where(valid_encounter(as_of) & ended_stay(as_of)).select("department_id", hours_crossed("start_dts", "end_dts").alias("h"))
    summary = stays.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.avg("h").alias("mean_hours"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("_q"),
    )
    names = departments.select("department_id", "department_nm")
    return summary.join(names, "department_id", "left").select(
        "department_id",
        "department_nm",
        "n_stays",
        "mean_hours",
        F.col("_q")[0].cast("long").alias("median_hours"),
        F.col("_q")[1].cast("long").alias("p90_hours"),
    )


def department_daily_census(encounters: DataFrame, as_of=None) -> DataFrame:
    """Stays in a bed per department, on every day the number changes.

    A patient with overlapping stays takes a bed for each. A stay of a valid
    encounter with a discharge at or after its admission, and by ``as_of``,
    occupies every calendar day from its admission date to its discharge date,
    both included. Each stay adds +1 on its admission day and -1 on the day
    after its discharge; the census is the running sum of those changes per
    department, and it holds until the next listed day.
    """
    stays = encounters.where(valid_encounter(as_of) & ended_stay(as_of))
    changes = stays.select("department_id", F.to_date("start_dts").alias("day"), F.lit(1).alias("d")).unionByName(
        stays.select("department_id", F.date_add(F.to_date("end_dts"), 1).alias("day"), F.lit(-1).alias("d"))
    )
    per_day = changes.groupBy("department_id", "day").agg(F.sum("d").cast("long").alias("change"))
    running = grouped_prefix_sum(per_day, ["department_id"], [("day", False)], "change", "_before")
    return running.select(
        "department_id", "day", (F.col("_before") + F.col("change")).alias("n_stays_in_bed")
    ).where(F.col("change") != 0)


def department_monthly_admissions(encounters: DataFrame, departments: DataFrame, as_of=None) -> DataFrame:
    """Valid admissions and distinct patients per department and calendar month."""
    valid = encounters.where(valid_encounter(as_of)).select(
        "department_id", F.trunc(F.to_date("start_dts"), "month").alias("month"), "patient_id"
    )
    counts = valid.groupBy("department_id", "month").agg(
        F.count(F.lit(1)).alias("n_admissions"), F.countDistinct("patient_id").alias("n_patients")
    )
    names = departments.select("department_id", "department_nm")
    return counts.join(names, "department_id", "left").select(
        "department_id", "department_nm", "month", "n_admissions", "n_patients"
    )


def department_gender_mix(encounters: DataFrame, departments: DataFrame, patients: DataFrame,
                          gender_codes: DataFrame, as_of=None) -> DataFrame:
    """Valid encounters and distinct patients per department and patient gender."""
    codes = gender_codes.select("gender_code_id", "gender_title")
    genders = patients.select("patient_id", "gender_cd").join(
        codes, F.col("gender_cd") == F.col("gender_code_id"), "left"
    ).select("patient_id", F.col("gender_code_id").alias("gender_code"))
    valid = encounters.where(valid_encounter(as_of)).select("department_id", "patient_id")
    counts = (
        valid.join(genders, "patient_id", "left")
        .groupBy("department_id", "gender_code")
        .agg(F.count(F.lit(1)).alias("n_encounters"), F.countDistinct("patient_id").alias("n_patients"))
    )
    names = departments.select("department_id", "department_nm")
    titles = codes.withColumnRenamed("gender_code_id", "gender_code")
    return (
        counts.join(names, "department_id", "left")
        .join(titles, "gender_code", "left")
        .select("department_id", "department_nm", "gender_code", "gender_title", "n_encounters", "n_patients")
    )


def _next_admissions(encounters: DataFrame, days: int, as_of, carry: list[str]) -> DataFrame:
    """Each discharged valid stay with its next valid admission within ``days``, keeping ``carry`` columns."""
    valid = encounters.where(valid_encounter(as_of)).select(
        "encounter_id", "patient_id", "start_dts", "end_dts", *carry
    )
    admits = valid.select(
        "patient_id", F.col("start_dts").alias("t"), F.lit(0).alias("kind"),
        F.col("encounter_id").alias("eid"), *[F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in carry],
    )
    index = valid.where(F.col("end_dts").isNotNull() & (F.col("end_dts") >= F.col("start_dts")))
    discharges = index.select(
        "patient_id", F.col("end_dts").alias("t"), F.lit(1).alias("kind"),
        F.col("encounter_id").alias("eid"), *carry,
    )
    looked = grouped_next(
        admits.unionByName(discharges), ["patient_id"], ["t", "kind", "eid"],
        is_candidate=F.col("kind") == 0, value_cols=["eid", "t"],
    ).where(F.col("kind") == 1)
    within = F.col("next_t") <= F.col("t") + F.make_dt_interval(F.lit(days))
    return looked.select(
        F.col("eid").alias("encounter_id"),
        "patient_id",
        F.col("t").alias("end_dts"),
        F.when(within, F.col("next_eid")).alias("next_encounter_id"),
        F.when(within, F.col("next_t")).alias("next_start_dts"),
        F.coalesce(within, F.lit(False)).alias("is_readmitted"),
        *carry,
    )


def readmissions(encounters: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """For each discharged valid encounter, the patient's next valid admission within ``days``.

    The next admission is the earliest valid start strictly after the discharge
    (ties to the smallest encounter id); it is a readmission when it starts no
    later than ``days`` after the discharge. Admissions and discharges are
    merged into one time-ordered sequence per patient and each discharge looks
    forward to the next admission, split by range so one frequent visitor never
    lands in a single task.
    """
    return _next_admissions(encounters, days, as_of, [])


def provider_readmission_rates(encounters: DataFrame, providers: DataFrame, days: int = 30,
                               as_of=None) -> DataFrame:
    """Per attending provider of the index stay: discharges, readmissions within ``days`` and their rate.

    Index stays without a provider form one NULL row; providers absent from
    the provider table keep their id with a NULL name.
    """
    looked = _next_admissions(encounters, days, as_of, ["provider_id"]).where(F.col("end_dts") <= as_of_column(as_of))
    rates = looked.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_discharges"),
        F.sum(F.col("is_readmitted").cast("long")).alias("n_readmitted"),
    )
    names = providers.select("provider_id", "provider_nm")
    return rates.join(names, "provider_id", "left").select(
        "provider_id",
        "provider_nm",
        "n_discharges",
        "n_readmitted",
        (F.col("n_readmitted") / F.col("n_discharges")).cast("double").alias("readmission_rate"),
    )


def readmission_rates(encounters: DataFrame, departments: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Per department of the index stay and year of discharge: discharges, readmissions and their rate."""
    looked = _next_admissions(encounters, days, as_of, ["department_id"]).where(F.col("end_dts") <= as_of_column(as_of))
    rates = looked.groupBy("department_id", F.year("end_dts").cast("long").alias("discharge_year")).agg(
        F.count(F.lit(1)).alias("n_discharges"),
        F.sum(F.col("is_readmitted").cast("long")).alias("n_readmitted"),
    )
    names = departments.select("department_id", "department_nm")
    return rates.join(names, "department_id", "left").select(
        "department_id",
        "department_nm",
        "discharge_year",
        "n_discharges",
        "n_readmitted",
        (F.col("n_readmitted") / F.col("n_discharges")).cast("double").alias("readmission_rate"),
    )
