"""Reports that follow figures over time: restated admissions, outbreaks, and survival without a second diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.text import equals_loosely
from wardlens.functions.validity import as_of_column, not_deleted, valid_encounter
from wardlens.plans.history import encounter_versions, version_periods

BASELINE_WEEKS = 12


def admission_restatements(encounters: DataFrame, encounter_updates: DataFrame, as_of=None) -> DataFrame:
    """Each closed month's admissions as they stood at its close and as they stand at ``as_of``.

    An admission counts in the month of its start while the version that says so holds.
    So each version is asked only about its own month, and no state is rebuilt per month.
    Months in which nothing counted at either moment have no row.
    """
    cut_off = as_of_column(as_of)
    periods = version_periods(encounter_versions(encounters, encounter_updates.where(F.col("updated_dts") <= cut_off)))
    month = F.trunc(F.to_date("start_dts"), "month")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    held_at_close = (F.col("valid_from").isNull() | (F.col("valid_from") <= close)) & (
        F.col("is_current") | (F.col("valid_to") > close)
    )
    admissions = (
        periods.where(not_deleted() & F.col("start_dts").isNotNull())
        .withColumn("month", month)
        .where(close <= cut_off)
        .groupBy("encounter_id", "month")
        .agg(F.max(held_at_close).alias("first"), F.max("is_current").alias("now"))
        .where("first OR now")
    )
    return admissions.groupBy("month").agg(
        F.count_if("first").alias("n_first"),
        F.count_if("now").alias("n_now"),
        F.count_if(F.expr("now AND NOT first")).alias("n_added"),
        F.count_if(F.expr("first AND NOT now")).alias("n_removed"),
    )


def diagnosis_outbreak_alerts(encounters: DataFrame, encounter_diagnoses: DataFrame, diagnoses: DataFrame,
                              min_cases: int = 3, as_of=None) -> DataFrame:
    """Weeks in which a diagnosis was made far more often than in the 12 weeks before.

    A week (from Monday) is flagged when its cases number at least ``min_cases`` and exceed
    the earlier weeks' mean by more than three standard deviations. The test is made in whole
    numbers, so a week exactly on the limit is never flagged. Weeks whose 12 weeks before
    reach back beyond the first admission on record are not judged. Encounters are counted per
    diagnosis and week first, so the look back covers calendar weeks only.
    """
    valid = encounters.where(valid_encounter(as_of))
    monday = F.trunc(F.to_date("start_dts"), "week")
    first_week = valid.agg(F.trunc(F.to_date(F.min("start_dts")), "week")).scalar()
    cases = (
        encounter_diagnoses.select("encounter_id", "diagnosis_id")
        .join(valid.select("encounter_id", monday.alias("week")), "encounter_id")
        .distinct()
        .groupBy("diagnosis_id", "week")
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    before = Window.partitionBy("diagnosis_id").orderBy(F.unix_date("week")).rangeBetween(-7 * BASELINE_WEEKS, -1)
    n = F.col("n_cases").cast("decimal(15,0)")
    none = F.lit(0).cast("decimal(1,0)")
    weeks = F.lit(BASELINE_WEEKS).cast("decimal(2,0)")
    # Both sides of the limit times the number of weeks: excess > 3 * sqrt(spread).
    judged = cases.select(
        "*", F.coalesce(F.sum(n).over(before), none).alias("total"), F.coalesce(F.sum(n * n).over(before), none).alias("squares")
    ).select(
        "*", (n * weeks - F.col("total")).alias("excess"),
        (F.col("squares") * weeks - F.col("total") * F.col("total")).alias("spread"),
    )
    flagged = judged.where(
        (F.col("n_cases") >= min_cases)
        & (F.date_sub("week", 7 * BASELINE_WEEKS) >= first_week)
        & (F.col("excess") > 0)
        & (F.col("excess") * F.col("excess") > F.col("spread") * F.lit(9).cast("decimal(1,0)"))
    )
    return flagged.join(diagnoses.select("diagnosis_id", "title"), "diagnosis_id", "left").select(
        "diagnosis_id", "title", "week", "n_cases",
        (F.col("total").cast("double") / BASELINE_WEEKS).alias("baseline_mean"),
        (F.sqrt(F.col("spread").cast("double")) / BASELINE_WEEKS).alias("baseline_sd"),
    )


def second_diagnosis_survival(encounters: DataFrame, encounter_diagnoses: DataFrame, diagnoses: DataFrame,
                              first: str = "Hypertension", second: str = "Chest pain", as_of=None) -> DataFrame:
    """Kaplan-Meier estimate of how long patients with diagnosis ``first`` stay free of ``second``.

    A patient is followed from the first valid encounter carrying ``first`` to the first one
    carrying ``second`` or else to the last valid admission; those with ``second`` by the day
    of entry are left out. The running product covers distinct lengths of follow-up in days,
    whose number the calendar bounds, so it may run in one task at any number of patients.
    """
    wanted = diagnoses.select(
        "diagnosis_id", equals_loosely("title", first).alias("is_first"), equals_loosely("title", second).alias("is_second")
    ).where("is_first OR is_second")
    carried = encounter_diagnoses.join(wanted, "diagnosis_id").groupBy("encounter_id").agg(
        F.max("is_first").alias("is_first"), F.max("is_second").alias("is_second")
    )
    day = F.to_date("start_dts")
    patients = (
        encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id", "start_dts")
        .join(carried, "encounter_id", "left")
        .groupBy("patient_id")
        .agg(F.min(F.when(F.col("is_first"), day)).alias("entry"), F.min(F.when(F.col("is_second"), day)).alias("event"),
             F.max(day).alias("last"))
        .where("entry IS NOT NULL AND (event IS NULL OR event > entry)")
    )
    followed = patients.groupBy(F.datediff(F.coalesce("event", "last"), "entry").cast("long").alias("day_no")).agg(
        F.count("event").alias("n_events"), F.count_if(F.col("event").isNull()).alias("n_censored")
    )
    so_far = Window.orderBy("day_no").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n_events") + F.col("n_censored")
    at_risk = followed.withColumn("n_at_risk", F.sum(n).over(Window.partitionBy()) - F.sum(n).over(so_far) + n)
    return at_risk.select(
        "day_no", "n_at_risk", "n_events", "n_censored",
        F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(so_far).alias("survival"),
    )
