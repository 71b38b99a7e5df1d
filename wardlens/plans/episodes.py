"""Courses of care: stays that overlap, and the routes that patients take through the departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.validity import valid_encounter
from wardlens.operators.ordered import grouped_running, slice_hot_groups
from wardlens.plans.encounters import ended_stay


def care_episodes(encounters: DataFrame, as_of=None) -> DataFrame:
    """Join each patient's valid, ended stays that share an instant, also by way of other stays, into episodes.

    In order of admission, a stay opens an episode when it starts after every earlier stay has ended. A
    running latest end finds these, and a running latest opening gives every stay its episode.
    """
    stays = encounters.where(valid_encounter(as_of) & ended_stay(as_of)).select(
        "patient_id", "encounter_id", "department_id", "provider_id", "start_dts", "end_dts"
    )
    patient, order = ["patient_id"], [("start_dts", False), ("encounter_id", False)]
    sliced = slice_hot_groups(stays, patient, "start_dts")
    ended = grouped_running(sliced, patient, order, F.col("end_dts"), "max", "_ended")
    opens = F.when(F.col("_ended").isNull() | (F.col("start_dts") > F.col("_ended")), F.col("start_dts"))
    placed = grouped_running(ended, patient, order, opens, "max", "episode_start", with_current=True)
    return placed.groupBy("patient_id", "episode_start").agg(
        F.max("end_dts").alias("episode_end"),
        F.count(F.lit(1)).alias("n_encounters"),
        F.countDistinct("department_id").alias("n_departments"),
        F.countDistinct("provider_id").alias("n_providers"),
    )


def care_pathways(encounters: DataFrame, gap_days: int = 30, as_of=None) -> DataFrame:
    """How often patients take each route through the departments, and how long it takes.

    A patient's visits belong to one course of care until more than ``gap_days`` pass between two
    admissions. Its pathway names the departments in order, immediate repeats once. Only changes of
    department are brought together per course, which is no more than the pathway itself holds. The
    median is the smallest length in days that at least half of the courses do not exceed.
    """
    visits = encounters.where(valid_encounter(as_of) & F.col("department_id").isNotNull()).select(
        "patient_id", "encounter_id", "department_id", "start_dts"
    )
    patient, order = ["patient_id"], [("start_dts", False), ("encounter_id", False)]
    visit = F.struct("start_dts", "encounter_id", "department_id")
    sliced = slice_hot_groups(visits, patient, "start_dts")
    followed = grouped_running(sliced, patient, order, visit, "last", "_before")
    opens = F.col("_before").isNull() | (
        F.col("start_dts") > F.col("_before.start_dts") + F.make_dt_interval(F.lit(gap_days))
    )
    # The first visit's time and id name the course.
    placed = grouped_running(
        followed.withColumn("_opens", opens), patient, order, F.when(F.col("_opens"), visit), "last", "_course", with_current=True
    )
    step = F.when(F.col("_opens") | (F.col("department_id") != F.col("_before.department_id")), visit)
    departments = F.transform(F.array_sort(F.collect_list(step)), lambda v: v["department_id"].cast("string"))
    courses = placed.groupBy("patient_id", "_course").agg(
        F.array_join(departments, ">").alias("pathway"),
        F.datediff(F.max("start_dts"), F.min("start_dts")).alias("days"),
    )
    return courses.groupBy("pathway").agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.countDistinct("patient_id").alias("n_patients"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("long").alias("median_days"),
    )
