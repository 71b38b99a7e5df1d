"""The clinical report suite: every analysis at one cut-off, each written to its own folder.

A result counts as done only once its completion record is written, after
its data is fully committed, so a partial result is never reported. A rerun
skips done analyses without touching them and completes the rest. After a
finished run, a later cut-off starts a new one, which replaces the results.

Small intermediate results that two analyses need are computed once a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.plans import diagnoses as dx
from wardlens.plans import encounters as enc
from wardlens.plans import patients as pt
from wardlens.plans import providers as pv
from wardlens.sources.cut_off import fixed_cut_off
from wardlens.sources.tables import ClinicalTables

Analysis = Callable[[ClinicalTables, object], DataFrame]

# The nineteen clinical questions and their variants, by analysis name.
ANALYSES: dict[str, Analysis] = {
    "q01_department_count": lambda t, a: enc.department_count(t.departments),
    "q02_patient_encounter_count": lambda t, a: enc.patient_encounter_count(t.encounters),
    "q03_patient_open_encounters": lambda t, a: enc.patient_open_encounters(t.encounters),
    "q04_provider_encounter_counts": lambda t, a: pv.provider_encounter_counts(t.encounters),
    "q05_first_encounters": lambda t, a: pt.first_encounters(t.patients, t.encounters),
    "q06_provider_workload_ranking": lambda t, a: pv.provider_workload_ranking(t.providers, t.encounters, a),
    "q07_diagnosis_cohort": lambda t, a: dx.diagnosis_cohort(
        t.encounters, t.patients, t.encounter_diagnoses, t.diagnoses, t.providers, as_of=a),
    "q08a_diagnosis_counts_all": lambda t, a: dx.diagnosis_counts_all(t.diagnoses, t.encounter_diagnoses),
    "q08b_diagnosis_counts_valid": lambda t, a: dx.diagnosis_counts_valid(
        t.diagnoses, t.encounter_diagnoses, t.encounters, a),
    "q08c_unused_diagnoses": lambda t, a: dx.unused_diagnoses(t.diagnoses, t.encounter_diagnoses, t.encounters, a),
    "q09_patient_ages": lambda t, a: pt.patient_ages(t.patients, a),
    "q10_department_encounters": lambda t, a: enc.department_encounters(
        t.encounters, t.departments, t.providers, as_of=a),
    "q11a_encounters_by_title": lambda t, a: pv.encounters_by_title(t.encounters, t.providers, as_of=a),
    "q11b_encounters_by_title_grouped": lambda t, a: pv.encounters_by_title_grouped(
        t.encounters, t.providers, as_of=a),
    "q12_shared_patients_valid": lambda t, a: pv.shared_patients_valid(t.encounters, t.providers, as_of=a),
    "q13_providers_per_patient": lambda t, a: pv.providers_per_patient(t.encounters, t.patients, a),
    "q14_admission_periods": lambda t, a: enc.admission_periods(t.encounters, as_of=a),
    "q15a_missing_discharge": lambda t, a: enc.missing_discharge(t.encounters),
    "q15b_discharged_outside_year": lambda t, a: enc.discharged_outside_year(t.encounters),
    "q15c_discharged_outside_range": lambda t, a: enc.discharged_outside_range(t.encounters),
    "q16_encounter_durations": lambda t, a: enc.encounter_durations(t.encounters, a),
    "q17_diagnosis_entered_by": lambda t, a: dx.diagnosis_entered_by(t.encounter_diagnoses),
    "q18_department_admission_ranking": lambda t, a: enc.department_admission_ranking(
        t.encounters, t.departments, as_of=a),
    "q19_shared_patients_undeleted": lambda t, a: pv.shared_patients_undeleted(t.encounters, t.providers),
}

# Small intermediate results, by the analyses that use them: counts per diagnosis, and one provider's patients.
SHARED: dict[tuple[str, ...], Analysis] = {
    ("q08b_diagnosis_counts_valid", "q08c_unused_diagnoses"): lambda t, a: dx.valid_bridge_counts(
        t.encounter_diagnoses, t.encounters, a),
    ("q12_shared_patients_valid", "q19_shared_patients_undeleted"): lambda t, a: pv.patients_of(t.encounters),
}

_RESULT_SCHEMA = "analysis string, n_rows long"
_DONE_SCHEMA = f"{_RESULT_SCHEMA}, as_of string"


def _done_path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/_done/{name}"


def completed(spark: SparkSession, out_dir: str, as_of: str) -> dict[str, int]:
    """Row counts of the analyses with a committed completion record of the run with this cut-off."""
    try:
        done = spark.read.schema(_DONE_SCHEMA).json(f"{out_dir.rstrip('/')}/_done/*")
    except AnalysisException:
        return {}
    chosen = done.where(F.col("analysis").isin(*ANALYSES) & (F.col("as_of") == as_of))
    return {r.analysis: r.n_rows for r in chosen.collect()}


def is_done(spark: SparkSession, out_dir: str, name: str) -> bool:
    """Whether ``name`` has a committed completion record."""
    try:
        return spark.read.schema(_DONE_SCHEMA).json(_done_path(out_dir, name)).limit(1).count() > 0
    except AnalysisException:
        return False


def run_analysis(spark: SparkSession, tables: ClinicalTables, out_dir: str, name: str, as_of: str) -> None:
    """Write one analysis result, then its completion record with the row count taken while writing."""
    written = Observation()
    result = ANALYSES[name](tables, as_of).observe(written, F.count(F.lit(1)).alias("n_rows"))
    result.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    spark.createDataFrame([(name, written.get["n_rows"], as_of)], _DONE_SCHEMA).coalesce(1).write.mode("overwrite").json(
        _done_path(out_dir, name)
    )


@contextmanager
def shared_results(tables: ClinicalTables, as_of: str, pending: Sequence[str]) -> Iterator[None]:
    """Keep each intermediate result whose analyses are all pending; Spark reads it wherever their plans contain it.

    They are computed before the analyses are planned, so that joins are chosen by their real size.
    """
    kept = [part(tables, as_of).persist() for users, part in SHARED.items() if set(users) <= set(pending)]
    try:
        for part in kept:
            part.count()
        yield
    finally:
        for part in kept:
            part.unpersist()


def clinical_report_suite(spark: SparkSession, tables: ClinicalTables, out_dir: str, as_of=None,
                          parallelism: int = 8) -> DataFrame:
    """Run every analysis not yet done into ``out_dir``; return (analysis, n_rows) for all of them.

    An unfinished run goes on with the cut-off it was started with. Pending analyses are submitted from ``parallelism`` threads, so several
    small Spark jobs share the cluster instead of running one after another.
    """
    as_of = fixed_cut_off(spark, out_dir, as_of, lambda cut_off: len(completed(spark, out_dir, cut_off)) == len(ANALYSES))
    done = completed(spark, out_dir, as_of)
    pending = [name for name in ANALYSES if name not in done]
    with shared_results(tables, as_of, pending), ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for future in [pool.submit(run_analysis, spark, tables, out_dir, name, as_of) for name in pending]:
            future.result()
    finished = completed(spark, out_dir, as_of)
    return spark.createDataFrame(
        [(name, finished[name]) for name in ANALYSES if name in finished], _RESULT_SCHEMA
    )


def read_result(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A completed analysis result; fails if the analysis is not done."""
    if not is_done(spark, out_dir, name):
        raise FileNotFoundError(f"analysis {name!r} has no completed result under {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
