"""Physical plans: filters reach the scan, only needed columns are read, no Python, no products."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tests.test_reference_sql import CASES
from tests.conftest import at_cut_off
from wardlens import jobs
from wardlens.plans.quality import column_null_profile


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_year_filter_is_pushed_as_a_range(spark, folder):
    plan = plan_of(jobs.discharged_outside_year(spark, folder))
    assert "PushedFilters: [Or(LessThan(end_dts,2011-01-01T00:00),GreaterThanOrEqual(end_dts,2012-01-01T00:00))]" in plan
    assert "ReadSchema: struct<encounter_id:bigint,start_dts:timestamp_ntz,end_dts:timestamp_ntz>" in plan


def test_validity_rule_reaches_the_scan(spark, folder):
    plan = plan_of(at_cut_off(jobs.admission_periods)(spark, folder))
    assert "Not(EqualTo(deleted_ind,1))" in plan
    assert "LessThanOrEqual(start_dts,2020-01-01T00:00)" in plan


def test_counts_are_partial_before_the_shuffle(spark, folder):
    plan = plan_of(at_cut_off(jobs.department_admission_ranking)(spark, folder))
    assert plan.count("HashAggregate") >= 2


def test_null_profile_does_not_copy_rows_per_column(spark, folder):
    assert "Expand" not in plan_of(jobs.column_null_profile(spark, folder))


def test_null_profile_counts_repeated_rows_and_missing_values(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "A "), (None, ""), (None, None)], "id long, name string")
    profile = {tuple(r) for r in column_null_profile(rows, "t").collect()}
    assert profile == {("t", "id", 5, 2, 0.4, 2), ("t", "name", 5, 1, 0.2, 3)}
    empty = {tuple(r) for r in column_null_profile(rows.where("id > 9"), "t").collect()}
    assert empty == {("t", "id", 0, 0, 0.0, 0), ("t", "name", 0, 0, 0.0, 0)}


@pytest.mark.parametrize("job", sorted(CASES))
def test_no_python_and_no_products(spark, folder, job):
    plan = plan_of(at_cut_off(getattr(jobs, job))(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{job} plans {node}"
