"""Restated admissions, outbreak alerts and survival on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wardlens.plans import surveillance

ENCOUNTERS = ("encounter_id long, patient_id long, provider_id long, department_id long, "
              "start_dts timestamp_ntz, end_dts timestamp_ntz, deleted_ind long")
AS_OF = "2020-01-01 00:00:00"


def encounter(number, start, patient=1, deleted=0):
    return number, patient, 1, 1, start and dt.datetime.fromisoformat(start), None, deleted


def bridge(spark, rows):
    return spark.createDataFrame(rows, "encounter_id long, diagnosis_id long")


def test_restatements_compare_the_close_with_now(spark):
    stored = [encounter(1, "2019-01-05"), encounter(2, "2019-01-31 23:59:59"), encounter(3, "2019-01-07"),
              encounter(4, None), encounter(5, "2019-12-03", deleted=None)]
    feed = [
        (*encounter(2, "2019-01-31", deleted=1), dt.datetime(2019, 2, 1)),  # deleted at the very close
        (*encounter(3, "2019-02-02"), dt.datetime(2019, 3, 5)),  # moved to February after both closes
        (*encounter(3, "2019-02-02"), dt.datetime(2019, 3, 5)),
        (*encounter(6, "2019-01-09"), dt.datetime(2019, 6, 1)),  # recorded late
        (*encounter(1, "2019-01-05", deleted=1), dt.datetime(2020, 1, 2)),  # after the cut-off
    ]
    updates = spark.createDataFrame(feed, ENCOUNTERS + ", updated_dts timestamp_ntz")
    got = surveillance.admission_restatements(spark.createDataFrame(stored, ENCOUNTERS), updates, AS_OF).collect()
    assert sorted(map(tuple, got)) == [(dt.date(2019, 1, 1), 2, 2, 1, 1), (dt.date(2019, 2, 1), 0, 1, 1, 0)]


@pytest.mark.parametrize("n_cases, flagged", [(2, False), (3, False), (4, False), (5, True)])
def test_outbreak_needs_more_than_three_deviations(spark, n_cases, flagged):
    """Six of the 12 weeks before have two cases: mean 1, deviation 1, so four cases lie exactly on the limit."""
    monday = dt.date(2019, 1, 7)
    weeks = [0] * 2 + [2, 4, 6, 8, 10] * 2 + [12] * n_cases
    stored = [encounter(i, str(monday + dt.timedelta(weeks=w, days=i % 7))) for i, w in enumerate(weeks)]
    links = [(i, 9) for i in range(len(weeks))] * 2
    none = spark.createDataFrame([], "diagnosis_id long, title string")
    got = surveillance.diagnosis_outbreak_alerts(
        spark.createDataFrame(stored, ENCOUNTERS), bridge(spark, links), none, as_of=AS_OF).collect()
    expected = [(9, None, monday + dt.timedelta(weeks=12), n_cases, 1.0, 1.0)]
    assert list(map(tuple, got)) == (expected if flagged else [])


def test_survival_by_hand(spark):
    """Followed for 10 days with the event, 10 without, 20 with it; one had the event at entry."""
    stored = [encounter(1, "2019-01-01", 1), encounter(2, "2019-01-11", 1), encounter(3, "2019-01-01", 2),
              encounter(4, "2019-01-11", 2), encounter(5, "2019-01-01", 3), encounter(6, "2019-01-21", 3),
              encounter(7, "2019-01-01", 4), encounter(8, "2019-03-01", 4), encounter(9, "2019-01-02", 1, deleted=1)]
    links = [(1, 1), (2, 2), (3, 1), (5, 1), (6, 2), (6, 2), (7, 1), (7, 2), (9, 2)]
    titles = spark.createDataFrame([(1, "HYPERTENSION "), (2, "Chest Pain")], "diagnosis_id long, title string")
    got = surveillance.second_diagnosis_survival(
        spark.createDataFrame(stored, ENCOUNTERS), bridge(spark, links), titles, as_of=AS_OF).collect()
    assert sorted(map(tuple, got)) == [(10, 3, 1, 1, pytest.approx(2 / 3)), (20, 1, 1, 0, 0.0)]
