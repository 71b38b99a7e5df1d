"""Reports whose rows come in a fixed order: the order key never goes the wrong way."""

from __future__ import annotations

import os

import pytest

from tests.conftest import at_cut_off
from wardlens import jobs


def _lower(v):
    return None if v is None else v.lower()


def _null_first(v):
    return (v is not None, v)


# Job -> (key of a row, descending).
ORDERED = {
    "provider_encounter_counts": (lambda r: r.n_encounters, True),
    "provider_encounter_counts_having": (lambda r: r.n_encounters, True),
    "first_encounters": (lambda r: _null_first(r.start_dts), False),
    "provider_workload_ranking": (lambda r: r.ranking, False),
    "diagnosis_counts_all": (lambda r: r.n_diagnosed, True),
    "diagnosis_counts_valid": (lambda r: r.n_diagnosed, True),
    "department_encounters": (lambda r: (_lower(r.provider_nm), r.start_dts), False),
    "encounters_by_title_grouped": (lambda r: r.name_title.rsplit(",", 1)[0].lower(), False),
    "providers_per_patient": (lambda r: r.n_providers, True),
    "diagnosis_entered_by": (lambda r: r.entered_by, True),
    "department_admission_ranking": (lambda r: r.ranking, False),
    "shared_patients_undeleted": (lambda r: r.n_patients, True),
    "diagnoses_by_title_desc": (lambda r: r.title.lower(), True),
}


@pytest.mark.parametrize("job", sorted(ORDERED))
def test_rows_come_in_order(spark, data_root, job):
    key, descending = ORDERED[job]
    rows = at_cut_off(getattr(jobs, job))(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) > 1
    keys = [key(r) for r in rows]
    pairs = list(zip(keys, keys[1:]))
    if descending:
        assert all(a >= b for a, b in pairs)
    else:
        assert all(a <= b for a, b in pairs)
