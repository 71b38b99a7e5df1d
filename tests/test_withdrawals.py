"""Withdrawn patients leave every stored table and every older version of it."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wardlens.plans import withdrawals
from wardlens.sources.store import TableStore
from wardlens.sources.tables import ClinicalTables

NAMES = withdrawals.PATIENT_TABLES + withdrawals.ENCOUNTER_TABLES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_patients_leave_no_row(spark, data_root, scratch, folder, monkeypatch):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables under {data_root}")
    source = ClinicalTables(spark, path)
    tables = {name: source.table(name) for name in NAMES}
    store = TableStore(spark, tempfile.mkdtemp(prefix="consent-", dir=scratch))
    nobody = spark.createDataFrame([], "patient_id long")
    assert all(r.n_removed == 0 for r in withdrawals.withdraw_patients(tables, nobody, store).collect())

    withdrawn = spark.range(0, 1_000_000, 20).withColumnRenamed("id", "patient_id")
    rows = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    visits = {
        r["encounter_id"] for name in ("encounters", "encounter_updates") for r in rows[name]
        if r["patient_id"] is not None and r["patient_id"] % 20 == 0
    }

    def stays(name, row):
        if name in withdrawals.PATIENT_TABLES:
            return row["patient_id"] is None or row["patient_id"] % 20 != 0
        return row["encounter_id"] not in visits

    expected = {name: [r for r in rows[name] if stays(name, r)] for name in NAMES}

    # A run that stops after its commit has not yet overwritten what it replaced; the next one does.
    def stop(self, name):
        raise KeyboardInterrupt

    monkeypatch.setattr(TableStore, "erase_older", stop)
    with pytest.raises(KeyboardInterrupt):
        withdrawals.withdraw_patients({n: store.read(n) for n in NAMES}, withdrawn, store)
    monkeypatch.undo()
    again = withdrawals.withdraw_patients({n: store.read(n) for n in NAMES}, withdrawn, store).collect()
    assert {r.table_name: (r.n_before, r.n_removed, r.n_kept) for r in again} == {
        n: (len(expected[n]), 0, len(expected[n])) for n in NAMES
    }
    for name in NAMES:
        kept = [r.asDict() for r in store.read(name).collect()]
        assert sorted(map(repr, kept)) == sorted(map(repr, expected[name]))
        key = "patient_id" if name in withdrawals.PATIENT_TABLES else "encounter_id"
        on_disk = spark.read.parquet(f"{store.root}/{name}").where(F.col(key).isNotNull())
        assert on_disk.count() == sum(r[key] is not None for r in expected[name])

    whole = withdrawals.withdraw_patients(tables, withdrawn, store).collect()
    assert {r.table_name: (r.n_before, r.n_kept) for r in whole} == {n: (len(rows[n]), len(expected[n])) for n in NAMES}
