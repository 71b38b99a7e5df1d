"""The bucketed store: one commit for several tables, rewrites of touched buckets only."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import as_multiset
from wardlens.sources.store import TableStore


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))


def files(store, name):
    return {os.path.join(d, f) for d, _, fs in os.walk(f"{store.root}/{name}") for f in fs if f.endswith(".parquet")}


def table(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def upsert(current, updates):
    return current.join(updates, "k", "left_anti").unionByName(updates)


def test_changes_of_all_tables_appear_with_the_commit(spark, store):
    first = store.change()
    first.replace("a", table(spark, [(1, "x"), (None, "n")]), "k")
    first.replace("b", table(spark, []), "k")
    with pytest.raises(FileNotFoundError):
        store.read("a")
    first.commit()
    second = store.change()
    second.replace("a", table(spark, [(2, "y")]), "k")
    # A stop here leaves the old state of both tables; the next run starts from it.
    assert as_multiset(store.read("a").collect()) == as_multiset([(1, "x"), (None, "n")])
    third = store.change()
    third.replace("a", table(spark, [(3, "z")]), "k")
    third.merge("b", table(spark, [(7, "new")]), upsert)
    third.commit()
    assert store.read("a").collect() == [(3, "z")] and store.read("b").collect() == [(7, "new")]


def test_a_merge_rewrites_only_touched_buckets(spark, store):
    change = store.change()
    change.replace("t", table(spark, [(i, "old") for i in range(500)]), "k")
    change.commit()
    before, reader = files(store, "t"), store.read("t")
    for version in ("new", "newer", "newest"):
        change = store.change()
        change.merge("t", table(spark, [(3, version), (1000, version)]), upsert)
        change.commit()
        if version == "new":
            assert reader.where("v = 'old'").count() == 500
    expected = [(i, "newest" if i == 3 else "old") for i in range(500)] + [(1000, "newest")]
    assert as_multiset(store.read("t").collect()) == as_multiset(expected)
    assert len(before & files(store, "t")) >= len(before) - 2
    assert len(files(store, "t")) <= 2 * len(before)


def test_without_changes_nothing_is_committed(spark, store):
    change = store.change()
    change.replace("t", table(spark, [(1, "a")]), "k")
    change.commit()
    again = store.change()
    again.merge("t", table(spark, []), upsert)
    again.commit()
    assert store.state()[0] == 1
