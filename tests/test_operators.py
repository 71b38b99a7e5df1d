"""Operators against brute-force answers, on inputs where one group holds most rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from wardlens.operators import graph, ordered
from wardlens.operators.graph import bipartite_components, connected_components
from wardlens.operators.ordered import grouped_next, grouped_prefix_sum, grouped_row_number, grouped_running, repeat_rows
from wardlens.operators.ranking import dense_rank_desc, first_rank_ties, tie_ranks
from wardlens.operators.versions import merge_versions


@pytest.fixture(autouse=True, params=[100, 1_000_000])
def hot_rows(request, monkeypatch):
    """Every operator runs with its largest groups cut into slices, and with all groups whole."""
    monkeypatch.setattr(ordered, "HOT_ROWS", request.param)
    monkeypatch.setattr(ordered, "NUMBERS_PER_SLICE", 64)


@pytest.fixture(scope="module")
def visits(spark):
    """Group 1 holds about two thirds of the rows; times repeat and some are NULL."""
    rnd = random.Random(7)
    base = dt.datetime(2010, 1, 1)
    data = []
    for i in range(3000):
        g = 1 if rnd.random() < 0.66 else rnd.randint(2, 40)
        t = None if rnd.random() < 0.03 else base + dt.timedelta(hours=rnd.randint(0, 400))
        data.append((i, g, t))
    return spark.createDataFrame(data, "id long, g long, t timestamp_ntz")


def test_row_number_matches_window(visits):
    got = grouped_row_number(visits, ["g"], [("t", False), ("id", False)], "rn")
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "id")
    expected = visits.withColumn("rn", F.row_number().over(w).cast("long"))
    assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())


def test_prefix_sum_matches_window(visits):
    weighted = visits.withColumn("w", (F.col("id") % 5).cast("long"))
    got = grouped_prefix_sum(weighted, ["g"], [("t", True), ("id", False)], "w", "before")
    w = Window.partitionBy("g").orderBy(F.col("t").desc_nulls_last(), "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = weighted.withColumn("before", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("long"))
    assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())


@pytest.mark.parametrize("with_current", [False, True])
def test_running_maximum_matches_window(visits, with_current):
    got = grouped_running(visits, ["g"], [("t", False), ("id", False)], F.col("id") % 97, "max", "top", with_current)
    w = Window.partitionBy("g").orderBy(F.col("t").asc_nulls_first(), "id").rowsBetween(
        Window.unboundedPreceding, 0 if with_current else -1
    )
    expected = visits.withColumn("top", F.max(F.col("id") % 97).over(w))
    assert as_multiset(got.drop("_slice").collect()) == as_multiset(expected.collect())


def test_tie_ranks_match_sql_rank(visits):
    got = tie_ranks(visits, ["g"], "t", descending=True, rank_col="rnk")
    expanded = repeat_rows(got, "n_tied").select("g", "t", "rnk")
    w = Window.partitionBy("g").orderBy(F.col("t").desc_nulls_last())
    expected = visits.select("g", "t", F.rank().over(w).cast("long").alias("rnk"))
    assert as_multiset(expanded.collect()) == as_multiset(expected.collect())


@pytest.mark.parametrize("latest", [False, True])
def test_first_rank_ties(visits, latest):
    got = repeat_rows(first_rank_ties(visits, ["g"], "t", latest), "n_tied").select("g", "t")
    order = F.col("t").desc_nulls_last() if latest else F.col("t").asc_nulls_first()
    expected = visits.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(order))).where("r = 1")
    assert as_multiset(got.collect()) == as_multiset(expected.select("g", "t").collect())


def test_next_candidate_matches_brute_force(spark, visits):
    events = visits.where(F.col("t").isNotNull()).withColumn("cand", (F.col("id") % 3) == 0)
    got = grouped_next(events, ["g"], ["t", "id"], F.col("cand"), ["id", "t"])
    rows = events.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.g, []).append(r)
    expected = []
    for g, rs in by_group.items():
        rs.sort(key=lambda r: (r.t, r.id))
        for i, r in enumerate(rs):
            nxt = next((c for c in rs[i + 1:] if c.cand), None)
            expected.append((r.id, r.g, r.t, r.cand, nxt.id if nxt else None, nxt.t if nxt else None))
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_repeat_rows_in_chunks(spark):
    df = spark.createDataFrame([(1, 5), (2, 0), (3, 12)], "k long, n long")
    got = repeat_rows(df, "n", chunk=4).groupBy("k").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 5), (3, 12)]


def test_dense_rank_of_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 5), ("d", 0)], "k string, n long")
    got = {r.k: r.ranking for r in dense_rank_desc(df, "n").collect()}
    assert got == {"a": 1, "c": 1, "b": 2, "d": 3}


def test_merge_versions_newest_wins_whatever_the_order(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    updates = spark.createDataFrame(
        [(2, "late-but-old", dt.datetime(2001, 1, 1)), (2, "new", dt.datetime(2005, 1, 1)),
         (2, "new", dt.datetime(2005, 1, 1)), (3, "insert", dt.datetime(2002, 1, 1))],
        "k long, v string, u timestamp_ntz",
    )
    got = sorted(tuple(r) for r in merge_versions(base, updates, "k", "u", ["k", "v", "u"]).collect())
    assert got == [(1, "a", None), (2, "new", dt.datetime(2005, 1, 1)), (3, "insert", dt.datetime(2002, 1, 1))]


def test_components_match_brute_force(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 80)) for _ in range(90)] + [(1, p) for p in range(1, 30)]
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("a", a))] = find(("b", b))
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("a", a)), set()).add(a)
    expected = {a: (min(members), len(members)) for members in groups.values() for a in members}
    assert got == expected


@pytest.mark.parametrize("min_shared", [2, 3])
def test_components_by_shared_count_match_brute_force(spark, min_shared):
    rnd = random.Random(min_shared)
    # Right node 0 is shared by every left node that has others, 1 by half of them.
    edges = [(a, b) for a in range(40) for b in [0, *([1] if a % 2 else []), *rnd.sample(range(2, 60), 6)]] + [(99, 0), (98, None)]
    of = {a: {b for x, b in edges if x == a and b is not None} for a, _ in edges}
    component = {a: a for a in of if of[a]}
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in component:
                if len(of[a] & of[b]) >= min_shared and component[a] < component[b]:
                    component[b], changed = component[a], True
    got = bipartite_components(spark.createDataFrame(edges * 2, "a long, b long"), "a", "b", min_shared).collect()
    sizes = list(component.values())
    assert sorted(map(tuple, got)) == sorted((a, c, sizes.count(c)) for a, c in component.items())
    assert 1 < len(set(sizes)) < len(sizes)


def test_components_of_a_long_chain(spark):
    # Providers 1..200 linked in a line through made-up patients: the longest path is long.
    edges = [(i, 1000 + i) for i in range(1, 201)] + [(i + 1, 1000 + i) for i in range(1, 200)]
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: (1, 200) for i in range(1, 201)}


def test_components_of_a_shuffled_chain_take_few_rounds(spark, monkeypatch):
    ids = list(range(2000))
    random.Random(1).shuffle(ids)
    rounds = []
    digest = graph._digest
    monkeypatch.setattr(graph, "_digest", lambda edges: rounds.append(1) or digest(edges))
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in ids}
    assert len(rounds) <= 24


def test_components_without_links(spark):
    links = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(links).collect() == []


def test_prefix_sum_with_a_null_group_across_partitions(spark):
    rows = [(None, i, 1) for i in range(300)] + [(7, i, 2) for i in range(50)]
    df = spark.createDataFrame(rows, "g long, t long, w long")
    got = grouped_prefix_sum(df, ["g"], [("t", False)], "w", "before")
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("before", F.coalesce(F.sum("w").over(w), F.lit(0)).cast("long"))
    assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())


def test_next_with_a_null_group_across_partitions(spark):
    rows = [(None, i, i % 50 == 0) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, t long, c boolean")
    got = {r.t: r.next_t for r in grouped_next(df, ["g"], ["t"], F.col("c"), ["t"]).collect()}
    assert got == {t: next((u for u in range(t + 1, 300) if u % 50 == 0), None) for t in range(300)}
