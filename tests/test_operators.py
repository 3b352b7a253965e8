"""Operators against brute-force versions on small hand-built rows (including odd rows)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from betlake.operators.components import connected_components
from betlake.operators.rows import exclude_duplicate_keys, one_row_per_key
from betlake.operators.sessions import sessionize
from betlake.operators.spine import month_spine, run_lengths
from betlake.operators.topk import top_k_per_group


def test_top_k_matches_full_sort(spark):
    rnd = random.Random(7)
    rows = [(g, f"p{i:03d}", rnd.choice([1, 2, 2, 3, 5, 8])) for g in ("a", "b") for i in range(150)]
    rows += [("c", "p000", 1)]  # a group smaller than k
    df = spark.createDataFrame(rows, "g string, p string, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("p").asc()], 10, tiebreak_col="p", buckets=4)
    got = sorted((r.g, r.rank, r.p) for r in got.collect())
    want = []
    for g in ("a", "b", "c"):
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def _brute_sessions(times, gap):
    times = sorted(set(times))
    out, start, last = [], None, None
    for t in times:
        if last is None or t - last > gap:
            if start is not None:
                out.append((start, last))
            start = t
        last = t
    if start is not None:
        out.append((start, last))
    return out


def test_sessions_cross_midnight_and_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 23, 40)
    offsets = [0, 10, 25, 40, 41, 120, 150, 181, 60 * 24 + 5, 60 * 24 + 30, 60 * 24 + 61, 60 * 24 * 3]
    rnd = random.Random(3)
    offsets += [rnd.randint(0, 60 * 24 * 4) for _ in range(200)]
    times = [base + dt.timedelta(minutes=m) for m in offsets]
    rows = [(1, t) for t in times] + [(1, times[0])] + [(2, base)]  # a repeated row and a one-login key
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz")
    s = sessionize(df.distinct(), ["k"], "t", 30)
    got = sorted((r.k, r.s, r.e) for r in s.groupBy("k", F.col("session_start").alias("s"))
                 .agg(F.max("t").alias("e")).collect())
    want = [(1, a, b) for a, b in _brute_sessions(times, dt.timedelta(minutes=30))] + [(2, base, base)]
    assert got == sorted(want)


def _brute_components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_attr = {}
    for n, a in links:
        if a is not None:
            by_attr.setdefault(a, []).append(n)
    for ns in by_attr.values():
        for n in ns[1:]:
            parent[find(n)] = find(ns[0])
    comps = {}
    for ns in by_attr.values():
        for n in ns:
            comps.setdefault(find(n), set()).add(n)
    return {n: min(c) for c in comps.values() if len(c) > 1 for n in c}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(f"n{i:02d}", f"a{rnd.randint(0, 40)}") for i in range(60)]
    links += [(f"n{i:02d}", None) for i in range(5)]
    links += [("n70", "chain1"), ("n71", "chain1"), ("n71", "chain2"), ("n72", "chain2"), ("n72", "chain3"), ("n73", "chain3")]
    df = spark.createDataFrame(links, "node string, attr string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _brute_components(links)


def test_month_spine_is_gap_free_and_empty_after_end(spark):
    df = spark.createDataFrame([("x", "2024-11"), ("y", "2025-07")], "k string, start string")
    got = sorted((r.k, r.periodo) for r in month_spine(df, "start", dt.date(2025, 2, 1)).collect())
    assert got == [("x", "2024-11"), ("x", "2024-12"), ("x", "2025-01"), ("x", "2025-02")]


def test_run_lengths_count_idle_months(spark):
    flags = [True, False, False, True, False, False, False, True, False]
    df = spark.createDataFrame([("p", f"2024-{i + 1:02d}", f) for i, f in enumerate(flags)], "k string, m string, a boolean")
    got = [r.inactive_run for r in run_lengths(df, ["k"], "m", "a").orderBy("m").collect()]
    assert got == [0, 1, 2, 0, 1, 2, 3, 0, 1]


def test_one_row_per_key_is_deterministic_and_duplicate_keys_excluded(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c"), (3, None)], "k int, v string")
    assert sorted(tuple(r) for r in one_row_per_key(df, ["k"]).collect()) == [(1, "a"), (2, "c"), (3, None)]
    kept, report = exclude_duplicate_keys(df.distinct(), ["k"])
    assert sorted(r.k for r in kept.collect()) == [2, 3]
    assert sorted(tuple(r) for r in report.collect()) == [(1, 2)]


def test_components_follow_a_long_chain(spark):
    links = [(i, i // 2) for i in range(1101)] + [(i, -1 - (i + 1) // 2) for i in range(1101)]
    got = connected_components(spark.createDataFrame(links, "node int, attr int")).collect()
    assert {r.label for r in got} == {0} and len(got) == 1101
