"""Generic operators checked against brute-force Python versions on built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadmart.operators.graph import connected_components
from roadmart.operators.lookup import contains_lookup, prefix_lookup
from roadmart.operators.quality import audit_constraints, conform_to_contract
from roadmart.operators.relational import asc_nulls_first, surrogate_key
from roadmart.operators.sequence import previous_in_sequence, runs, trailing_window
from roadmart.schemas import D_HOUR, struct


def test_surrogate_key_is_gapless_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", None, "C "]), rng.randint(0, 50)) for _ in range(500)]
    for parts, ranges in ((1, 5), (13, None)):
        df = spark.createDataFrame(rows, "s string, n int").repartition(parts)
        got = surrogate_key(df, "k", asc_nulls_first("s", "n"), partitions=ranges).collect()
        assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
        ordered = [(r.s, r.n) for r in sorted(got, key=lambda r: r.k)]
        expect = sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1]))
        assert ordered == expect


# Street names made up for the test, including literal % and _ characters.
STREETS = [(1, "N OAK AVE"), (2, "N OAK ST"), (3, "S OAK ST"), (4, "N OAKLEY AVE"), (5, "W 5% RD"),
           (6, "E A_B ST"), (7, None)]


def _naive(probes, pred):
    out = []
    for p in probes:
        keys = [k for k, name in STREETS if p not in (None, "") and name is not None and pred(name, p)]
        out.append((p, min(keys) if keys else None))
    return sorted(out, key=repr)


def test_prefix_and_contains_lookups_equal_naive_theta_join(spark):
    dim = spark.createDataFrame(STREETS, "street_key int, full_street_name string")
    probes = ["N OAK", "S OAK ST", "OAK", "OAK ST", "", None, "N O_K", "W 5%", "A_B", "%", "_", "E A", "ST"]
    df = spark.createDataFrame([(p,) for p in probes], "p string")
    pre = prefix_lookup(df, dim, F.col("p"), "full_street_name", "street_key").collect()
    assert sorted([(r.p, r.street_key) for r in pre], key=repr) == _naive(probes, lambda n, p: n.startswith(p))
    con = contains_lookup(df, dim, F.col("p"), "full_street_name", "street_key").collect()
    assert sorted([(r.p, r.street_key) for r in con], key=repr) == _naive(probes, lambda n, p: p in n)
    every = prefix_lookup(df, dim, F.col("p"), "full_street_name", "street_key", pick=None)
    assert sorted(r.street_key for r in every.where(F.col("p") == "N OAK").collect()) == [1, 2, 4]


def _readings(n=600, seed=3):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1, 21, 0)
    rows, seen = [], set()
    while len(rows) < n:
        seg = 7 if rng.random() < 0.5 else rng.randint(1, 4)   # segment 7 is hot
        t = start + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        if (seg, t) in seen:
            continue
        seen.add((seg, t))
        rows.append((seg, t, rng.randint(0, 40)))
    return rows


def test_sequence_operators_match_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "seg int, ts timestamp_ntz, speed int")
    by_seg = {}
    for seg, t, s in sorted(rows, key=lambda r: (r[0], r[1])):
        by_seg.setdefault(seg, []).append((t, s))

    prev = previous_in_sequence(df, "seg", "ts", ["ts", "speed"]).collect()
    expect = {}
    for seg, seq in by_seg.items():
        for i, (t, s) in enumerate(seq):
            expect[(seg, t)] = seq[i - 1] if i else (None, None)
    assert {(r.seg, r.ts): (r.prev_ts, r.prev_speed) for r in prev} == expect

    rolled = trailing_window(df, "seg", "ts", 3600, {"n": F.count(F.lit(1)), "avg": F.avg("speed")}).collect()
    for r in rolled:
        window = [s for t, s in by_seg[r.seg] if r.ts - dt.timedelta(hours=1) <= t <= r.ts]
        assert r.n == len(window) and abs(r.avg - sum(window) / len(window)) < 1e-9
    assert len(rolled) == len(rows)

    found = runs(df, "seg", "ts", F.col("speed") < 10).collect()
    episodes = []
    for seg, seq in by_seg.items():
        current = None
        for t, s in seq:
            if s < 10:
                current = [t, t, 1] if current is None else [current[0], t, current[2] + 1]
            elif current is not None:
                episodes.append((seg, *current))
                current = None
        if current is not None:
            episodes.append((seg, *current))
    assert sorted((r.seg, r.start, r.end, r.length) for r in found) == sorted(episodes)


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 60)]          # one long chain
    edges += [(rng.choice(nodes[60:]), rng.choice(nodes[60:])) for _ in range(40)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    touched = {n for e in edges for n in e}
    members = {}
    for n in touched:
        members.setdefault(find(n), []).append(n)
    expect = {n: min(members[find(n)]) for n in touched}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expect


def test_conform_binds_by_name_and_never_fails(spark):
    df = spark.createDataFrame([("1", "x", "7.5"), ("oops", "y", None)], "A string, b string, extra string")
    out = conform_to_contract(df, struct("a int, B string, missing double"))
    assert out.columns == ["a", "B", "missing"]
    assert [tuple(r) for r in out.collect()] == [(1, "x", None), (None, "y", None)]


def test_constraint_audit_counts_planted_violations(spark):
    rows = [(1, 12, "AM", "day"), (1, 1, "PM", "night"), (None, 40000, "AM", "daytime"), (3, 3, "AMX", "night")]
    df = spark.createDataFrame(rows, D_HOUR.schema)
    got = {(r.check, r.column): r.violations for r in audit_constraints(df, D_HOUR).collect()}
    assert got[("not_null", "hour_key")] == 1
    assert got[("smallint_range", "meridiem_hour")] == 1
    assert got[("max_length", "meridiem_suffix")] == 1
    assert got[("max_length", "day_night")] == 1
    assert got[("primary_key", "hour_key")] == 2


def test_connected_components_of_a_shuffled_chain(spark):
    """A chain named 1, n, n-1, ..., 2, along which the smallest name could only creep."""
    names = [1, *range(120, 1, -1)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src int, dst int")
    got = connected_components(edges).collect()
    assert len(got) == 120 and {r.component for r in got} == {1}
