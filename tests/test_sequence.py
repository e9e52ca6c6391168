"""Bucketed sequence operators against plain per-key computations.

Widths of 1 to 7 force keys across many buckets, so the carry between
buckets is exercised; one key holds most of the rows.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.sequence import (latest_per_key, later_minimum, previous_value,
                                          sequence_ids, value_as_of)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    out = []
    for seq in rnd.sample(range(1, 400), 150):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 6)   # key 1 is hot
        out.append((key, seq, rnd.randint(0, 5), rnd.randint(0, 1000)))
    return out


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_previous_and_later_minimum(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, seq long, v int, arrival int")
    prev = {r.seq: r.p for r in previous_value(df, ["k"], "seq", "v", "p", width).collect()}
    later = {r.seq: r.m for r in later_minimum(df, ["k"], "seq", "arrival", "m", width).collect()}
    by_key = {}
    for k, seq, v, a in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(k, []).append((seq, v, a))
    for items in by_key.values():
        for i, (seq, v, a) in enumerate(items):
            assert prev[seq] == (items[i - 1][1] if i else None)
            rest = [x[2] for x in items[i + 1:]]
            assert later[seq] == (min(rest) if rest else None)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_value_as_of_sees_events_up_to_the_same_moment(spark, width):
    rnd = random.Random(3)
    events = [(1 if rnd.random() < 0.6 else 2, rnd.randint(0, 60), seq, seq * 10) for seq in range(40)]
    rows = [(i, rnd.randint(1, 3), rnd.randint(0, 70)) for i in range(60)]  # key 3 has no event
    got = value_as_of(
        spark.createDataFrame(rows, "i int, k int, t long").withColumn("t", F.timestamp_micros("t")),
        spark.createDataFrame(events, "k int, t long, seq long, v long").withColumn("t", F.timestamp_micros("t")),
        "k", "t", "seq", "v", "then", width)
    want = {i: max(((at, seq, v) for key, at, seq, v in events if key == k and at <= t),
                   default=(None,))[-1] for i, k, t in rows}
    assert {r.i: r.then for r in got.collect()} == want


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_sequence_ids_and_latest(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, seq long, v int, arrival int")
    ids = {r.seq: r.id for r in sequence_ids(df, "seq", "id", 10, width).collect()}
    assert [ids[s] for s in sorted(ids)] == list(range(11, 11 + len(rows)))
    latest = {r.k: (r.seq, r.v) for r in latest_per_key(df, ["k"], "seq", ["v"]).collect()}
    for k in {r[0] for r in rows}:
        best = max((r for r in rows if r[0] == k), key=lambda r: r[1])
        assert latest[k] == (best[1], best[2])
    assert df.where(F.col("k") == 1).count() > 60


def test_generated_ids_follow_an_auto_increment_counter(spark):
    from shopfloor.plans.lenient_load import with_generated_ids
    rnd = random.Random(3)
    ids = [rnd.choice([0, 0, None, rnd.randint(1, 60)]) for _ in range(120)]
    positions = rnd.sample(range(10, 10_000), len(ids))
    rows = sorted(zip(positions, ids))
    df = spark.createDataFrame(rows, "_pos long, id long")
    got = {r._pos: r.id for r in with_generated_ids(df, "id").collect()}
    counter, want = 1, {}
    for pos, key in rows:
        if not key:
            key = counter
        want[pos] = key
        counter = max(counter, key + 1)
    assert got == want


@pytest.mark.parametrize("width", [1, 4, 50, 100_000])
def test_running_sum_and_max(spark, rows, width):
    from shopfloor.operators.sequence import running_sum_and_max
    df = spark.createDataFrame(rows, "k int, seq long, v int, arrival int")
    got = {r.seq: (r.s, r.m) for r in
           running_sum_and_max(df, "seq", "v", "arrival", width, "s", "m").collect()}
    total, peak = 0, None
    for _, seq, v, a in sorted(rows, key=lambda r: r[1]):
        total += v
        peak = a if peak is None else max(peak, a)
        assert got[seq] == (total, peak)


def test_connected_components_long_chain(spark):
    from shopfloor.operators.components import connected_components
    edges = [("p", i, i + 1) for i in range(200, 1, -1)] + [("p", 500, 501), ("q", 1, 2)]
    df = spark.createDataFrame(edges, "g string, src long, dst long")
    got = {(r.g, r.vertex): r.component for r in connected_components(df).collect()}
    assert all(got[("p", v)] == 2 for v in range(2, 202))
    assert got[("p", 501)] == 500 and got[("q", 2)] == 1
