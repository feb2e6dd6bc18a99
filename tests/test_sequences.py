"""Ordered operators against plain Python, with blocks far smaller than the busiest key."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from ledgerfold.operators.sequences import as_of_join, preceding, running, values_at

R = random.Random(2)
ROWS = [(R.choice((1, 1, 1, 2, 3)), t, R.choice((None, -2, 5, 7))) for t in R.sample(range(1000), 120)]


def by_key(rows):
    return {k: sorted(r for r in rows if r[0] == k) for k in {r[0] for r in rows}}


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(ROWS, "k long, t long, v long")


@pytest.mark.parametrize("rows", [7, 40, 1000])
def test_running_totals_and_latest_values(events, rows):
    got = running(events, ["k"], ["t"], {"total": "v"}, {"previous": "v"}, rows).collect()
    want = []
    for mine in by_key(ROWS).values():
        for i, r in enumerate(mine):
            known = [x[2] for x in mine[:i + 1] if x[2] is not None]
            earlier = [x[2] for x in mine[:i] if x[2] is not None]
            want.append((*r, sum(known) if known else None, earlier[-1] if earlier else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


@pytest.mark.parametrize("rows", [7, 1000])
def test_running_total_of_a_whole_table(events, rows):
    got = running(events.withColumn("one", F.lit(1)), [], ["t"], {"n": "one"}, rows=rows).orderBy("t").collect()
    assert [r.n for r in got] == list(range(1, len(ROWS) + 1))


@pytest.mark.parametrize("rows", [7, 1000])
def test_as_of_join(spark, events, rows):
    versions = [(k, t, f"{k}-{t}") for k in (1, 2) for t in R.sample(range(0, 1000, 2), 60)] + [(2, None, "first")]
    got = as_of_join(events, spark.createDataFrame(versions, "k long, since long, name string"), ["k"], "t", "since", rows).collect()
    assert len(got) == len(ROWS)
    for r in got:
        mine = sorted((-1 if v[1] is None else v[1], v[2]) for v in versions if v[0] == r.k)
        i = bisect_right([m[0] for m in mine], r.t)
        assert (r.version.name if r.version else None) == (mine[i - 1][1] if i else None)


@pytest.mark.parametrize("rows", [3, 7, 1000])
def test_totals_over_the_last_rows(events, rows):
    got = preceding(events, ["k"], ["t"], 5, {"last": "v"}, rows).collect()
    want = []
    for mine in by_key(ROWS).values():
        for i, r in enumerate(mine):
            window = mine[max(0, i - 5):i]
            known = [x[2] for x in window if x[2] is not None]
            want.append((*r, len(window), sum(known) if known else None))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_values_at_ranks(spark):
    values = [R.choice((3, R.randrange(-10**12, 10**12), R.randrange(500))) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v long")
    ranks = [1, 2, 30, 1500, 1501, 2999, 3000]
    assert values_at(df, "v", ranks) == [sorted(values)[r - 1] for r in ranks]
    assert values_at(df.where("v IS NULL"), "v", [1]) == [] and values_at(df.where("v = 3"), "v", [1, 2]) == [3, 3]
