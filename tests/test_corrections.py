"""Versions of plays and what corrections change, against plain Python over made-up charting rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import mean

import pytest

from coverroute.plans.corrections import correction_impact, correction_impact_report_job, first_and_current


def test_versions_are_the_earliest_and_latest_rows(spark):
    rng = random.Random(4)
    start = datetime(2020, 9, 1)
    rows = [(1, play, start + timedelta(hours=rng.randrange(4)), rng.choice(["Cover 1", None]), rng.choice([None, "a"]))
            for play in range(150) for _ in range(rng.randint(1, 4))]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "GameID long, EventID long, ChartedAt timestamp, CoverageScheme string, note string")
    of_play = defaultdict(set)
    for r in rows:
        of_play[r[1]].add(r[2:])
    want = {}
    for play, versions in of_play.items():
        ends = [[v for v in versions if v[0] == pick(v[0] for v in versions)] for pick in (min, max)]
        if all(len(end) == 1 for end in ends):
            want[play] = tuple(end[0][1] for end in ends)
    first, current = ({r.EventID: r.CoverageScheme for r in part.collect()}
                      for part in first_and_current(df.repartition(4), ["GameID", "CoverageScheme"]))
    assert {p: (first[p], current[p]) for p in first} == want and first.keys() == current.keys()
    assert 0 < len(want) < len(of_play)


def test_moves_between_cells_add_up(spark):
    rng = random.Random(6)

    def version():
        rows = [(1, p, rng.choice(["Cover 1", "Cover 3"]), r, rng.uniform(-1, 1))
                for p in range(60) if rng.random() < 0.9 for r in ("Short", "Screen")[:1 + p % 2] for _ in range(1 + p % 3)]
        return rows + [(1, 99, f"only in {len(rows)}", "Short", 0.5)]

    first, current = version(), version()
    schema = "GameID long, EventID long, CoverageScheme string, route_category string, coe double"
    got = correction_impact(*(spark.createDataFrame(v, schema) for v in (first, current))).collect()
    assert {tuple(r[:2]) for r in got} == {r[2:4] for r in first + current}
    for r in got:
        old, new = ([x for x in v if x[2:4] == tuple(r[:2])] for v in (first, current))
        assert (r.first_n, r.current_n) == (len(old), len(new))
        assert r.moved_out == sum(x[1] not in {y[1] for y in new} for x in old)
        assert r.moved_in == sum(x[1] not in {y[1] for y in old} for x in new)
        assert (r.first_coe, r.current_coe) == tuple(
            pytest.approx(mean(x[4] for x in v)) if v else None for v in (old, new))


def test_report_keeps_its_balance(spark, odd_dir):
    rows = correction_impact_report_job(spark, odd_dir).collect()
    assert rows and all(r.current_n == r.first_n - r.moved_out + r.moved_in for r in rows)
    assert all(abs(c) < 1 for r in rows for c in (r.first_coe, r.current_coe) if c is not None)
