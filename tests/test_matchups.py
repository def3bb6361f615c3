"""Reports on scored targets against plain Python over made-up targets, with ties, repeated rows and
text sentinels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverroute.plans import matchups
from coverroute.plans.insights import combination_label

COLUMNS = ("GameID long, EventID long, PlayerId long, CoverageScheme string, Route string, route_category string, "
           "SideOfCenter string, Order_OutsideToInside string, ThrowDepth string, success int, pred double")
ROUTES = {"Curl": "Short", "Slant": "Crossing", "Sluggo": "Double Move", "curl": "Other"}


def made_up_targets(games=120, per_game=25):
    rng = random.Random(8)
    rows = []
    for game in range(games):
        lean = rng.gauss(0, 0.25)
        for event in range(per_game):
            route = rng.choice(list(ROUTES))
            cover = rng.choice(["Cover 1", "Cover 1", "Cover 3", "NULL"])
            p = round(rng.uniform(0.4, 0.9), 3)
            hit = int(rng.random() < p + lean + (0.15 if (cover, route) == ("Cover 3", "Slant") else 0))
            player = rng.choice([1, 2, 3, 4, 5, 6, matchups.UNIDENTIFIED])
            rows.append((game, event, player, cover, route, ROUTES[route], rng.choice("LRC"), rng.choice("0123"),
                         rng.choice(["-2", "0", "3", "7", "12", "25", "NULL", "4.5"]), hit, p))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def targets():
    return made_up_targets()


@pytest.fixture(scope="module")
def scored(spark, targets):
    df = spark.createDataFrame(targets, COLUMNS).withColumn("coe", F.col("success") - F.col("pred"))
    return df.repartition(5).cache()


def coe(row):
    return row[9] - row[10]


def test_intervals_match_drawing_whole_games(scored, targets):
    got = {(r.CoverageScheme, r.route_category): r for r in matchups.coe_significance(scored, min_n=300).collect()}
    games = sorted({r[0] for r in targets})
    sums = defaultdict(lambda: np.zeros((len(games), 2)))
    for r in targets:
        sums[r[3], r[5]][games.index(r[0])] += coe(r), 1
    times = np.random.default_rng(3).multinomial(len(games), [1 / len(games)] * len(games), 20_000)
    for key, cell in sums.items():
        n = cell[:, 1].sum()
        assert (key in got) == (n >= 300)
        if n < 300:
            continue
        total, rows = (times @ cell).T
        low, high = np.percentile(total / rows, [2.5, 97.5])
        r = got[key]
        assert (r.n, r.mean_coe) == (n, pytest.approx(cell[:, 0].sum() / n, abs=1e-6))
        assert max(abs(r.low - low), abs(r.high - high)) < 0.1 * (high - low)
        assert r.verdict == ("above" if r.low > 0 else "below" if r.high < 0 else "none")
    again = matchups.coe_significance(scored.orderBy("pred").repartition(3), min_n=300)
    assert {(r.CoverageScheme, r.route_category): r for r in again.collect()} == got


def test_shrunk_means_match_plain_estimates(scored, targets):
    single = defaultdict(list)
    for r in targets:
        if r[2] != matchups.UNIDENTIFIED:
            single[r[0], r[1], r[2], r[3]].append(coe(r))
    cells, people = defaultdict(list), defaultdict(list)
    for (_, _, player, cover), values in single.items():
        cells[player, cover].append(mean(values))
        people[player].append(mean(values))
    N, K, R = sum(map(len, cells.values())), len(cells), len(people)
    m, M = {k: mean(v) for k, v in cells.items()}, {k: mean(v) for k, v in people.items()}
    s = sum((x - m[k]) ** 2 for k, v in cells.items() for x in v) / (N - K)
    b = (sum(len(v) * (m[k] - M[k[0]]) ** 2 for k, v in cells.items()) - (K - R) * s) / (
        N - sum(len(v) ** 2 / len(people[k[0]]) for k, v in cells.items()))
    got = {(r.PlayerId, r.CoverageScheme): r for r in matchups.receiver_coe_by_coverage(scored).collect()}
    assert got.keys() == cells.keys()
    for k, r in got.items():
        weight = b / (b + s / r.n) if b > 0 else 0
        assert (r.n, r.mean_coe, r.overall_coe, r.shrunk_coe) == (len(cells[k]), *(
            pytest.approx(x) for x in (m[k], M[k[0]], M[k[0]] + (m[k] - M[k[0]]) * weight)))


def test_shrinkage_keeps_real_differences(spark):
    """Made-up receivers that truly differ between two coverages are shrunk by little."""
    rng = random.Random(1)
    rows = [(p, c, i, (1 if (p + c) % 2 else -1) * 0.5 + rng.gauss(0, 0.2)) for p in range(20) for c in range(2) for i in range(30)]
    df = spark.createDataFrame(rows, "PlayerId long, CoverageScheme string, EventID long, coe double").withColumn("GameID", F.lit(1))
    for r in matchups.receiver_coe_by_coverage(df).collect():
        assert abs(r.shrunk_coe - r.mean_coe) < 0.05 and abs(r.shrunk_coe) > 0.3
    assert matchups.receiver_coe_by_coverage(df.limit(0)).count() == 0


def made_up_players(targets):
    rng = random.Random(5)
    plays = sorted({r[:2] for r in targets})[:-10]  # the last plays have no other receivers
    return [(*play, 100 + i, rng.choice(["L", "R", "NULL", None]), rng.choice(["1", "2", "NULL"]),
             rng.choice(["Curl", "Sluggo", "Blocking", "Run Fake", None, "NULL"]), int(i == 4))
            for play in plays for i in range(5)]


def test_links_share_the_credit_of_a_target(spark, scored, targets):
    schema = ("GameID long, EventID long, PlayerId long, SideOfCenter string, Order_OutsideToInside string, Route string, "
              "Target int")
    data = made_up_players(targets)
    players = spark.createDataFrame(data, schema)
    links = matchups.alignment_links(scored, players)
    beside = defaultdict(list)
    for game, event, _, side, order, route, target in data:
        if not target and route not in ("Blocking", "Run Fake"):
            beside[game, event].append((side, order, route))
    bins = {"Curl": "Short", "Slant": "Crossing", "Sluggo": "DoubleMove"}
    want = defaultdict(list)
    for r in targets:
        for side, order, route in beside[r[:2]]:
            where = "center" if r[6] == "C" or side not in ("L", "R") else "same" if side == r[6] else "opposite"
            key = (bins.get(r[4], "Other"), r[7], where, bins.get(route, "Other"), "0" if order == "NULL" else order)
            want[key].append((r[9], coe(r), coe(r) / len(beside[r[:2]])))
    got = matchups.alignment_network(links, 1).collect()
    assert {tuple(r[:5]) for r in got} == want.keys()
    for r in got:
        assert (r.n, *r[6:]) == (len(want[tuple(r[:5])]), *(pytest.approx(mean(x)) for x in zip(*want[tuple(r[:5])])))

    total = links.agg(F.sum("credit")).first()[0]
    assert total == pytest.approx(sum(coe(r) for r in targets if beside[r[:2]]))
    swap = F.translate("SideOfCenter", "LR", "RL")
    mirrored = matchups.alignment_links(scored.withColumn("SideOfCenter", swap), players.withColumn(
        "SideOfCenter", F.when(F.length("SideOfCenter") == 1, swap).otherwise(F.col("SideOfCenter"))))
    assert links.exceptAll(mirrored).count() == 0


def test_combinations_are_ranked_within_a_coverage(spark, scored, targets):
    rng = random.Random(2)
    plays = sorted({r[:2] for r in targets})
    combos = [(*p, rng.choice(["Short", "Other"]), *([0] * 5), rng.choice([1, 2]), 0) for p in plays]
    names = "Other Short Vertical Crossing Interior Screen DoubleMove".split()
    df = spark.createDataFrame(combos, "GameID long, EventID long, target_route string, " + ", ".join(f"{c} long" for c in names))
    got = matchups.combination_coverage(scored, df, combination_label(), 30, 250).collect()
    of_play = {c[:2]: f"{c[2]} | {','.join(map(str, c[3:]))}" for c in combos}
    plays_of, cells = Counter(), defaultdict(list)
    for r in targets:
        plays_of[of_play[r[:2]]] += 1
        cells[r[3], of_play[r[:2]]].append((r[9], coe(r)))
    popular = sorted(plays_of, key=lambda c: (-plays_of[c], c))
    assert len(got) == len(cells)
    for r in got:
        rows = cells[r.CoverageScheme, r.combination]
        assert (r.plays, r.popularity, r.n) == (plays_of[r.combination], popular.index(r.combination) + 1, len(rows))
        assert (r.completion_rate, r.mean_coe) == tuple(pytest.approx(mean(x)) for x in zip(*rows))
        better = sum(x.CoverageScheme == r.CoverageScheme and x.n >= 250 and x.mean_coe > r.mean_coe for x in got)
        assert r["rank"] == (better + 1 if r.n >= 250 else None)


def test_depth_versions_split_at_the_lower_median(scored, targets):
    thrown = [(r, int(r[8])) for r in targets if r[8].lstrip("-").isdigit()]
    depths = defaultdict(list)
    for r, d in thrown:
        depths[r[4]].append(d)
    median = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in depths.items()}
    want = defaultdict(list)
    for r, d in thrown:
        want[r[3], r[4], "deep" if d > median[r[4]] else "short"].append((d, r[9], coe(r)))
    want = {k: v for k, v in want.items() if len(v) >= 100}
    got = matchups.route_depth(scored, 100).collect()
    assert {tuple(r[:3]) for r in got} == want.keys() and want
    for r in got:
        assert tuple(r[4:]) == tuple(pytest.approx(mean(x)) for x in zip(*want[tuple(r[:3])]))


def test_concepts_are_all_choices_of_two_or_three_routes(spark, scored, targets):
    rng = random.Random(9)
    plays = sorted({r[:2] for r in targets})[5:]  # the first plays have no routes at all
    names = ["Curl", "Slant", "Sluggo", "curl", None, "NULL"]
    data = [(*p, i, rng.choice(names)) for p in plays for i in range(rng.randint(0, 5))]
    data += data[:200] + [(*plays[0], 50 + i, "Curl") for i in range(40)]  # repeated rows, and one very long play
    df = spark.createDataFrame(data, "GameID long, EventID long, PlayerId long, Route string")
    beside = defaultdict(list)
    for game, event, _, route in set(data):
        if route not in (None, "NULL"):
            beside[game, event].append(route)
    want, total = defaultdict(list), Counter()
    for r in targets:
        routes = sorted(beside[r[:2]])
        for concept in {c for k in (2, 3) for c in combinations(routes, k)}:
            want[r[3], "+".join(concept), len(concept)].append((r[9], coe(r)))
            total["+".join(concept), len(concept)] += 1
    kept = {c: n for c, n in total.items() if 100 * n >= 5 * len(targets)}
    assert 0 < len(kept) < len(total)
    got = matchups.route_concepts(scored, matchups.play_concepts(df), 5).collect()
    assert {tuple(r[:3]) for r in got} == {k for k in want if k[1:] in kept}
    for r in got:
        ranked = sorted((c for c in kept if c[1] == r.routes), key=lambda c: (-kept[c], c))
        assert (r.plays, r.popularity) == (kept[r.concept, r.routes], ranked.index((r.concept, r.routes)) + 1)
        cell = want[tuple(r[:3])]
        assert (r.n, *r[6:]) == (len(cell), *(pytest.approx(mean(x)) for x in zip(*cell)))


def test_run_fakes_split_the_targets_of_a_coverage(spark, scored, targets):
    schema = "GameID long, EventID long, Route string"
    plays = sorted({r[:2] for r in targets})
    faked = {p for p in plays[::3] if p not in {r[:2] for r in targets if r[3] == "NULL"}}
    players = spark.createDataFrame([(*p, "Run Fake") for p in faked] * 2 + [(*p, None) for p in plays], schema)
    got = {r.CoverageScheme: r for r in matchups.run_fake_effect(scored, players).collect()}
    assert got.keys() == {r[3] for r in targets}
    for cover, r in got.items():
        sides = [[coe(t) for t in targets if t[3] == cover and (t[:2] in faked) == side] for side in (True, False)]
        means = [pytest.approx(mean(s)) if s else None for s in sides]
        assert (r.n_fake, r.coe_fake, r.n_plain, r.coe_plain) == (len(sides[0]), means[0], len(sides[1]), means[1])
        assert r.gain == (pytest.approx(mean(sides[0]) - mean(sides[1])) if sides[0] else None)
    assert got["NULL"].gain is None
