"""The model jobs' values against a dense single-machine Laplace fit over made-up model-frame rows.

The dense code evaluates the likelihood at the estimates that a job returns: they must be a stationary
point of it, and everything derived from them must agree."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coverroute.operators.glmm import MixedLogit
from coverroute.plans import modeling, reports
from tests import laplace_reference as ref

ROUTES = {"Curl": "Short", "Out": "Short", "Slant": "Crossing", "Drag": "Crossing", "Post": "Vertical", "Fade": "Vertical"}


def made_up_frame(seed: int, n: int = 1500) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    route = rng.choice(list(ROUTES), n)
    df = pd.DataFrame({
        "GameID": np.arange(n) // 20, "EventID": np.arange(n), "PlayerId": rng.integers(1, 50, n),
        "Week": rng.integers(1, 18, n), "Down": rng.integers(1, 5, n), "ToGo": rng.integers(1, 15, n),
        "StartYard": rng.integers(1, 51, n), "FastMotion": rng.integers(0, 2, n), "SideOfField": rng.choice(["Own", "Oppo"], n),
        "Shotgun": rng.choice(["0", "1"], n), "DropType": rng.choice(["3 Step", "5 Step", "RPO"], n),
        "OffensiveTeam": rng.choice(list("ABCDE"), n), "DefensiveTeam": rng.choice(list("ABCDE"), n),
        "CoverageScheme": rng.choice(["Cover 1", "Cover 3", "Man", "NULL"], n), "Route": route,
        "route_category": [ROUTES[r] for r in route]})
    lean = {k: rng.normal(0, 0.8) for k in [*"ABCDE", *ROUTES, *ROUTES.values(), "Cover 1", "Cover 3", "Man", "NULL"]}
    eta = 0.8 - 0.05 * df["ToGo"] + df["OffensiveTeam"].map(lean) + df["Route"].map(lean) + df["CoverageScheme"].map(lean)
    df["success"] = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    return df


@pytest.fixture(scope="module")
def frame():
    return made_up_frame(3)


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(4).cache()


class Dense:
    """The dense likelihood at a fitted model's estimates."""

    def __init__(self, df: pd.DataFrame, model, group=None):
        est = model.estimator
        X, blocks, names, self.levels = ref.design(df, est.numeric, est.categorical, est.random)
        pick = (lambda t: t) if group is None else (lambda t: t[t["group"] == group])
        if pairs := est.pairs:
            of = {pairs.level(lv, c): (df[pairs.factor] == lv) * df[c] for lv in sorted(df[pairs.factor].unique()) for c in pairs.counts}
            of = {name: counts for name, counts in of.items() if counts.any()}
            blocks.append(np.column_stack(list(of.values())).astype(float))
            self.levels.append([(pairs.name, name) for name in of])
        fixed = {(r.term, r.level): r for r in pick(model.fixed).itertuples()}
        self.beta = np.array([fixed[n].estimate for n in names])
        self.errors = np.array([fixed[n].std_error for n in names])
        self.theta = pick(model.sd)["estimate"].to_numpy()
        self.X, self.Z, y = X, np.column_stack(blocks), df["success"].to_numpy(float)
        self.names, self.y = names, y

        def deviance(x):
            return ref.laplace_deviance(x[:len(names)], x[len(names):], X, blocks, y)[0]

        point = np.concatenate([self.beta, self.theta])
        self.deviance, u = ref.laplace_deviance(self.beta, self.theta, X, blocks, y)
        self.gradient = ref.fd_gradient(deviance, point)
        self.lam = np.repeat(self.theta, [b.shape[1] for b in blocks])
        self.effects = dict(zip([lv for block in self.levels for lv in block], self.lam * u))
        self.pred = 1 / (1 + np.exp(-(X @ self.beta + self.Z @ (self.lam * u))))

    def check_fit(self):
        # Standard errors turn slopes into how far the optimum may be away.
        away = np.abs(self.gradient[:len(self.beta)]) * self.errors ** 2 / 2
        assert away.max() < 2e-3 * self.errors.max()
        assert np.abs(self.gradient[len(self.beta):][self.theta > 0]).max(initial=0) < 0.02

    def inverse_curvature(self):
        w = self.pred * (1 - self.pred)
        C = np.column_stack([self.X, self.Z * self.lam])
        H = C.T @ (C * w[:, None])
        k = self.X.shape[1]
        H[k:, k:] += np.eye(len(self.lam))
        return np.linalg.inv(H), np.linalg.inv(H[k:, k:])


@pytest.mark.parametrize("fit", [modeling.glmm_fit, modeling.glmm_fit_coverage])
def test_summary_matches_the_dense_likelihood(frame, rows, fit):
    model = fit(rows)
    dense = Dense(frame, model)
    dense.check_fit()
    got = {(r.kind, r.name): r for r in modeling.glmm_summary(model, rows, "m").collect()}
    errors = np.sqrt(np.diag(dense.inverse_curvature()[0]))
    for (term, level), estimate, error in zip(dense.names, dense.beta, errors):
        r = got["coef", term + (level or "")]
        z = estimate / error
        assert (r.value, r.std_error, r.z) == (pytest.approx(estimate), pytest.approx(error, rel=1e-3), pytest.approx(z, rel=1e-3))
        assert r.p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-3)
    for term, theta in zip(model.estimator.random, dense.theta):
        assert got["variance", term].value == pytest.approx(theta ** 2)
        assert got["variance", term].levels == frame[term].nunique()
    k, n = len(dense.beta) + len(dense.theta), len(frame)
    want = {"logLik": -dense.deviance / 2, "deviance": dense.deviance, "AIC": dense.deviance + 2 * k,
            "BIC": dense.deviance + k * math.log(n), "N": n, "k": k}
    assert {name: got["fit", name].value for name in want} == pytest.approx(want, abs=1e-3)
    residuals = np.sort((dense.y - dense.pred) / np.sqrt(dense.pred * (1 - dense.pred)))
    places = {"Min": 0, "1Q": 0.25, "Median": 0.5, "3Q": 0.75, "Max": 1}
    for name, q in places.items():
        near = residuals[max(0, int(q * n) - 3):int(q * n) + 3]
        assert near[0] - 1e-3 <= got["resid", name].value <= near[-1] + 1e-3


def scores(df, dense_model, frame):
    """Probabilities of other rows from the dense effects; an unseen level has none."""
    effects = {**dict(zip(dense_model.names, dense_model.beta)), **dense_model.effects}
    columns = sorted({c for c, _ in effects if c in frame})
    eta = [effects["(Intercept)", None] + sum(
        effects[c, None] * r[c] if (c, None) in effects else effects.get((c, r[c]), 0.0) for c in columns)
        for r in df.to_dict("records")]
    return 1 / (1 + np.exp(-np.array(eta)))


def test_predictions_of_later_weeks(frame, rows):
    early, late = frame[frame["Week"] <= 9].reset_index(drop=True), frame[frame["Week"] >= 10]
    dense = Dense(early, modeling.glmm_fit(rows.filter("Week <= 9")))
    want = dict(zip(late["EventID"], scores(late, dense, frame)))
    got = {r.EventID: r.pred for r in modeling.glmm_predict(rows).collect()}
    assert got == pytest.approx(want, abs=1e-4)


def test_predictions_of_a_season_with_new_levels(spark, frame, rows):
    season = np.where(frame["GameID"] % 5 == 0, 2020, 2019)
    new = frame.assign(CoverageScheme=np.where((season == 2020) & (frame["EventID"] % 7 == 0), "New", frame["CoverageScheme"]))
    plays = spark.createDataFrame(frame[["GameID", "EventID"]].assign(Season=season))
    old = new[season == 2019].reset_index(drop=True)
    dense = Dense(old, modeling.glmm_fit_coverage(spark.createDataFrame(old)))
    want = dict(zip(new["EventID"][season == 2020], scores(new[season == 2020], dense, frame)))
    got = modeling.glmm_predict_new_levels(spark.createDataFrame(new), plays).collect()
    assert {r.EventID: r.pred_coverage for r in got} == pytest.approx(want, abs=1e-4)


def test_effects_of_every_season(spark):
    seasons = {"2019": made_up_frame(5, 900), "2020": made_up_frame(6, 700)}
    both = pd.concat([df.assign(Season=int(s)) for s, df in seasons.items()])
    model = modeling.base_model(group="Season").fit(spark.createDataFrame(both))
    effects = model.random_effects(spark).toPandas()
    for season, df in seasons.items():
        dense = Dense(df, model, season)
        dense.check_fit()
        spread = dense.lam * np.sqrt(np.diag(dense.inverse_curvature()[1]))
        own = effects[effects["group"] == season].set_index(["term", "level"])
        for (key, effect), sd in zip(dense.effects.items(), spread):
            assert own.loc[key, "estimate"] == pytest.approx(effect, abs=1e-3)
            assert own.loc[key, "cond_sd"] == pytest.approx(sd, abs=1e-3)


def test_route_effects_within_their_category(frame, rows):
    result, model = modeling.specific_route_effects(rows)
    assert isinstance(model.estimator, MixedLogit) and model.status == {"all": "converged"}
    dense = Dense(frame, model)
    dense.check_fit()
    spread = dict(zip(dense.effects, dense.lam * np.sqrt(np.diag(dense.inverse_curvature()[1]))))
    got = result.collect()
    assert {r.Route for r in got} == set(ROUTES)
    for r in got:
        assert (r.route_category, r.n) == (ROUTES[r.Route], (frame["Route"] == r.Route).sum())
        assert r.route_effect == pytest.approx(dense.effects["Route", r.Route], abs=1e-3)
        assert r.category_effect == pytest.approx(dense.effects["route_category", r.route_category], abs=1e-3)
        assert r.cond_sd == pytest.approx(spread["Route", r.Route], abs=1e-3) and r.cond_sd <= dense.theta[-1] + 1e-9


def test_effects_of_supporting_routes(spark, frame):
    """Made-up supporting routes: up to four per play; a crossing route beside a short target helps."""
    rng = np.random.default_rng(8)
    plays = frame.assign(route_category=frame["route_category"].replace("Vertical", "Double Move"))
    routes = [(int(e) // 20, int(e), 0, str(c)) for e in plays["EventID"][5:]
              for c in rng.choice(["Short", "Crossing", "Other"], rng.integers(0, 5))]
    routes += [(int(e) // 20, int(e), 0, "Other") for e in range(5) for _ in range(6)]  # hardly charted
    support = pd.DataFrame(routes, columns=["GameID", "EventID", "Target", "route_category"])
    counts = support.groupby(["EventID", "route_category"]).size().unstack(fill_value=0)
    plays = plays.join(counts, on="EventID").fillna({c: 0 for c in counts}).assign(Vertical=0, Interior=0, Screen=0, DoubleMove=0)
    helped = (plays["route_category"] == "Short") & (rng.uniform(size=len(plays)) < 0.3 * plays["Crossing"])
    plays["success"] = np.where(helped, 1, plays["success"])
    result, model = modeling.supporting_route_effects(spark.createDataFrame(plays[frame.columns]), spark.createDataFrame(support))
    used = plays[plays["Other"] != 6].reset_index(drop=True)
    dense = Dense(used, model)
    dense.check_fit()
    assert model.status == {"all": "converged"} and dense.theta[-1] > 0.05
    spread = dict(zip(dense.effects, dense.lam * np.sqrt(np.diag(dense.inverse_curvature()[1]))))
    got = {(r.target_route, r.Supporting_Route): r for r in result.collect()}
    assert set(got) == {(t, s) for t in ("Short", "Crossing", "DoubleMove") for s in ("Short", "Crossing", "Other")}
    for (target, beside), r in got.items():
        target = target.replace("DoubleMove", "Double Move")
        key = "supporting_route", f"{target}:{beside}"
        assert r.n == ((used["route_category"] == target) & (used[beside] > 0)).sum()
        assert (r.effect, r.cond_sd) == (pytest.approx(dense.effects[key], abs=1e-3), pytest.approx(spread[key], abs=1e-3))
        assert r.cond_sd <= dense.theta[-1] + 1e-9
    # A stored model scores plays as the dense effects do.
    path = f"{spark.conf.get('spark.checkpoint.dir')}/pair_model"
    model.save(spark, path)
    scored = type(model).load(spark, path).transform(spark.createDataFrame(used)).select("EventID", "pred").collect()
    assert {r.EventID: r.pred for r in scored} == pytest.approx(dict(zip(used["EventID"], dense.pred)), abs=1e-4)


def test_status_of_every_season(spark):
    """Made up: in 2020 every RPO is completed and nobody is in motion."""
    plain, odd = made_up_frame(5, 900).assign(Season=2019), made_up_frame(6, 700).assign(Season=2020, FastMotion=0)
    odd.loc[odd["DropType"] == "RPO", "success"] = 1
    both = spark.createDataFrame(pd.concat([plain, odd])).cache()
    got = {r.Season: r for r in modeling.fit_status_by_season(both).collect()}
    assert {s: (r.rows, r.converged, r.no_estimate) for s, r in got.items()} == {
        2019: (900, True, []), 2020: (700, True, ["DropType=RPO", "FastMotion"])}
    alone = modeling.fit_status_by_season(both.filter("Season = 2019")).first()
    assert (alone.passes, alone.log_likelihood) == (got[2019].passes, pytest.approx(got[2019].log_likelihood, abs=1e-6))
    assert got[2019].log_likelihood == pytest.approx(-Dense(plain, modeling.base_model().fit(both.filter("Season = 2019"))).deviance / 2, abs=1e-3)


def test_forest_and_base_model_beat_the_constant(rows):
    got = {r.model: r for r in modeling.random_forest_comparison(rows).collect()}
    assert set(got) == {"random_forest", "base", "constant"}
    test = modeling.train_test_split(rows).filter("NOT is_train").toPandas()["success"]
    assert {r.test_rows for r in got.values()} == {len(test)}
    assert got["constant"].log_loss == pytest.approx(-np.where(test == 1, math.log(0.67), math.log(0.33)).mean())
    assert max(got["random_forest"].log_loss, got["base"].log_loss) < got["constant"].log_loss


def test_forest_rows_are_dealt_evenly(spark, monkeypatch):
    """Made up: all rows come in one part."""
    rows = spark.createDataFrame(made_up_frame(7)).coalesce(1)
    assert modeling.dealt_evenly(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(modeling, "FOREST_TASK_ROWS", 300)
    dealt = modeling.dealt_evenly(rows)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.3 * 300
    assert sorted(dealt.collect()) == sorted(rows.collect())


def test_a_play_with_two_targets_counts_each_pair_once(spark):
    """Made-up shares: play 1 has two combinations and two model rows, so four pairs."""
    names = "Other Short Vertical Crossing Interior Screen DoubleMove".split()
    combos = spark.createDataFrame(
        [(1, 1, "Short", 0, 2, 0, 0, 0, 0, 0), (1, 1, "Screen", 0, 1, 1, 0, 0, 0, 0), (2, 1, "Short", 1, 0, 0, 0, 0, 0, 0)],
        "GameID long, EventID long, target_route string, " + ", ".join(f"{c} long" for c in names))
    scored = spark.createDataFrame([(1, 1, 1, 0.5, 2019), (1, 1, 0, 0.25, 2019), (2, 1, 1, 0.75, 2020)],
                                   "GameID long, EventID long, success int, pred double, Season int")
    sums = {(r.target_route, r.Supporting_Route, r.Season): (r._rows, r._total)
            for r in reports.support_season_sums(combos, scored).collect()}
    assert len(sums) == 3 * len(names)
    assert sums["Short", "Short", 2019] == (2, 0.25) and sums["Screen", "Vertical", 2019] == (2, 0.125)
    assert sums["Short", "Other", 2020] == (1, 0.25) and sums["Short", "Vertical", 2020] == (1, 0)


def test_seasons_are_paired_with_the_next(spark):
    """Made-up group means over three seasons; the last has no successor."""
    means = {(2019, i): i / 10 for i in range(5)} | {(2020, i): (i * i) / 10 for i in range(5)} | {(2021, i): 0.5 for i in range(4)}
    sums = spark.createDataFrame([(s, f"g{i}", m * 11, 11, 0) for (s, i), m in means.items()] + [(2019, "rare", 0.0, 2, 0), (2020, "rare", 9.0, 2, 0)],
                                 "Season int, g string, _total double, _rows long, _unknown long")
    got = {r.Season: (r.pairs, r.r_squared) for r in reports.season_stability(sums, ["g"], "made up").collect()}
    r = np.corrcoef(range(5), np.square(range(5)))[0, 1]
    assert got == {2019: (5, round(r * r, 3)), 2020: (4, None)}
