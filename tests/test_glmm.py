"""The distributed mixed logit against a dense single-machine Laplace fit on rows the test
builds, including rows with nulls (left out of the fit), a random level whose rows are all
successes, a categorical level seen in one group only, and repeated rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from coverroute.functions.columns import inverse_logit
from coverroute.operators.glmm import INTERCEPT, MixedLogit, MixedLogitModel

from tests import laplace_reference as ref


def simulated(seed: int, n: int = 600) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    teams = [f"T{i}" for i in range(6)]
    routes = ["Deep", "Flat", "Short", "Screen"]
    shot = rng.choice(["0", "1"], n)
    x = rng.normal(0, 1, n).round(2)
    team = rng.choice(teams, n)
    route = rng.choice(routes, n)
    b_team = dict(zip(teams, rng.normal(0, 0.6, len(teams))))
    b_route = dict(zip(routes, rng.normal(0, 0.4, len(routes))))
    eta = 0.5 + 0.7 * x + np.where(shot == "1", -0.4, 0.0) \
        + np.array([b_team[t] for t in team]) + np.array([b_route[r] for r in route])
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(int)
    df = pd.DataFrame({"x": x, "shot": shot, "team": team, "route": route, "y": y})
    # a team whose few rows are all completions
    extra = pd.DataFrame({"x": [0.1, -0.3, 0.8], "shot": ["1", "0", "1"],
                          "team": ["Tall"] * 3, "route": ["Deep", "Flat", "Short"], "y": [1, 1, 1]})
    return pd.concat([df, extra, df.head(25)], ignore_index=True)


def with_odd_rows(df: pd.DataFrame) -> pd.DataFrame:
    odd = pd.DataFrame({"x": [None, 0.5, 0.2], "shot": ["1", None, "0"],
                        "team": ["T1", "T2", None], "route": ["Deep", "Flat", "Short"],
                        "y": [1, 0, 1]})
    return pd.concat([df, odd], ignore_index=True)


def spark_frame(spark, df: pd.DataFrame):
    schema = "x double, shot string, team string, route string, y int"
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)]
    return spark.createDataFrame(rows, schema).repartition(4)


def dense_fit(df: pd.DataFrame):
    clean = df.dropna().reset_index(drop=True)
    X, blocks, names, rnames = ref.design(clean, ["x"], ["shot"], ["team", "route"])
    y = clean["y"].to_numpy().astype(float)
    x, dev = ref.fit(X, blocks, y)
    return dict(zip(names, x[:X.shape[1]])), np.abs(x[X.shape[1]:]), dev


@pytest.fixture(scope="module")
def fitted(spark):
    df = with_odd_rows(simulated(7))
    est = MixedLogit(["x"], ["shot"], ["team", "route"], label="y")
    return df, est.fit(spark_frame(spark, df))


def test_fit_matches_dense_laplace(fitted):
    df, model = fitted
    beta, theta, dev = dense_fit(df)
    fixed = {(r.term, r.level): r.estimate for r in model.fixed.itertuples()}
    assert model.status == {"all": "converged"}
    assert model.fit["deviance"].iloc[0] == pytest.approx(dev, abs=1e-3)
    for key, value in beta.items():
        assert fixed[key] == pytest.approx(value, abs=5e-3), key
    sds = dict(zip(model.sd["term"], model.sd["estimate"]))
    assert sds["team"] == pytest.approx(theta[0], abs=5e-3)
    assert sds["route"] == pytest.approx(theta[1], abs=5e-3)


def test_rows_with_nulls_are_left_out(fitted):
    df, model = fitted
    assert model.fit["rows"].iloc[0] == len(df.dropna())


def test_scoring_matches_effects(spark, fitted):
    df, model = fitted
    scored = model.transform(spark_frame(spark, df.dropna()), "p").toPandas()
    fixed = {(r.term, r.level): r.estimate for r in model.fixed.itertuples()}
    rnd = {(r.term, r.level): r.estimate for r in model.random.itertuples()}
    eta = (fixed[(INTERCEPT, None)] + fixed[("x", None)] * scored["x"]
           + scored["shot"].map(lambda s: fixed.get(("shot", s), 0.0))
           + scored["team"].map(lambda t: rnd[("team", t)])
           + scored["route"].map(lambda r: rnd[("route", r)]))
    np.testing.assert_allclose(scored["p"], 1 / (1 + np.exp(-eta)), atol=1e-12)


def test_unseen_level_fails_or_scores_zero(spark, fitted):
    _, model = fitted
    new = spark.createDataFrame([(0.0, "1", "Tnew", "Deep", 1)],
                                "x double, shot string, team string, route string, y int")
    with pytest.raises(ValueError, match="Tnew"):
        model.transform(new, "p").collect()
    p = model.transform(new, "p", new_levels="zero").collect()[0]["p"]
    fixed = {(r.term, r.level): r.estimate for r in model.fixed.itertuples()}
    rnd = {(r.term, r.level): r.estimate for r in model.random.itertuples()}
    eta = fixed[(INTERCEPT, None)] + fixed.get(("shot", "1"), 0.0) + rnd[("route", "Deep")]
    assert p == pytest.approx(1 / (1 + np.exp(-eta)), abs=1e-12)


def test_grouped_fit_equals_separate_fits(spark):
    a, b = simulated(11, 400), simulated(12, 400)
    both = pd.concat([a.assign(g="a"), b.assign(g="b")], ignore_index=True)
    rows = [tuple(r) for r in both.itertuples(index=False)]
    frame = spark.createDataFrame(rows, "x double, shot string, team string, route string, "
                                        "y int, g string")
    grouped = MixedLogit(["x"], ["shot"], ["team", "route"], label="y", group="g").fit(frame)
    for name, part in (("a", a), ("b", b)):
        _, _, dev = dense_fit(part)
        got = grouped.fit.set_index("group").loc[name, "deviance"]
        assert got == pytest.approx(dev, abs=1e-3)


def test_save_and_load_round_trip(spark, fitted, tmp_path):
    df, model = fitted
    model.save(spark, str(tmp_path / "model"))
    again = MixedLogitModel.load(spark, str(tmp_path / "model"))
    frame = spark_frame(spark, df.dropna())
    a = model.transform(frame, "p").select("p").toPandas()["p"]
    b = again.transform(frame, "p").select("p").toPandas()["p"]
    np.testing.assert_allclose(a, b, atol=0)


def test_inverse_logit_is_finite_at_extremes(spark):
    out = spark.createDataFrame([(-800.0,), (0.0,), (800.0,)], "v double") \
        .select(inverse_logit("v").alias("p")).collect()
    assert [r["p"] for r in out] == pytest.approx([0.0, 0.5, 1.0])


def test_passes_read_the_patterns_in_two_tasks_per_core(spark, monkeypatch):
    name, seen = "spark.sql.shuffle.partitions", []
    before, fit_patterns = spark.conf.get(name), MixedLogit._fit_patterns

    def noted(self, spark, patterns, factors):
        seen.append(patterns.rdd.getNumPartitions())
        return fit_patterns(self, spark, patterns, factors)

    monkeypatch.setattr(MixedLogit, "_fit_patterns", noted)
    spark.conf.set(name, "100")
    try:
        MixedLogit(["x"], ["shot"], ["team"], label="y").fit(spark.createDataFrame(simulated(3)))
    finally:
        spark.conf.set(name, before)
    assert 0 < seen[0] <= 2 * spark.sparkContext.defaultParallelism
