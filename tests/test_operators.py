"""Operators checked against brute-force computations on rows the tests build (nulls, a hot
group holding a third of the rows, repeated rows included), and exact round trips."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coverroute.functions.columns import concat_label, rounded_r_squared, safe_corr
from coverroute.functions.tdist import t_quantile
from coverroute.functions.taxonomy import OTHER, TAXONOMY_ROUTES, route_category
from coverroute.operators.metrics import log_loss_summary, with_rank
from coverroute.operators.reshape import pivot_counts, unpivot_columns
from coverroute.operators.sampling import assign_split
from coverroute.operators.selection import lower_quantile_exact
from coverroute.operators.stability import trend_line


def test_exact_quantile_matches_sorting(spark):
    rng = np.random.default_rng(3)
    groups = np.concatenate([np.full(3000, "hot"), rng.choice(["a", "b", "c"], 6000)])
    values = rng.integers(-10**12, 10**12, len(groups)).astype(float)
    values[::97] = np.nan                               # nulls are ignored
    values[:40] = 5.0                                   # repeated values
    pdf = pd.DataFrame({"g": groups, "v": values})
    df = spark.createDataFrame([(g, None if math.isnan(v) else int(v))
                                for g, v in zip(groups, values)], "g string, v long")
    for q in (0.0, 0.5, 0.9, 1.0):
        got = {r["g"]: r["x"] for r in lower_quantile_exact(df, ["g"], "v", q, "x").collect()}
        for g, part in pdf.dropna().groupby("g"):
            s = np.sort(part["v"].to_numpy())
            k = max(math.ceil(q * len(s)), 1)
            assert got[g] == int(s[k - 1]), (g, q)


def test_trend_line_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=40)
    y = 0.3 + 0.8 * x + rng.normal(scale=0.5, size=40)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    out = trend_line(df, "x", "y", F.lit("t")).collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    sd = math.sqrt(np.sum(resid ** 2) / (len(x) - 2))
    assert out["pairs"] == 40
    assert out["slope"] == pytest.approx(slope, rel=1e-9)
    assert out["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert out["resid_sd"] == pytest.approx(sd, rel=1e-9)
    assert out["band_at_mean"] == pytest.approx(t_quantile(0.975, 38) * sd / math.sqrt(40), rel=1e-9)


def test_trend_line_needs_three_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0)], "x double, y double")
    out = trend_line(df, "x", "y", F.lit("t")).collect()[0]
    assert out["pairs"] == 2 and out["slope"] is None and out["t_975"] is None


def test_t_quantiles():
    # two-sided 95% critical values of Student's t (standard table values)
    assert t_quantile(0.975, 1) == pytest.approx(12.706204736, rel=1e-8)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138852, rel=1e-8)
    assert t_quantile(0.975, 1000) == pytest.approx(1.962339081, rel=1e-8)
    assert t_quantile(0.975, 0) is None


def test_correlation_and_r_squared(spark):
    x = [1.0, 2.0, 3.0, 4.0, 5.0, None]
    y = [2.0, 1.0, 4.0, 3.0, 6.0, 1.0]
    df = spark.createDataFrame(list(zip(x, y)), "x double, y double")
    out = df.agg(safe_corr("x", "y").alias("r"),
                 rounded_r_squared(F.col("x"), F.col("y")).alias("r2")).collect()[0]
    r = np.corrcoef(x[:5], y[:5])[0, 1]
    assert out["r"] == pytest.approx(r, rel=1e-12)
    assert out["r2"] == pytest.approx(round(r * r, 3))
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert const.agg(safe_corr("x", "y").alias("r")).collect()[0]["r"] is None


def test_log_loss_matches_numpy(spark):
    y = np.array([1, 0, 1, 1, 0, 1])
    p = np.array([0.9, 0.2, 0.6, 1.0, 0.0, 0.5])
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)] + [(None, 0.5)],
                               "y int, p double")
    out = log_loss_summary(df, "y", "p").collect()[0].asDict()
    eps = 1e-15
    pc = np.clip(p, eps, 1 - eps)
    want = -np.mean(y * np.log(pc) + (1 - y) * np.log(1 - pc))
    loss = [v for k, v in out.items() if k != "rows"][0]
    assert loss == pytest.approx(want, rel=1e-12)


def test_pivot_then_unpivot_round_trips(spark):
    rows = [(1, "Deep"), (1, "Deep"), (1, "Flat"), (2, "Short"), (3, None), (3, "Other")]
    df = spark.createDataFrame(rows, "k int, c string")
    cats = ["Deep", "Flat", "Short", "Other"]
    wide = pivot_counts(df, ["k"], "c", cats)
    long = unpivot_columns(wide, ["k"], cats, "c", "n").filter(F.col("n") > 0)
    got = {(r["k"], r["c"]): r["n"] for r in long.collect()}
    want = pd.DataFrame(rows, columns=["k", "c"]).dropna().value_counts().to_dict()
    assert got == {k: v for k, v in want.items()}
    assert wide.filter(F.col("k") == 2).collect()[0]["Deep"] == 0


def test_split_is_repeatable_and_keeps_plays_together(spark, small_dir):
    from coverroute.plans.frames import model_frame
    from coverroute.sources.tables import read_table
    frame = model_frame(read_table(spark, small_dir, "play_by_play"),
                        read_table(spark, small_dir, "skill_position_players"))
    a = assign_split(frame, ["GameID", "EventID"])
    b = assign_split(frame.repartition(7), ["GameID", "EventID"])
    per_play = a.groupBy("GameID", "EventID").agg(F.countDistinct("is_train").alias("sides"))
    assert per_play.filter(F.col("sides") > 1).count() == 0
    left = {(r[0], r[1], r[2]) for r in a.select("GameID", "EventID", "is_train").collect()}
    right = {(r[0], r[1], r[2]) for r in b.select("GameID", "EventID", "is_train").collect()}
    assert left == right
    share = a.agg(F.avg(F.col("is_train").cast("double"))).collect()[0][0]
    assert 0.6 < share < 0.8
    other = assign_split(frame, ["GameID", "EventID"], seed=7)
    assert other.filter("is_train").count() != a.filter("is_train").count() or \
        other.exceptAll(a).count() > 0


def test_route_category_is_exact(spark):
    names = [TAXONOMY_ROUTES[0], TAXONOMY_ROUTES[0].lower(), TAXONOMY_ROUTES[0] + " ", "NULL", None]
    df = spark.createDataFrame([(n,) for n in names], "Route string")
    out = [r[0] for r in df.select(route_category("Route")).collect()]
    assert out[0] != OTHER
    assert out[1:] == [OTHER] * 4


def test_rank_breaks_ties_by_label(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 2.0)], "label string, m double")
    ranked = with_rank(df, [F.col("m").desc(), F.col("label").asc()])
    assert [r["label"] for r in ranked.orderBy("rank").collect()] == ["c", "a", "b"]


def test_concat_label_shows_missing_parts(spark):
    df = spark.createDataFrame([("Cover 3", "Deep"), (None, "Flat")], "a string, b string")
    out = [r[0] for r in df.select(concat_label("a", " : ", "b")).collect()]
    assert out == ["Cover 3 : Deep", "NA : Flat"]
