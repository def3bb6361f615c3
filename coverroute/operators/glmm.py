"""A logistic mixed model with crossed random intercepts, fitted as a Spark job.

Model: ``logit P(y = 1) = X beta + Z b`` with ``b_k ~ N(0, theta_k^2 I)`` for each grouping
factor ``k``. The fit maximises the Laplace approximation of the marginal likelihood, i.e. it
minimises

    d(beta, theta) = -2 log p(y | beta, u*) + |u*|^2 + log det(A'WA + I),   A = Z Lambda,

where ``u*`` is the conditional mode of the spherical random effects (``b = Lambda u``) and
``W = diag(mu (1 - mu))`` is evaluated there (Bates et al., J. Stat. Softw. 67(1), 2015).

How the work is split
---------------------
* Rows are first collapsed into covariate patterns with ``(trials, successes)``: one
  aggregation with map-side combining. The Bernoulli likelihood of the original rows equals
  that of the patterns, so nothing is lost, and repeated patterns (common at scale) cost once.
* Each iteration is one Spark job over the persisted pattern frame. ``mapInArrow`` turns
  each partition into partial sums of ``C'WC``, ``C'r`` (``C = [X Z]``, ``r = y - mu``), the
  log-likelihood and the Laplace-gradient term ``C'c``; Spark adds the partial sums with a
  grouped ``sum``. The driver only holds matrices of (fixed + random levels)^2 doubles.
* Driver step: the sums define a quadratic model of the penalised log-likelihood around the
  current point (the linear mixed model of the working response). Minimising that model over
  the variances, with beta and u profiled out in closed form, is one penalised quasi-likelihood
  step (Breslow and Clayton, JASA 88, 1993; Schall, Biometrika 78, 1991). Once that has
  settled, the model is corrected by the difference between the exact Laplace gradient and
  the model's gradient, so its fixed point is the Laplace optimum rather than the PQL one.
* Several independent fits (one per value of a group column, e.g. per season) share every
  pass: statistics are keyed by group.

A row may also belong to several levels of one factor, each as often as a count column says
(``PairEffects``): its entries in ``Z`` are then those counts instead of a single 1.

The number of levels is bounded (``max_levels``) because the driver solves a dense system;
the row count is not.
"""

from __future__ import annotations

import ctypes
import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverroute.functions.columns import inverse_logit

log = logging.getLogger(__name__)

INTERCEPT = "(Intercept)"
#: A log-odds coefficient with a larger standard error has no finite estimate.
UNBOUNDED_ERROR = 100.0
#: A factor whose random intercepts have no larger standard deviation counts as having none.
NO_SPREAD = 1e-3
#: A fit isn't done while a pass still changes the deviance by more than this.
LEAST_GAIN = 1e-3


@dataclass(frozen=True)
class PairEffects:
    """A random effect for each pair of a level of ``factor``, one of the random columns, and a column of
    ``counts``. It enters a row's log-odds as often as that column says; all pairs share one variance."""
    name: str
    factor: str
    counts: Sequence[str]

    def level(self, factor_level: str, column: str) -> str:
        return f"{factor_level}:{column}"


@dataclass
class Layout:
    """Column layout of the full design ``C = [X Z]`` shared by every group."""
    numeric: list[str]
    categorical: list[str]
    cat_levels: list[list[str]]
    random: list[str]
    rnd_levels: list[list[str]]

    def __post_init__(self):
        self.cat_offsets = []
        pos = 1 + len(self.numeric)
        for levels in self.cat_levels:
            self.cat_offsets.append(pos)
            pos += len(levels)
        self.P = pos
        self.rnd_offsets = []
        pos = 0
        for levels in self.rnd_levels:
            self.rnd_offsets.append(pos)
            pos += len(levels)
        self.Q = pos
        self.D = self.P + self.Q
        self.level_factor = np.concatenate(
            [np.full(len(lv), k, dtype=np.int64) for k, lv in enumerate(self.rnd_levels)]
        ) if self.Q else np.zeros(0, dtype=np.int64)

    def fixed_terms(self) -> list[tuple[str, str | None]]:
        terms: list[tuple[str, str | None]] = [(INTERCEPT, None)]
        terms += [(c, None) for c in self.numeric]
        for c, levels in zip(self.categorical, self.cat_levels):
            terms += [(c, lv) for lv in levels]
        return terms

    def random_terms(self) -> list[tuple[str, str]]:
        return [(c, lv) for c, levels in zip(self.random, self.rnd_levels) for lv in levels]

    def to_json(self) -> dict:
        return {"numeric": self.numeric, "categorical": self.categorical,
                "cat_levels": self.cat_levels, "random": self.random,
                "rnd_levels": self.rnd_levels}


# --- one pass over the pattern frame ------------------------------------------------------

_PASS_SCHEMA = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("pos", T.IntegerType()),
                             T.StructField("v", T.DoubleType())])
_N_SCALARS = 5  # log-likelihood, sum r^2/w, trials, successes, pattern rows


def _stats_size(D: int) -> int:
    return D * (D + 1) // 2 + 3 * D + _N_SCALARS


def _pass_function(layout_dims: tuple, params: dict, hinv: dict | None):
    """The per-partition function: partial sufficient statistics per group."""
    n_num, cat_offsets, rnd_offsets, P, Q, paired, n_counts = layout_dims
    D = P + Q
    iu = np.triu_indices(D)
    n_cat, n_rnd = len(cat_offsets), len(rnd_offsets) - (n_counts > 0)
    first_rnd, first_count = 1 + n_num + n_cat, 1 + n_num + n_cat + n_rnd

    def run(batches):
        acc: dict[int, dict] = {}
        for rb in batches:
            cols = [rb.column(i).to_numpy(zero_copy_only=False) for i in range(rb.num_columns)]
            g_all = cols[0].astype(np.int64)
            num = [c.astype(np.float64) for c in cols[1:1 + n_num]]
            cat = [c.astype(np.int64) for c in cols[1 + n_num:1 + n_num + n_cat]]
            rnd = [c.astype(np.int64) for c in cols[first_rnd:first_count]]
            counts = [c.astype(np.float64) for c in cols[first_count:first_count + n_counts]]
            trials = cols[-2].astype(np.float64)
            succ = cols[-1].astype(np.float64)
            for gv in np.unique(g_all):
                gamma, lam = params[int(gv)]
                sel = np.nonzero(g_all == gv)[0]
                a = acc.setdefault(int(gv), {"M": np.zeros((D, D)), "Cr": np.zeros(D),
                                             "Cn": np.zeros(D), "Cc": np.zeros(D),
                                             "sc": np.zeros(_N_SCALARS)})
                # Each row of C = [X Z] has K = 1 + numerics + factors + counts entries, so
                # the statistics are built from (position, value) pairs with bincount: work
                # per row grows with K^2, not with the number of columns D^2.
                K = first_count + n_counts
                chunk = max(1, 4_000_000 // (K * K))
                for start in range(0, len(sel), chunk):
                    rows = sel[start:start + chunk]
                    m = len(rows)
                    pos = np.empty((m, K), dtype=np.int64)
                    val = np.ones((m, K))
                    pos[:, 0] = 0
                    for j in range(n_num):
                        pos[:, 1 + j] = 1 + j
                        val[:, 1 + j] = num[j][rows]
                    for j in range(n_cat):
                        pos[:, 1 + n_num + j] = cat_offsets[j] + cat[j][rows]
                    for k in range(n_rnd):
                        pos[:, first_rnd + k] = P + rnd_offsets[k] + rnd[k][rows]
                    for j in range(n_counts):
                        pos[:, first_count + j] = P + rnd_offsets[-1] + rnd[paired][rows] * n_counts + j
                        val[:, first_count + j] = counts[j][rows]
                    n_t, s_t = trials[rows], succ[rows]
                    eta = np.sum(val * gamma[pos], axis=1)
                    mu = 0.5 * (1.0 + np.tanh(0.5 * eta))
                    w = n_t * mu * (1.0 - mu)
                    r = s_t - n_t * mu
                    pair = (pos[:, :, None] * D + pos[:, None, :]).ravel()
                    wv = val * w[:, None]
                    a["M"] += np.bincount(pair, weights=(wv[:, :, None] * val[:, None, :]).ravel(),
                                          minlength=D * D).reshape(D, D)
                    flat = pos.ravel()
                    a["Cr"] += np.bincount(flat, weights=(val * r[:, None]).ravel(), minlength=D)
                    a["Cn"] += np.bincount(flat, weights=(val * n_t[:, None]).ravel(), minlength=D)
                    if hinv is not None and n_rnd:
                        H = hinv[int(gv)]
                        level = pos[:, first_rnd:] - P
                        share = val[:, first_rnd:] * lam[level]
                        h = np.zeros(m)
                        for k in range(n_rnd + n_counts):
                            for k2 in range(n_rnd + n_counts):
                                h += share[:, k] * share[:, k2] * H[level[:, k], level[:, k2]]
                        c = h * w * (1.0 - 2.0 * mu)
                        a["Cc"] += np.bincount(flat, weights=(val * c[:, None]).ravel(), minlength=D)
                    ll = s_t * eta - n_t * np.logaddexp(0.0, eta)
                    ok = w > 1e-300
                    a["sc"] += np.array([ll.sum(), np.sum(r[ok] ** 2 / w[ok]), n_t.sum(),
                                         s_t.sum(), float(m)])
        for gv, a in acc.items():
            vec = np.concatenate([a["M"][iu], a["Cr"], a["Cn"], a["Cc"], a["sc"]])
            nz = np.nonzero(vec)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(nz), gv, dtype=np.int32)), pa.array(nz.astype(np.int32)),
                 pa.array(vec[nz])], names=["g", "pos", "v"])

    return run


@dataclass
class _Stats:
    M: np.ndarray
    Cr: np.ndarray
    Cn: np.ndarray
    Cc: np.ndarray
    loglik: float
    r2w: float
    trials: float
    successes: float
    rows: float


def _unpack(vec: np.ndarray, D: int) -> _Stats:
    iu = np.triu_indices(D)
    k = len(iu[0])
    M = np.zeros((D, D))
    M[iu] = vec[:k]
    M = M + np.triu(M, 1).T
    Cr, Cn, Cc = vec[k:k + D], vec[k + D:k + 2 * D], vec[k + 2 * D:k + 3 * D]
    sc = vec[k + 3 * D:]
    return _Stats(M, Cr, Cn, Cc, *[float(x) for x in sc])


# --- driver-side numerics ----------------------------------------------------------------

def _solve_on_one_thread() -> None:
    """Keep NumPy's OpenBLAS on one thread in this process. Its thread pool can stop answering once the
    process has started Spark's JVM, and a solve of a hundred or more levels would wait for it forever."""
    library = ctypes.CDLL(np.linalg._umath_linalg.__file__)
    limit = getattr(library, "scipy_openblas_set_num_threads64_", None)  # absent with another BLAS
    if limit:
        limit(1)


def _chol_logdet(A: np.ndarray) -> tuple[np.ndarray, float]:
    L = np.linalg.cholesky(A)
    return L, 2.0 * float(np.sum(np.log(np.diag(L))))


def _cholesky_ridged(G: np.ndarray, n_fixed: int) -> np.ndarray:
    """Cholesky factor of ``G``; when the fixed-effect block is numerically singular (a level
    whose rows are all successes or all failures drives its weights towards 0), add the
    smallest ridge to that block, relative to its diagonal, that makes the factor exist."""
    try:
        return np.linalg.cholesky(G)
    except np.linalg.LinAlgError:
        if n_fixed == 0:
            raise
    scale = float(np.max(np.abs(np.diag(G)[:n_fixed]), initial=1.0))
    for rel in (1e-12, 1e-10, 1e-8, 1e-6):
        H = G.copy()
        H[np.arange(n_fixed), np.arange(n_fixed)] += rel * scale
        try:
            return np.linalg.cholesky(H)
        except np.linalg.LinAlgError:
            continue
    raise np.linalg.LinAlgError("fixed-effect block is singular")


def _minimise(f, start: np.ndarray, least: float, max_iter: int = 60) -> np.ndarray:
    """Minimise ``f``, which returns its value and gradient, over arguments of at least ``least`` by
    projected quasi-Newton steps (BFGS). Arguments at the limit that would fall below it stay there."""
    x = np.maximum(start, least)
    value, grad = f(x)
    inverse = np.eye(len(x)) * 0.1 / max(1.0, float(np.max(np.abs(grad), initial=0.0)))
    for i in range(max_iter):
        free = (x > least) | (grad < 0)
        step = np.where(free, -(inverse * free) @ grad, 0.0)
        if not step @ grad < 0:
            break
        size = 1.0
        while size > 1e-10:
            new = np.maximum(x + size * step, least)
            new_value, new_grad = f(new)
            if new_value <= value + 1e-4 * grad @ (new - x):
                break
            size /= 2
        else:
            break
        moved, change, gain = new - x, new_grad - grad, value - new_value
        curved = float(moved @ change)
        if curved > 1e-14:
            if i == 0:
                inverse = np.eye(len(x)) * curved / float(change @ change)
            turn = np.eye(len(x)) - np.outer(moved, change) / curved
            inverse = turn @ inverse @ turn.T + np.outer(moved, moved) / curved
        x, value, grad = new, new_value, new_grad
        if np.max(np.abs(moved)) < 1e-8 or gain <= 1e-13 * (1 + abs(value)):
            break
    return x


class _GroupState:
    """Parameters and active columns of one group's fit."""

    def __init__(self, layout: Layout):
        self.layout = layout
        self.gamma = np.zeros(layout.D)          # [beta; b] in the full layout
        self.theta = np.ones(len(layout.random))
        self.fixed_active: np.ndarray | None = None
        self.rnd_active: np.ndarray | None = None
        self.hinv: np.ndarray | None = None       # (Q, Q), inactive entries 0
        self.converged = False
        self.status = "running"
        self.passes = 0
        self.phase = "pql"
        self.deviance = math.nan
        self.mode_sd: np.ndarray | None = None    # of each random intercept, given the data
        self.vcov: np.ndarray | None = None
        self.stats: _Stats | None = None

    def lam_levels(self, theta: np.ndarray | None = None) -> np.ndarray:
        theta = self.theta if theta is None else theta
        return theta[self.layout.level_factor] if self.layout.Q else np.zeros(0)

    # choose the identifiable columns from the first pass (all mu = 1/2, so M ~ C'C / 4)
    def choose_active(self, st: _Stats):
        lay = self.layout
        P = lay.P
        present = st.Cn > 0
        fixed = np.zeros(P, dtype=bool)
        fixed[:1 + len(lay.numeric)] = True
        for off, levels in zip(lay.cat_offsets, lay.cat_levels):
            seen = [i for i in range(len(levels)) if present[off + i]]
            for i in seen[1:]:
                fixed[off + i] = True
        keep = []
        base = st.M[:P, :P]
        for j in np.nonzero(fixed)[0]:
            cand = keep + [j]
            sub = base[np.ix_(cand, cand)]
            scale = np.sqrt(np.clip(np.diag(sub), 1e-300, None))
            sub = sub / np.outer(scale, scale)
            ev = np.linalg.eigvalsh(sub)
            if ev[0] > 1e-9 * max(ev[-1], 1e-300) and base[j, j] > 0:
                keep.append(j)
        self.fixed_active = np.zeros(P, dtype=bool)
        self.fixed_active[keep] = True
        self.rnd_active = present[P:].copy()

    def act(self) -> tuple[np.ndarray, np.ndarray]:
        return np.nonzero(self.fixed_active)[0], np.nonzero(self.rnd_active)[0]


def _surrogate(state: _GroupState, st: _Stats, corr_beta: np.ndarray | None,
               corr_theta: np.ndarray | None):
    """Minimise the local model (plus a linear gradient correction) over theta with beta and
    u profiled out; return the new gamma, theta and the model value."""
    lay = state.layout
    fa, ra = state.act()
    P = lay.P
    idx = np.concatenate([fa, P + ra])
    pf = len(fa)
    M = st.M[np.ix_(idx, idx)]
    g0 = state.gamma[idx]
    Cr = st.Cr[idx]
    Mg = M @ g0 + Cr                 # C'Wz, z the working response
    zWz = float(g0 @ M @ g0 + 2.0 * g0 @ Cr + st.r2w)
    fac = lay.level_factor[ra]
    theta0 = state.theta.copy()
    cb = np.zeros(pf) if corr_beta is None else corr_beta[fa]
    ct = np.zeros(len(theta0)) if corr_theta is None else corr_theta
    nr = len(ra)

    def solve(theta):
        """Value and gradient of the model at theta, and the beta and u that minimise it there."""
        lam = np.concatenate([np.ones(pf), theta[fac]])
        G = lam[:, None] * M * lam[None, :]
        G[pf:, pf:] += np.eye(nr)
        rhs = lam * Mg
        rhs[:pf] -= 0.5 * cb
        L = _cholesky_ridged(G, pf)
        sol = np.linalg.solve(L.T, np.linalg.solve(L, rhs))
        H = G[pf:, pf:]
        logdet = _chol_logdet(H)[1] if nr else 0.0
        value = zWz - float(sol @ rhs) + logdet + float(ct @ (theta - theta0))
        spread = np.einsum("ij,ji->i", M[pf:, pf:] * lam[pf:], np.linalg.inv(H)) if nr else np.zeros(0)
        by_level = 2 * (sol * (M @ (lam * sol) - Mg))[pf:] + 2 * spread
        return value, ct + np.bincount(fac, weights=by_level, minlength=len(theta)), sol, lam

    def f(theta):
        try:
            return solve(theta)[:2]
        except np.linalg.LinAlgError:
            return math.inf, np.zeros(len(theta))

    # The gradient vanishes at 0 whether or not 0 is the minimum, so the search stops short of it.
    theta_new = _minimise(f, theta0, NO_SPREAD) if nr else theta0
    theta_new = np.where(theta_new > NO_SPREAD, theta_new, 0.0)
    value, _, sol, lam = solve(theta_new)
    gamma = np.zeros(lay.D)
    gamma[fa] = sol[:pf]
    gamma[P + ra] = lam[pf:] * sol[pf:]
    return gamma, theta_new, value


def _laplace_parts(state: _GroupState, st: _Stats):
    """Laplace deviance, u, H^-1 (full Q x Q) and the gradient correction at the pass point."""
    lay = state.layout
    fa, ra = state.act()
    P = lay.P
    lam_all = state.lam_levels()
    lam = lam_all[ra]
    b = state.gamma[P + ra]
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.where(lam > 0, b / np.where(lam > 0, lam, 1.0), 0.0)
    Mzz = st.M[np.ix_(P + ra, P + ra)]
    H = lam[:, None] * Mzz * lam[None, :] + np.eye(len(ra))
    _, logdet = _chol_logdet(H) if len(ra) else (None, 0.0)
    Hinv_a = np.linalg.inv(H) if len(ra) else np.zeros((0, 0))
    Hinv = np.zeros((lay.Q, lay.Q))
    Hinv[np.ix_(ra, ra)] = Hinv_a
    deviance = -2.0 * st.loglik + float(u @ u) + logdet
    return deviance, u, Hinv, Hinv_a, lam


def _correction(state: _GroupState, st: _Stats, Hinv_a: np.ndarray, u: np.ndarray,
                lam: np.ndarray):
    """Exact Laplace gradient minus the local model's gradient (the terms from the
    dependence of W on beta and theta)."""
    lay = state.layout
    fa, ra = state.act()
    P = lay.P
    Zc = st.Cc[P + ra]
    Zr = st.Cr[P + ra]
    v = Hinv_a @ (lam * Zc)                       # H^-1 A'c
    Mxz = st.M[np.ix_(np.arange(P), P + ra)]
    Mzz = st.M[np.ix_(P + ra, P + ra)]
    corr_beta = st.Cc[:P] - Mxz @ (lam * v)
    t = Zc - Mzz @ (lam * v)
    corr_theta = np.zeros(len(state.theta))
    fac = lay.level_factor[ra]
    np.add.at(corr_theta, fac, u * t + v * Zr)
    corr_beta[~state.fixed_active] = 0.0
    return corr_beta, corr_theta


def _vcov(state: _GroupState, st: _Stats) -> np.ndarray:
    lay = state.layout
    fa, ra = state.act()
    P = lay.P
    idx = np.concatenate([fa, P + ra])
    lam = np.concatenate([np.ones(len(fa)), state.lam_levels()[ra]])
    G = lam[:, None] * st.M[np.ix_(idx, idx)] * lam[None, :]
    G[len(fa):, len(fa):] += np.eye(len(ra))
    L = _cholesky_ridged(G, len(fa))
    Linv = np.linalg.solve(L, np.eye(len(G)))
    return (Linv.T @ Linv)[:len(fa), :len(fa)]


# --- the estimator ------------------------------------------------------------------------

@dataclass
class MixedLogit:
    """Binomial-logit mixed model with crossed random intercepts (an Estimator-style class).

    ``numeric`` columns enter as they are; ``categorical`` ones are dummy-coded against their
    first level in sort order; each ``random`` column gets a random intercept. ``group`` fits
    one independent model per value of that column in the same passes.
    """
    numeric: Sequence[str]
    categorical: Sequence[str]
    random: Sequence[str]
    label: str = "success"
    group: str | None = None
    max_levels: int = 2000
    max_passes: int = 60
    tol: float = 1e-6
    #: Also done when a pass changes the deviance by less than this share: the estimate of a level
    #: whose plays all ended the same way drifts forever, without any effect on the fit.
    deviance_tol: float = 1e-9
    pairs: PairEffects | None = None

    def _model_columns(self) -> list[str]:
        counts = self.pairs.counts if self.pairs else []
        return [*self.numeric, *self.categorical, *self.random, *counts, self.label]

    def fit(self, df: DataFrame) -> "MixedLogitModel":
        spark = df.sparkSession
        cols = self._model_columns() + ([self.group] if self.group else [])
        data = df.select(*cols).dropna(how="any")
        factors = [*self.categorical, *self.random]
        if self.group:
            factors_g = factors + [self.group]
        else:
            factors_g = factors
        # Rows collapse into covariate patterns first (one aggregation, combined map-side);
        # the input is read once, and the level discovery and every pass read the persisted
        # patterns. A pass has little to do for each pattern but a fixed cost in each task, which also
        # sends sums of its own, so there are two tasks per core.
        keys = [F.col(c).cast("string").alias(c) if c in factors_g else F.col(c).cast("double").alias(c)
                for c in cols if c != self.label]
        raw = (data.groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(self.label).cast("long")).alias("_s"))
               .coalesce(2 * spark.sparkContext.defaultParallelism)
               .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            return self._fit_patterns(spark, raw, factors_g)
        finally:
            raw.unpersist()

    def _fit_patterns(self, spark: SparkSession, raw: DataFrame, factors_g: list[str]):
        # Distinct levels of every factor in one job; the limit bounds what reaches the driver.
        stacked = raw.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in factors_g
        ])).alias("fv")).select("fv.f", "fv.v").distinct()
        found = stacked.limit(self.max_levels + 1).collect()
        if len(found) > self.max_levels:
            raise ValueError(f"more than {self.max_levels} factor levels; the dense solve "
                             "is sized for fewer")
        levels: dict[str, list[str]] = {c: [] for c in factors_g}
        for row in found:
            levels[row["f"]].append(row["v"])
        for c in levels:
            levels[c].sort()
        random, random_levels = list(self.random), [levels[c] for c in self.random]
        counts = list(self.pairs.counts) if self.pairs else []
        if self.pairs:
            random.append(self.pairs.name)
            random_levels.append([self.pairs.level(lv, c) for lv in levels[self.pairs.factor] for c in counts])
        layout = Layout(list(self.numeric), list(self.categorical),
                        [levels[c] for c in self.categorical], random, random_levels)
        if layout.Q > self.max_levels:
            raise ValueError(f"more than {self.max_levels} random effects; the dense solve is sized for fewer")
        groups = levels[self.group] if self.group else ["all"]
        if not groups:
            raise ValueError("no complete rows to fit")

        def index_of(c: str, values: list[str]) -> Column:
            mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
            return F.try_element_at(mapping, F.col(c))

        g_expr = index_of(self.group, groups) if self.group else F.lit(0)
        patterns = raw.select(
            g_expr.cast("int").alias("_g"),
            *[F.col(c).alias(f"_x{i}") for i, c in enumerate(self.numeric)],
            *[index_of(c, levels[c]).cast("int").alias(f"_c{i}") for i, c in enumerate(self.categorical)],
            *[index_of(c, levels[c]).cast("int").alias(f"_r{i}") for i, c in enumerate(self.random)],
            *[F.col(c).alias(f"_k{i}") for i, c in enumerate(counts)],
            "_n", "_s")
        states = {i: _GroupState(layout) for i in range(len(groups))}
        self._optimise(spark, patterns, layout, states)
        return MixedLogitModel.from_states(self, layout, groups, states)

    def _run_pass(self, patterns: DataFrame, layout: Layout, states: dict, active: list[int],
                  with_hinv: bool) -> dict[int, _Stats]:
        params = {g: (states[g].gamma, states[g].lam_levels()) for g in active}
        hinv = {g: states[g].hinv for g in active} if with_hinv else None
        paired = (self.random.index(self.pairs.factor), len(self.pairs.counts)) if self.pairs else (0, 0)
        dims = (len(layout.numeric), layout.cat_offsets, layout.rnd_offsets, layout.P, layout.Q, *paired)
        fn = _pass_function(dims, params, hinv)
        src = patterns if len(active) == len(states) else patterns.filter(F.col("_g").isin(*active))
        sums = (src.mapInArrow(fn, _PASS_SCHEMA)
                .groupBy("g", "pos").agg(F.sum("v").alias("v"))
                .toPandas())
        size = _stats_size(layout.D)
        out = {}
        for g in active:
            vec = np.zeros(size)
            part = sums[sums["g"] == g]
            vec[part["pos"].to_numpy()] = part["v"].to_numpy()
            out[g] = _unpack(vec, layout.D)
        return out

    def _optimise(self, spark: SparkSession, patterns: DataFrame, layout: Layout, states: dict):
        _solve_on_one_thread()
        active = list(states)
        first = True
        for n_pass in range(self.max_passes):
            with_hinv = any(states[g].hinv is not None for g in active)
            for g in active:
                if states[g].hinv is None:
                    states[g].hinv = np.zeros((layout.Q, layout.Q))
            stats = self._run_pass(patterns, layout, states, active, with_hinv)
            still = []
            for g in active:
                s, st = states[g], stats[g]
                s.passes += 1
                s.stats = st
                if first:
                    s.choose_active(st)
                before = s.deviance
                deviance, u, Hinv, Hinv_a, lam = _laplace_parts(s, st)
                s.deviance = deviance
                corr_b = corr_t = None
                if s.phase == "laplace" and with_hinv:
                    corr_b, corr_t = _correction(s, st, Hinv_a, u, lam)
                s.hinv = Hinv
                gamma, theta, _ = _surrogate(s, st, corr_b, corr_t)
                step = max(float(np.max(np.abs(gamma - s.gamma), initial=0.0)),
                           float(np.max(np.abs(theta - s.theta), initial=0.0)))
                s.gamma, s.theta = gamma, theta
                change = abs(deviance - before) / (1 + abs(deviance))
                if s.phase == "pql" and not first and (step < 1e-4 or change < 1e3 * self.deviance_tol):
                    s.phase = "laplace"
                elif s.phase == "laplace" and (step < self.tol or (
                        change < self.deviance_tol and abs(deviance - before) < LEAST_GAIN)):
                    s.converged, s.status = True, "converged"
                if not s.converged:
                    still.append(g)
            first = False
            if not still:
                break
            active = still
        # one last pass at the final point for the deviance, standard errors and status
        final = list(states)
        stats = self._run_pass(patterns, layout, states, final, with_hinv=False)
        for g in final:
            s, st = states[g], stats[g]
            s.stats = st
            s.deviance, _, hinv, _, _ = _laplace_parts(s, st)
            s.mode_sd = np.abs(s.lam_levels()) * np.sqrt(np.clip(np.diag(hinv), 0.0, None))
            s.vcov = _vcov(s, st)
            if not s.converged:
                s.status = "max_passes"
            log.info("mixed logit group %s: %s after %d passes, deviance %.6f",
                     g, s.status, s.passes, s.deviance)


# --- the fitted model ---------------------------------------------------------------------

@dataclass
class MixedLogitModel:
    """Fitted effects as small tables, plus scoring as Spark column expressions."""
    estimator: MixedLogit
    layout: Layout
    groups: list[str]
    fixed: pd.DataFrame            # group, term, level, estimate, std_error
    random: pd.DataFrame           # group, term, level, estimate, cond_sd
    sd: pd.DataFrame               # group, term, estimate, levels
    fit: pd.DataFrame              # group, status, passes, deviance, rows, trials, k
    extra: dict = field(default_factory=dict)

    @classmethod
    def from_states(cls, est: MixedLogit, layout: Layout, groups: list[str], states: dict):
        fixed_rows, rnd_rows, sd_rows, fit_rows = [], [], [], []
        known: dict[str, dict[str, list[str]]] = {}
        terms = layout.fixed_terms()
        rterms = layout.random_terms()
        for g, s in states.items():
            gname = groups[g]
            fa, ra = s.act()
            se = np.sqrt(np.clip(np.diag(s.vcov), 0.0, None)) if s.vcov is not None else np.full(len(fa), np.nan)
            for j, sej in zip(fa, se):
                term, level = terms[j]
                fixed_rows.append((gname, term, level, float(s.gamma[j]), float(sej)))
            for i in ra:
                term, level = rterms[i]
                rnd_rows.append((gname, term, level, float(s.gamma[layout.P + i]), float(s.mode_sd[i])))
            for k, c in enumerate(layout.random):
                nlev = int(np.sum(s.rnd_active[layout.level_factor == k]))
                sd_rows.append((gname, c, float(s.theta[k]), nlev))
            known[gname] = {
                c: [lv for i, lv in enumerate(levels) if s.stats.Cn[off + i] > 0]
                for c, off, levels in zip(layout.categorical, layout.cat_offsets, layout.cat_levels)}
            k_par = len(fa) + len(layout.random)
            fit_rows.append((gname, s.status, s.passes, float(s.deviance), float(s.stats.trials),
                             int(k_par)))
        return cls(est, layout, groups,
                   pd.DataFrame(fixed_rows, columns=["group", "term", "level", "estimate", "std_error"]),
                   pd.DataFrame(rnd_rows, columns=["group", "term", "level", "estimate", "cond_sd"]),
                   pd.DataFrame(sd_rows, columns=["group", "term", "estimate", "levels"]),
                   pd.DataFrame(fit_rows, columns=["group", "status", "passes", "deviance", "rows", "k"]),
                   {"known": known})

    # ---- tables

    def effects(self, spark: SparkSession, with_group: bool = False) -> DataFrame:
        """Rows ``effect`` ('fixed', 'random', 'sd'), ``term``, ``level``, ``estimate`` and
        ``std_error`` (fixed rows only); with ``with_group`` also the group value."""
        rows = []
        for r in self.fixed.itertuples(index=False):
            rows.append((r.group, "fixed", r.term, r.level, r.estimate, r.std_error))
        for r in self.random.itertuples(index=False):
            rows.append((r.group, "random", r.term, r.level, r.estimate, None))
        for r in self.sd.itertuples(index=False):
            rows.append((r.group, "sd", r.term, None, r.estimate, None))
        schema = "group string, effect string, term string, level string, estimate double, std_error double"
        df = spark.createDataFrame(rows, schema)
        return df if with_group else df.drop("group")

    def random_effects(self, spark: SparkSession) -> DataFrame:
        """Random intercepts with ``cond_sd``, their standard deviation given the data, the fixed
        coefficients and the variances."""
        rows = [(r.group, r.term, r.level, float(r.estimate), float(r.cond_sd))
                for r in self.random.itertuples(index=False)]
        return spark.createDataFrame(
            rows, "group string, term string, level string, estimate double, cond_sd double")

    def fit_status(self, spark: SparkSession) -> DataFrame:
        """One row per fitted group: convergence status, passes, deviance, rows, and the terms
        that have no finite estimate (every play of the level ended the same way)."""
        wide = self.fixed[self.fixed["std_error"] > UNBOUNDED_ERROR]
        unbounded = {g: [f"{t}{lv or ''}" for t, lv in zip(part["term"], part["level"])]
                     for g, part in wide.groupby("group")}
        rows = [(r.group, r.status, int(r.passes), float(r.deviance), int(r.rows), unbounded.get(r.group, []))
                for r in self.fit.itertuples(index=False)]
        return spark.createDataFrame(rows, "group string, status string, passes int, deviance double, "
                                     "rows long, unbounded_terms array<string>")

    @property
    def status(self) -> dict[str, str]:
        return dict(zip(self.fit["group"], self.fit["status"]))

    # ---- scoring

    def _group_effects(self, group: str | None):
        g = group if group is not None else self.groups[0]
        fixed = self.fixed[self.fixed["group"] == g]
        rnd = self.random[self.random["group"] == g]
        return fixed, rnd

    def known_levels(self, column: str, group: str | None = None) -> list[str]:
        """Levels of a categorical or random column seen in fitting (for one group)."""
        g = group if group is not None else self.groups[0]
        if column in self.layout.categorical:
            return list(self.extra["known"][g][column])
        _, rnd = self._group_effects(group)
        return list(rnd[rnd["term"] == column]["level"])

    def unseen_levels(self, df: DataFrame, group: str | None = None) -> list[tuple[str, str]]:
        """The smallest unseen level of each categorical or random column, in model column
        order (one small aggregation)."""
        aggs, cols = [], []
        for c in [*self.layout.categorical, *self.estimator.random]:
            known = self.known_levels(c, group)
            x = F.col(c).cast("string")
            aggs.append(F.min(F.when(x.isNotNull() & ~F.coalesce(x.isin(*known), F.lit(False)), x)).alias(c))
            cols.append(c)
        if not aggs:
            return []
        row = df.agg(*aggs).collect()[0]
        return [(c, row[c]) for c in cols if row[c] is not None]

    def linear_predictor(self, new_levels: str = "error", group: str | None = None) -> Column:
        """Log-odds as a column expression: fixed part plus random intercepts.

        ``new_levels='error'`` raises on a level never seen in fitting; ``'zero'`` gives such
        a level an effect of 0. Effects are embedded as literal maps, whose size is bounded by
        the level limit of the fit.
        """
        fixed, rnd = self._group_effects(group)
        est = {(t, lv): e for t, lv, e in zip(fixed["term"], fixed["level"], fixed["estimate"])}
        eta = F.lit(float(est.get((INTERCEPT, None), 0.0)))
        for c in self.layout.numeric:
            eta = eta + F.lit(float(est.get((c, None), 0.0))) * F.col(c).cast("double")

        def lookup(c: str, table: dict[str, float]) -> Column:
            x = F.col(c).cast("string")
            mapping = F.create_map(*[y for k, v in table.items() for y in (F.lit(k), F.lit(float(v)))])
            val = F.try_element_at(mapping, x)
            if new_levels == "zero":
                return F.coalesce(val, F.lit(0.0))
            return F.when(val.isNull() & x.isNotNull(),
                          F.raise_error(F.concat(F.lit(f"unseen level of {c}: "), x))).otherwise(val)

        for c in self.layout.categorical:
            # levels without a coefficient (the reference level) have effect 0
            table = {lv: float(est.get((c, lv), 0.0)) for lv in self.known_levels(c, group)}
            eta = eta + lookup(c, table)
        for c in self.estimator.random:
            sub = rnd[rnd["term"] == c]
            eta = eta + lookup(c, dict(zip(sub["level"], sub["estimate"])))
        if pairs := self.estimator.pairs:
            sub = rnd[rnd["term"] == pairs.name]
            effects = dict(zip(sub["level"], sub["estimate"]))
            # A pair that never occurred in fitting has the mean effect, 0.
            for c in pairs.counts:
                table = {lv: effects.get(pairs.level(lv, c), 0.0) for lv in self.known_levels(pairs.factor, group)}
                eta = eta + lookup(pairs.factor, table) * F.col(c).cast("double")
        return eta

    def transform(self, df: DataFrame, output: str = "pred", new_levels: str = "error",
                  group: str | None = None, check: bool = True) -> DataFrame:
        """Add the fitted probability. With ``new_levels='error'`` an unseen level fails the
        job before anything is computed, naming the first such column and level."""
        if new_levels == "error" and check:
            unseen = self.unseen_levels(df, group)
            if unseen:
                c, v = unseen[0]
                raise ValueError(f"unseen level of {c}: {v!r}")
        return df.withColumn(output, inverse_logit(self.linear_predictor(new_levels, group)))

    # ---- persistence

    def save(self, spark: SparkSession, path: str, mode: str = "overwrite") -> None:
        """Store the effects tables (Parquet) and the layout and fit status (JSON text)."""
        path = path.rstrip("/")
        fixed = [(r.group, r.term, r.level, float(r.estimate), float(r.std_error))
                 for r in self.fixed.itertuples(index=False)]
        spark.createDataFrame(fixed, "group string, term string, level string, estimate double, "
                              "std_error double").write.mode(mode).parquet(f"{path}/fixed")
        self.random_effects(spark) \
            .write.mode(mode).parquet(f"{path}/random")
        sd = [(r.group, r.term, float(r.estimate), int(r.levels)) for r in self.sd.itertuples(index=False)]
        spark.createDataFrame(sd, "group string, term string, estimate double, levels bigint") \
            .write.mode(mode).parquet(f"{path}/sd")
        meta = {"layout": self.layout.to_json(), "groups": self.groups,
                "estimator": {"numeric": list(self.estimator.numeric),
                              "categorical": list(self.estimator.categorical),
                              "random": list(self.estimator.random),
                              "label": self.estimator.label, "group": self.estimator.group,
                              "pairs": asdict(self.estimator.pairs) if self.estimator.pairs else None},
                "fit": self.fit.to_dict(orient="records"), "known": self.extra["known"]}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode(mode).text(f"{path}/meta")
        self.fit_status(spark).write.mode(mode).parquet(f"{path}/status")
        # written last: a model without it was not saved completely
        spark.createDataFrame([(len(self.groups),)], "groups long").write.mode(mode).parquet(f"{path}/complete")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixedLogitModel":
        path = path.rstrip("/")
        meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
        lay = meta["layout"]
        layout = Layout(lay["numeric"], lay["categorical"], lay["cat_levels"], lay["random"],
                        lay["rnd_levels"])
        pairs = meta["estimator"].pop("pairs", None)
        est = MixedLogit(**meta["estimator"], pairs=PairEffects(**pairs) if pairs else None)
        fixed = spark.read.parquet(f"{path}/fixed").toPandas()
        fixed["level"] = fixed["level"].astype(object).where(fixed["level"].notna(), None)
        return cls(est, layout, meta["groups"], fixed,
                   spark.read.parquet(f"{path}/random").toPandas(),
                   spark.read.parquet(f"{path}/sd").toPandas(),
                   pd.DataFrame(meta["fit"]), {"known": meta["known"]})
