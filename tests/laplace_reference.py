"""A dense, single-machine Laplace fit of the logistic mixed model, used only to check the
distributed estimator. It shares no code with it: the conditional modes come from plain
Newton iterations on a dense design, the deviance is evaluated directly, and the outer
optimisation is BFGS on finite-difference gradients."""

from __future__ import annotations

import numpy as np
import pandas as pd


def design(frame: pd.DataFrame, numeric, categorical, random):
    """Dense X (intercept, numerics, treatment dummies against the first sorted level) and
    one-hot Z blocks."""
    cols = [np.ones(len(frame))]
    names = [("(Intercept)", None)]
    for c in numeric:
        cols.append(frame[c].astype(float).to_numpy())
        names.append((c, None))
    for c in categorical:
        levels = sorted(frame[c].astype(str).unique())
        for lv in levels[1:]:
            cols.append((frame[c].astype(str) == lv).astype(float).to_numpy())
            names.append((c, lv))
    X = np.column_stack(cols)
    blocks, rnames = [], []
    for c in random:
        levels = sorted(frame[c].astype(str).unique())
        Zk = np.column_stack([(frame[c].astype(str) == lv).astype(float).to_numpy() for lv in levels])
        blocks.append(Zk)
        rnames.append([(c, lv) for lv in levels])
    return X, blocks, names, rnames


def laplace_deviance(beta, theta, X, blocks, y, u0=None):
    Z = np.column_stack(blocks)
    lam = np.concatenate([np.full(b.shape[1], abs(t)) for b, t in zip(blocks, theta)])
    A = Z * lam[None, :]
    off = X @ beta
    u = np.zeros(A.shape[1]) if u0 is None else u0.copy()
    for _ in range(100):
        eta = off + A @ u
        mu = 1.0 / (1.0 + np.exp(-eta))
        w = mu * (1 - mu)
        grad = A.T @ (y - mu) - u
        H = A.T @ (A * w[:, None]) + np.eye(len(u))
        step = np.linalg.solve(H, grad)
        u = u + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = off + A @ u
    mu = 1.0 / (1.0 + np.exp(-eta))
    w = mu * (1 - mu)
    H = A.T @ (A * w[:, None]) + np.eye(len(u))
    ll = np.sum(y * eta - np.logaddexp(0.0, eta))
    sign, logdet = np.linalg.slogdet(H)
    return -2 * ll + u @ u + logdet, u


def fd_gradient(f, x, h=1e-5):
    g = np.zeros_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h
        g[i] = (f(x + e) - f(x - e)) / (2 * h)
    return g


def fit(X, blocks, y, x0=None, iters=200):
    """BFGS with backtracking on the Laplace deviance over (beta, theta)."""
    p, K = X.shape[1], len(blocks)

    def f(x):
        return laplace_deviance(x[:p], x[p:], X, blocks, y)[0]

    x = np.concatenate([np.zeros(p), np.ones(K)]) if x0 is None else x0.copy()
    fx = f(x)
    g = fd_gradient(f, x)
    B = np.eye(len(x)) * 1e-3
    for _ in range(iters):
        d = -B @ g
        t = 1.0
        while True:
            xn = x + t * d
            fn = f(xn)
            if fn <= fx + 1e-4 * t * g @ d or t < 1e-10:
                break
            t *= 0.5
        gn = fd_gradient(f, xn)
        s, yv = xn - x, gn - g
        if s @ yv > 1e-12:
            rho = 1.0 / (s @ yv)
            I = np.eye(len(x))
            B = (I - rho * np.outer(s, yv)) @ B @ (I - rho * np.outer(yv, s)) + rho * np.outer(s, s)
        x, fx, g = xn, fn, gn
        if np.max(np.abs(g)) < 1e-5:
            break
    x[p:] = np.abs(x[p:])
    return x, fx
