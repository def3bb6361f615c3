"""Column expressions shared by the jobs: flags, strict aggregates, safe statistics.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def indicator(cond: Column) -> Column:
    """0/1 flag of a condition; a null condition stays null."""
    return cond.cast("int")


def not_in(x: Column | str, values: Iterable) -> Column:
    """True when ``x`` is not one of ``values``; a null ``x`` counts as not in the list."""
    return ~F.coalesce(_c(x).isin(*list(values)), F.lit(False))


def strict_mean(x: Column | str) -> Column:
    """Mean over the group that is null as soon as one input is null."""
    x = _c(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.avg(x))


def strict_max(x: Column | str) -> Column:
    """Maximum over the group that is null as soon as one input is null."""
    x = _c(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.max(x))


def strict_stddev(x: Column | str) -> Column:
    """Sample standard deviation that is null if any input is null (and for one row)."""
    x = _c(x)
    return F.when(F.count(x) == F.count(F.lit(1)), F.stddev_samp(x))


def strict_mean_where(cond: Column, x: Column | str) -> Column:
    """Mean of ``x`` over rows meeting ``cond``; null if none or if any of them is null."""
    x = _c(x)
    return F.when((F.count_if(cond) > 0) & (F.count_if(cond & x.isNull()) == 0),
                  F.avg(F.when(cond, x)))


def inverse_logit(x: Column | str) -> Column:
    """Log-odds to probability, ``1 / (1 + exp(-x))``: finite and exact at +/-800."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_c(x)))


def over_expected(outcome: Column | str, pred: Column | str) -> Column:
    """Outcome minus predicted probability: completions over expected for one row."""
    return _c(outcome) - _c(pred)


def concat_label(a: Column | str, sep: str, b: Column | str) -> Column:
    """``a + sep + b`` with the text ``NA`` standing for a null part."""
    return F.concat(F.coalesce(_c(a), F.lit("NA")), F.lit(sep), F.coalesce(_c(b), F.lit("NA")))


def safe_corr(x: Column | str, y: Column | str, window=None) -> Column:
    """Pearson correlation over pairs with both values present; null (never an error) when
    there are fewer than two pairs or either side is constant. With ``window`` the
    correlation is computed over that window instead of a group."""
    x, y = _c(x), _c(y)
    parts = [F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)]
    if window is not None:
        parts = [p.over(window) for p in parts]
    sxy, sxx, syy = parts
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def rounded_r_squared(x: Column | str, y: Column | str, digits: int = 3, window=None) -> Column:
    """Squared correlation rounded half-to-even."""
    return F.bround(F.pow(safe_corr(x, y, window), 2), digits)


LOSS_EPS = 1e-15


def binary_log_loss(y: Column | str, p: Column | str, eps: float = LOSS_EPS) -> Column:
    """Per-row binary cross-entropy with ``p`` clipped to ``[eps, 1 - eps]``.

    A null outcome or prediction gives a null loss; it is never clipped into a bound.
    """
    y, p = _c(y), _c(p)
    clipped = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    loss = -(y * F.log(clipped) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - clipped))
    return F.when(y.isNotNull() & p.isNotNull(), loss)
