"""Split-half stability: pair a metric's group means in two halves of the weeks, correlate
them, and fit a trend line through the pairs.

The input is summed up once per group and week; every split of the weeks is then a small
aggregation of these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.functions import pandas_udf

from coverroute.functions.columns import rounded_r_squared
from coverroute.functions.tdist import t_quantile

ODD_WEEKS = (1, 3, 5, 7, 9, 11, 13, 15, 17)
EVEN_WEEKS = (2, 4, 6, 8, 10, 12, 14, 16)
EARLY_WEEKS = (1, 2, 3, 4, 5, 6, 7, 8, 9)
END_WEEKS = (10, 11, 12, 13, 14, 15, 16, 17)

SPLITS = {
    "odd_even": (ODD_WEEKS, EVEN_WEEKS, "odd_weeks", "even_weeks"),
    "halves": (EARLY_WEEKS, END_WEEKS, "early_weeks", "end_weeks"),
}


def period_sums(df: DataFrame, keys: Sequence[str], value: str, period: str,
                weight: str | None = None) -> DataFrame:
    """Per group and period (a week, a season): what is needed for means over any set of periods.

    ``weight`` (optional) says how many copies of the row count; it lets a caller pass a
    pre-aggregated frame instead of repeated rows. Groups with a null key are left out.
    """
    v = F.col(value)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return (df.dropna(subset=list(keys)).groupBy(*keys, period)
            .agg(F.sum(w * v).alias("_total"), F.sum(w).alias("_rows"),
                 F.sum(F.when(v.isNull(), w).otherwise(F.lit(0))).alias("_unknown")))


def _mean_over(cond: Column) -> tuple[Column, Column]:
    """Mean over the periods meeting ``cond`` (null when a counted value is null or no row
    counts) and the row count."""
    def total(name: str) -> Column:
        return F.sum(F.when(cond, F.coalesce(name, F.lit(0))).otherwise(F.lit(0)))

    rows = total("_rows")
    return F.when((rows > 0) & (total("_unknown") == 0), total("_total") / rows), rows


def paired_periods(sums: DataFrame, keys: Sequence[str], period: str, first: Sequence[int],
                   second: Sequence[int], names: tuple[str, str], min_n: int = 20) -> DataFrame:
    """``paired_halves`` from the sums of ``period_sums``, which several splits can share."""
    a, b = names
    (m1, n1), (m2, n2) = (_mean_over(F.col(period).isin(*half)) for half in (first, second))
    pairs = (sums.groupBy(*keys).agg(m1.alias(a), m2.alias(b), (n1 + n2).cast("long").alias("n"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("n") > min_n)))
    # The kept groups are bounded by the key vocabularies, so one window over them is small.
    everything = Window.partitionBy()
    return pairs.withColumn("r_squared", rounded_r_squared(F.col(a), F.col(b), window=everything))


def paired_halves(df: DataFrame, keys: Sequence[str], value: str, week: str,
                  first: Sequence[int], second: Sequence[int], names: tuple[str, str],
                  min_n: int = 20, weight: str | None = None) -> DataFrame:
    """One row per group with a mean in both halves and more than ``min_n`` rows combined.

    The columns are the keys, the two half means, ``n`` and ``r_squared``: the squared correlation
    of the two halves over all kept groups, rounded half-to-even to 3 decimals, null when it is
    undefined.
    """
    return paired_periods(period_sums(df, keys, value, week, weight), keys, week, first, second,
                          names, min_n)


@pandas_udf(T.DoubleType())
def _t975(df: pd.Series) -> pd.Series:
    return df.map(lambda d: t_quantile(0.975, float(d)) if pd.notna(d) and d > 0 else None)


def fitted_line(pairs: DataFrame, x: str, y: str, label: Column) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with what its 95% band needs anywhere on the line.

    One row: pairs, slope, intercept, resid_sd = sqrt((Syy - Sxy^2/Sxx)/(pairs - 2)), t_975
    and band_at_mean = t_975 * resid_sd / sqrt(pairs), then the smallest, largest and mean ``x`` and
    Sxx. The line is null with fewer than
    three pairs or a constant ``x``; the t quantile is null with fewer than three pairs.
    """
    xc, yc = F.col(x), F.col(y)
    agg = pairs.agg(F.regr_count(yc, xc).alias("pairs"),
                    F.regr_sxx(yc, xc).alias("_sxx"), F.regr_sxy(yc, xc).alias("_sxy"),
                    F.regr_syy(yc, xc).alias("_syy"),
                    F.regr_slope(yc, xc).alias("_slope"),
                    F.regr_intercept(yc, xc).alias("_intercept"),
                    F.min(xc).alias("min_x"), F.max(xc).alias("max_x"), F.avg(xc).alias("mean_x"))
    n, sxx = F.col("pairs"), F.col("_sxx")
    ok = (n >= 3) & (sxx > 0)
    resid_var = (F.col("_syy") - F.col("_sxy") * F.col("_sxy") / sxx) / (n - 2)
    resid_sd = F.when(ok, F.sqrt(F.greatest(resid_var, F.lit(0.0))))
    t975 = F.when(n >= 3, _t975((n - 2).cast("double")))
    return agg.select(
        label.alias("comparison"), n.cast("long").alias("pairs"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        resid_sd.alias("resid_sd"), t975.alias("t_975"),
        F.when(n >= 3, t975 * resid_sd / F.sqrt(n.cast("double"))).alias("band_at_mean"),
        "min_x", "max_x", "mean_x", sxx.alias("sxx"))


def trend_line(pairs: DataFrame, x: str, y: str, label: Column) -> DataFrame:
    """The least-squares line with the 95% band for the mean at ``mean x``."""
    return fitted_line(pairs, x, y, label).drop("min_x", "max_x", "mean_x", "sxx")


def trend_band(pairs: DataFrame, x: str, y: str, label: Column, points: int = 80) -> DataFrame:
    """The trend line and its 95% band at ``points`` evenly spaced places from the smallest to the
    largest ``x``: fit -/+ t_975 * resid_sd * sqrt(1/pairs + (x - mean x)^2 / Sxx). No rows where
    the line is undefined."""
    line = fitted_line(pairs, x, y, label).filter(F.col("slope").isNotNull())
    place = F.col("min_x") + (F.col("max_x") - F.col("min_x")) * (F.col("point") - 1) / (points - 1)
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    reach = F.col("t_975") * F.col("resid_sd") * F.sqrt(
        1 / F.col("pairs") + F.pow(F.col("x") - F.col("mean_x"), F.lit(2)) / F.col("sxx"))
    return (line.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn("x", place)
            .select("comparison", "point", "x", fit.alias("fit"), (fit - reach).alias("low"),
                    (fit + reach).alias("high")))
