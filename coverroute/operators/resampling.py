"""Intervals for group means by resampling whole units, such as all rows of a game.

Rows of one unit depend on each other, so a resample takes or leaves units as a whole. In a resample
each unit counts a Poisson(1) number of times. That is drawing as many units as there are, with
replacement, but each unit's number can be drawn where its rows are (Chamandy et al., "Estimating
uncertainty for massive data streams", 2012). One aggregation brings the rows to one record per unit;
after that only sums per group and resample are shuffled, whatever the number of units.

Numbers are drawn from the unit's id and the seed, and sums are kept in whole millionths, so the order
of rows doesn't change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000_000
#: Units whose numbers are drawn at once.
STEP = 500


def _resample(draws: int, seed: int):
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), STEP):
                some = batch.slice(at, STEP)
                times = np.array([np.random.default_rng([seed, h & (2**64 - 1)]).poisson(1.0, draws)
                                  for h in some["unit"].to_pylist()], np.float64)
                entries = some["entries"]
                unit = np.repeat(np.arange(len(some)), entries.value_lengths().to_numpy())
                group, total, rows = (c.to_numpy() for c in entries.flatten().flatten())
                for g in np.unique(group).tolist():
                    own = group == g
                    both = np.stack([total[own], rows[own]]).astype(np.float64) @ times[unit[own]]
                    sums[g] = sums.get(g, 0) + both.astype(np.int64)
        for g, (total, rows) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(draws, g)), pa.array(np.arange(draws)), pa.array(total), pa.array(rows)],
                ["group", "draw", "total", "rows"])
    return run


def resampled_means(df: DataFrame, unit: str, keys: Sequence[str], value: str, draws: int = 2000,
                    level: float = 0.95, seed: int = 2021) -> DataFrame:
    """Per group: ``n`` rows, their ``mean`` and the ``low`` and ``high`` ends of the middle ``level``
    of its means over ``draws`` resamples of units. Resamples without the group are left out.

    Meant for groups by a fixed vocabulary: a unit's groups travel as one record. Null keys form
    groups of their own; rows with a null value are left out.
    """
    parts = df.filter(F.col(value).isNotNull()).select(
        F.xxhash64(unit).alias("unit"), F.struct(*keys).alias("keys"), F.round(F.col(value) * PARTS).cast("long").alias("v"))
    sums = parts.groupBy("unit", "keys").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("rows"))
    units = sums.groupBy("unit").agg(F.collect_list(F.struct(
        F.xxhash64("keys").alias("group"), "total", "rows")).alias("entries"))
    drawn = (units.mapInArrow(_resample(draws, seed), "group long, draw long, total long, rows long")
             .groupBy("group", "draw").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).filter("rows > 0"))
    ends = F.percentile(F.col("total") / PARTS / F.col("rows"), F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    bands = drawn.groupBy("group").agg(ends.alias("ends"))
    whole = sums.groupBy("keys").agg(F.sum("rows").alias("n"), (F.sum("total") / PARTS / F.sum("rows")).alias("mean"))
    return whole.join(bands, F.xxhash64("keys") == F.col("group"), "left").select(
        "keys.*", "n", "mean", F.col("ends")[0].alias("low"), F.col("ends")[1].alias("high"))
