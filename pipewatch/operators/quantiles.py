"""Exact nearest-rank quantiles per group without sorting whole groups.

The nearest-rank q-quantile of n values is the smallest value d with at least
ceil(q * n) values <= d. A sketch (`percentile_approx`, rank error at most
n / accuracy) first brackets the answer between two values lo and hi per
group. Only values inside [lo, hi] are then counted per distinct value and
ranked, offset by the count of values below lo. Rows of a hot group are
combined by partial aggregates, and the ranked candidates are a small slice
of each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    q: float,
    accuracy: int = 10_000,
    min_count: int = 1,
    out: str = "quantile",
) -> DataFrame:
    """(keys, n, out) for every group with at least `min_count` non-null values."""
    keys = list(keys)
    v = F.col(value)
    margin = 4.0 / accuracy
    lo_q, hi_q = max(0.0, q - margin), min(1.0, q + margin)
    vals = df.where(v.isNotNull())
    stats = (
        vals.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, [lo_q, hi_q], accuracy).alias("_b"))
        .where(F.col("_n") >= min_count)
        .select(
            *keys,
            "_n",
            F.ceil(F.col("_n") * F.lit(q) - F.lit(1e-9)).alias("_r"),
            F.col("_b")[0].alias("_lo"),
            F.col("_b")[1].alias("_hi"),
        )
    )
    tagged = vals.join(stats, keys, "inner")
    below = tagged.groupBy(*keys).agg(F.count(F.when(v < F.col("_lo"), 1)).alias("_below"))
    cand = (
        tagged.where((v >= F.col("_lo")) & (v <= F.col("_hi")))
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cand.join(below, keys).join(stats.select(*keys, "_n", "_r"), keys).withColumn(
        "_cum", F.col("_below") + F.sum("_c").over(w)
    )
    return ranked.where(F.col("_cum") >= F.col("_r")).groupBy(*keys).agg(F.first("_n").alias("n"), F.min(value).alias(out))
