"""Running aggregates over ordered rows that stay parallel under hot keys.

A plain `Window.partitionBy(key).orderBy(...)` sorts every row of a key in one
task; a task, host or log holding a third of all rows would then hold a third
of the job. Here the ordered rows of a key are cut into buckets by a column
that is monotone in the order (an hour of the timestamp, a range of ids). The
running aggregate is computed inside each (key, bucket) window, each bucket's
total is carried forward over the small per-key table of buckets, and the
two are combined with one join on (key, bucket). The result equals the plain
window exactly. Where even the buckets of a key are too many for one task, they
are carried through wider buckets in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
WIDER = 4096


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    aggs: dict[str, tuple[str, str]],
    inclusive: bool = True,
    levels: int = 1,
) -> DataFrame:
    """Adds running aggregates per `keys` in `order` order.

    `aggs` maps an output column to (op, input column) with op one of `sum`,
    `max` or `last` (the latest non-null value). `inclusive` includes the
    current row. `bucket` must not decrease along `order` within a key, and
    `order` must be a total order of each key's rows. With `levels` above 1,
    every further level joins WIDER buckets into one.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    part = [*keys, _B]
    data = df.withColumn(_B, bucket)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    pos = F.struct(*order_cols)
    local = {}
    totals = []
    for out, (op, col) in aggs.items():
        c = F.col(col)
        if op == "sum":
            local[out] = F.sum(c).over(w)
            totals.append(F.sum(c).alias(out))
        elif op == "max":
            local[out] = F.max(c).over(w)
            totals.append(F.max(c).alias(out))
        elif op == "last":
            local[out] = F.last(c, ignorenulls=True).over(w)
            totals.append(F.max_by(c, F.when(c.isNotNull(), pos)).alias(out))
        else:
            raise ValueError(f"unknown running aggregate {op!r}")
    data = data.select("*", *[v.alias(f"_in_{k}") for k, v in local.items()])

    per_bucket = data.groupBy(*part).agg(*totals)
    if levels > 1:
        wider = {f"_pre_{out}": (op, out) for out, (op, _) in aggs.items()}
        position = per_bucket.withColumnRenamed(_B, "_position")
        offsets = running(position, keys, ["_position"], range_bucket("_position", WIDER), wider, inclusive=False, levels=levels - 1)
        offsets = offsets.withColumnRenamed("_position", _B).drop(*aggs)
    else:
        offsets = carried_forward(per_bucket, keys, aggs)

    joined = data.join(offsets, part, "left")
    outs = []
    for out, (op, _) in aggs.items():
        inner, pre = F.col(f"_in_{out}"), F.col(f"_pre_{out}")
        if op == "sum":
            outs.append((F.coalesce(inner, F.lit(0)) + F.coalesce(pre, F.lit(0))).alias(out))
        elif op == "max":
            outs.append(F.greatest(inner, pre).alias(out))
        else:
            outs.append(F.coalesce(inner, pre).alias(out))
    return joined.select(*df.columns, *outs)


def carried_forward(per_bucket: DataFrame, keys: list[str], aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """What all earlier buckets of a key add up to, for each of its buckets."""
    before = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for out, (op, _) in aggs.items():
        c = F.col(out)
        if op == "sum":
            carried.append(F.sum(c).over(before).alias(f"_pre_{out}"))
        elif op == "max":
            carried.append(F.max(c).over(before).alias(f"_pre_{out}"))
        else:
            carried.append(F.last(c, ignorenulls=True).over(before).alias(f"_pre_{out}"))
    return per_bucket.select(*keys, _B, *carried)


def hour_bucket(ts: str = "ts") -> Column:
    """Hours since the epoch: a bucket monotone in a timestamp."""
    return (F.unix_date(F.col(ts).cast("date")) * 24 + F.hour(ts)).cast("long")


def range_bucket(col: str, width: int = 1 << 16) -> Column:
    """Fixed-width ranges of an integer column."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")
