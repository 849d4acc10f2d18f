"""Joining points in time to the intervals that hold them, without comparing all.

An interval's level is the smallest k for which 2^k hours cover its length, so it
touches two or three blocks of that width at most. Points are looked up in their
block of every level. The join is an equality on key, level and block, whatever
the lengths of the intervals, and each pair meets once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipewatch.functions import history as H

HOUR = 3_600_000_000
#: Levels up to the span from year 1 to year 9999.
LEVELS = 28


def _block(ts: str, level: str) -> Column:
    return F.floor(H.micros_of(F.col(ts)) / (F.lit(float(HOUR)) * F.pow(F.lit(2.0), F.col(level))))


def points_in_intervals(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str, start: str, end: str) -> DataFrame:
    """Pairs of a point and an interval with equal `keys` and start <= at <= end.
    Rows with a null in any of these columns match nothing."""
    hours = (H.micros_of(F.col(end)) - H.micros_of(F.col(start))) / F.lit(float(HOUR))
    level = F.ceil(F.log2(F.greatest(hours, F.lit(1.0)))).cast("int")
    spans = intervals.where(F.col(start) <= F.col(end)).withColumn("_level", level)
    spans = spans.withColumn("_block", F.explode(F.sequence(_block(start, "_level"), _block(end, "_level"))))
    spots = points.where(F.col(at).isNotNull()).withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    spots = spots.withColumn("_block", _block(at, "_level"))
    return spots.join(spans, [*keys, "_level", "_block"]).where(F.col(at).between(F.col(start), F.col(end))).drop("_level", "_block")
