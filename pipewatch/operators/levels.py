"""Failure rates at several grouping levels in one pass, and their top-k.

A level is a labelled list of grouping columns. Instead of one aggregate per
level, the master rows are first reduced to counts at the finest grain all
levels share (a partial, map-side combined aggregate), and the levels are then
computed from that small table with one grouping-sets aggregate (a single
Expand). Rows whose own level columns contain a null are dropped per level,
so a null host still counts under the other levels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipewatch.functions import history as H

REPORT_LEVELS: dict[str, tuple[str, ...]] = {
    "name": ("name",),
    "host": ("host",),
    "host_client_id": ("host", "client_id"),
    "client_id": ("client_id",),
    "pipeline_signature": ("pipeline_signature",),
}

CALENDAR_LEVELS: dict[str, tuple[str, ...]] = {
    "hour": ("hour",),
    "dayofweek": ("dayofweek",),
    "yearmo": ("yearmo",),
    "yearmo_client_id": ("yearmo", "client_id"),
    "yearmo_hour": ("yearmo", "hour"),
    "yearmo_name": ("yearmo", "name"),
}


def level_label(columns: Sequence[str]) -> str:
    return "_".join(columns)


def level_columns(levels: Mapping[str, Sequence[str]]) -> list[str]:
    cols: list[str] = []
    for group in levels.values():
        for c in group:
            if c not in cols:
                cols.append(c)
    return cols


def status_counts(master: DataFrame, keys: Sequence[str]) -> DataFrame:
    """runs (RUNNING rows), failures (FAILED rows) and events per key."""
    ev = F.col("event_name")
    return master.groupBy(*keys).agg(
        H.count_status(ev, "RUNNING").alias("runs"),
        H.count_status(ev, "FAILED").alias("failures"),
        F.count(F.lit(1)).alias("events"),
    )


def grouped_levels(
    counts: DataFrame,
    levels: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
    measures: Sequence[str] = ("runs", "failures", "events"),
) -> DataFrame:
    """Sums `measures` per level over a pre-aggregated `counts` table.

    Output: `level`, the `by` columns, every level column (null outside the
    row's level) and the summed measures. Groups with a null in one of their
    own level columns are dropped.
    """
    if "event_name" in level_columns(levels):
        raise ValueError("event_name can not be a level column")
    cols = level_columns(levels)
    sets = [[*by, *group] for group in levels.values()]
    agg = counts.groupingSets(sets, *by, *cols).agg(
        *[F.sum(m).alias(m) for m in measures],
        F.grouping_id().alias("_gid"),
    )
    n = len(cols)
    label = None
    keep = None
    for name, group in levels.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in group)
        hit = F.col("_gid") == gid
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
        own = F.lit(True)
        for c in group:
            own = own & F.col(c).isNotNull()
        cond = hit & own
        keep = cond if keep is None else keep | cond
    return agg.where(keep).select(label.alias("level"), *by, *cols, *measures)


def with_rate(df: DataFrame, runs: str = "runs", failures: str = "failures", out: str = "failure_rate") -> DataFrame:
    return df.withColumn(out, H.ratio(F.col(failures), F.col(runs)))


def top_k(
    rates: DataFrame,
    partition: Sequence[str],
    key_columns: Sequence[str],
    k: int = 30,
    min_runs: int = 10,
    runs: str = "runs",
    rate: str = "failure_rate",
) -> DataFrame:
    """Groups with at least `min_runs` runs, ranked by rate then runs (both
    descending, null rates last) then the key columns ascending; the first k
    of each partition get `rank` 1..k."""
    order = [F.col(rate).desc_nulls_last(), F.col(runs).desc()] + [F.col(c).asc_nulls_first() for c in key_columns]
    w = Window.partitionBy(*partition).orderBy(*order)
    return rates.where(F.col(runs) >= min_runs).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def ranked_levels(
    counts: DataFrame,
    levels: Mapping[str, Sequence[str]],
    by: Sequence[str] = (),
    k: int = 30,
    min_runs: int = 10,
) -> DataFrame:
    """Top-k failure rates per level (and per `by` key) from pre-aggregated counts.

    Output: `by`, level, rank, level columns, count_runs, failure_rate.
    """
    cols = level_columns(levels)
    rates = with_rate(grouped_levels(counts, levels, by, ("runs", "failures")))
    ranked = top_k(rates, [*by, "level"], cols, k=k, min_runs=min_runs)
    return ranked.select(
        *by,
        "level",
        "rank",
        *cols,
        F.col("runs").alias("count_runs"),
        "failure_rate",
    )
