"""Where failures gather: combinations of conditions that fail more than each
condition explains, and task families that fail together."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewatch.functions import history as H
from pipewatch.operators import levels as L
from pipewatch.plans.common import master_rows
from pipewatch.plans.reports import MASTER_CTE
from pipewatch.session import storage_root

CONDITIONS = ("name", "host", "client_id", "hour")
MIN_RUNS = 10
MIN_SCORE = 3.0


def _fixed(columns) -> int:
    """A number for a set of conditions, one bit for each."""
    return sum(1 << CONDITIONS.index(c) for c in columns)


def failure_hotspots(spark: SparkSession, tables_dir: str, min_runs: int = MIN_RUNS, min_score: float = MIN_SCORE) -> DataFrame:
    """Combinations of family, host, client and hour that fail far more often
    than the worst of their parts does.

    The events are counted once, by all conditions; every other combination is
    summed from these counts. Combinations with fewer than `min_runs` runs are
    dropped before they meet their parts, none of which has fewer runs.
    """
    storage_root(spark)
    levels = {str(_fixed(c)): c for n in range(1, len(CONDITIONS) + 1) for c in combinations(CONDITIONS, n)}
    counts = L.status_counts(master_rows(spark, tables_dir), CONDITIONS)
    groups = L.grouped_levels(counts, levels, measures=("runs", "failures")).where(F.col("runs") >= min_runs)
    # Saved, since each group is looked up as a part of others.
    rates = L.with_rate(groups).withColumn("fixed", F.col("level").cast("int")).drop("level").checkpoint()

    found = rates.where((F.col("failures") > 0) & (F.bit_count("fixed") > 1))
    # Every part of a combination: what remains if some of its conditions go.
    masks = F.filter(F.sequence(F.lit(1), F.col("fixed") - 1), lambda m: m.bitwiseAND(F.col("fixed")) == m)
    wanted = found.withColumn("part", F.explode(masks))
    parts = rates.select(*[F.col(c).alias(f"part_{c}") for c in CONDITIONS], F.col("fixed").alias("part"), F.col("failure_rate").alias("part_rate"))
    kept = lambda c: F.when(F.col("part").bitwiseAND(_fixed([c])) > 0, F.col(c))
    wanted = wanted.select(*CONDITIONS, "part", "runs", "failures", "failure_rate", *[kept(c).alias(f"part_{c}") for c in CONDITIONS])
    same = reduce(lambda a, b: a & b, [wanted[c].eqNullSafe(parts[c]) for c in (f"part_{c}" for c in CONDITIONS)])
    worst = wanted.join(parts, (wanted["part"] == parts["part"]) & same).groupBy(*CONDITIONS).agg(
        F.first("runs").alias("runs"), F.first("failures").alias("failures"), F.first("failure_rate").alias("failure_rate"), F.max("part_rate").alias("worst")
    )
    scored = worst.withColumn("expected_failures", F.col("runs") * F.col("worst")).withColumn(
        "score", (F.col("failures") - F.col("expected_failures")) / F.sqrt("expected_failures")
    )
    return scored.where(F.col("score") >= min_score).drop("worst")


_SAME_PART = " AND ".join(f"(p.fixed & {_fixed([c])} = 0 OR p.{c} = g.{c})" for c in CONDITIONS)
FAILURE_HOTSPOTS_SQL = f"""
WITH {MASTER_CTE},
all_groups AS (
  SELECT {', '.join(CONDITIONS)}, {' + '.join(f"(1 - grouping({c})) * {_fixed([c])}" for c in CONDITIONS)} AS fixed,
         count(*) FILTER (WHERE event_name = 'RUNNING') AS runs, count(*) FILTER (WHERE event_name = 'FAILED') AS failures
  FROM master GROUP BY CUBE ({', '.join(CONDITIONS)})),
g AS (SELECT *, failures / runs AS failure_rate FROM all_groups
      WHERE fixed > 0 AND runs > 0 AND {' AND '.join(f"(fixed & {_fixed([c])} = 0 OR {c} IS NOT NULL)" for c in CONDITIONS)}),
w AS (SELECT g.*, (SELECT max(p.failure_rate) FROM g p WHERE p.fixed & g.fixed = p.fixed AND p.fixed <> g.fixed AND {_SAME_PART}) * runs AS expected
      FROM g WHERE runs >= {MIN_RUNS} AND failures > 0 AND bit_count(CAST(fixed AS INTEGER)) > 1)
SELECT name, host, client_id, hour, CAST(runs AS BIGINT) AS runs, CAST(failures AS BIGINT) AS failures, failure_rate,
       expected AS expected_failures, (failures - expected) / sqrt(expected) AS score
FROM w WHERE (failures - expected) / sqrt(expected) >= {MIN_SCORE}
"""


def joint_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of families that fail in the same hour on the same host, with how much
    more often they do than independent failures on these hosts would.

    Hours in which the same families fail on a host are counted together before
    any pair is formed, so the pairs grow with the different sets of families and
    not with the hours.
    """
    storage_root(spark)
    slot = ["host", "hour_start"]
    master = master_rows(spark, tables_dir).where(F.col("host").isNotNull()).withColumn("hour_start", H.hour_start(F.col("ts")))
    failed = F.collect_set(F.when(F.col("event_name") == "FAILED", F.col("name")))
    sets = master.groupBy(*slot).agg(F.array_sort(failed).alias("names")).groupBy("host", "names").agg(F.count("*").alias("slots")).checkpoint()

    host_slots = sets.groupBy("host").agg(F.sum("slots").alias("host_slots"))
    by_host = sets.select("host", "slots", F.explode("names").alias("name")).groupBy("host", "name").agg(F.sum("slots").alias("slots")).checkpoint()
    totals = by_host.groupBy("name").agg(F.sum("slots").alias("slots"))
    same = sets.where(F.size("names") > 1).groupBy("names").agg(F.sum("slots").alias("slots"))
    first = same.select("names", "slots", F.posexplode("names").alias("i", "name_a"))
    pairs = first.select("name_a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("name_b"), "slots")
    together = pairs.groupBy("name_a", "name_b").agg(F.sum("slots").alias("slots_together")).checkpoint()

    of = lambda table, side: table.withColumnsRenamed({"name": f"name_{side}", "slots": f"slots_{side}"})
    chance = together.join(of(by_host, "a"), "name_a").join(of(by_host, "b"), ["host", "name_b"]).join(host_slots, "host")
    expected = chance.groupBy("name_a", "name_b").agg(F.sum(F.col("slots_a") * F.col("slots_b") / F.col("host_slots")).alias("expected_together"))
    joined = together.join(expected, ["name_a", "name_b"]).join(of(totals, "a"), "name_a").join(of(totals, "b"), "name_b")
    return joined.select(
        "name_a", "name_b", "slots_a", "slots_b", "slots_together", "expected_together", (F.col("slots_together") / F.col("expected_together")).alias("lift")
    )


JOINT_FAILURES_SQL = f"""
WITH {MASTER_CTE},
m AS (SELECT host, date_trunc('hour', ts) AS slot, name, event_name FROM master WHERE host IS NOT NULL),
n AS (SELECT host, count(DISTINCT slot) AS slots FROM m GROUP BY host),
f AS (SELECT DISTINCT host, slot, name FROM m WHERE event_name = 'FAILED'),
h AS (SELECT host, name, count(*) AS slots FROM f GROUP BY ALL),
t AS (SELECT name, sum(slots) AS slots FROM h GROUP BY name),
p AS (SELECT a.name AS name_a, b.name AS name_b, count(*) AS together FROM f a JOIN f b USING (host, slot) WHERE a.name < b.name GROUP BY ALL),
e AS (SELECT a.name AS name_a, b.name AS name_b, sum(a.slots * b.slots / n.slots) AS expected
      FROM h a JOIN h b USING (host) JOIN n USING (host) WHERE a.name < b.name GROUP BY ALL)
SELECT name_a, name_b, CAST(a.slots AS BIGINT) AS slots_a, CAST(b.slots AS BIGINT) AS slots_b, CAST(together AS BIGINT) AS slots_together,
       expected AS expected_together, together / expected AS lift
FROM p JOIN e USING (name_a, name_b) JOIN t a ON a.name = name_a JOIN t b ON b.name = name_b
"""

ORACLE_CASES = {
    "failure_hotspots": (failure_hotspots, FAILURE_HOTSPOTS_SQL),
    "joint_failures": (joint_failures, JOINT_FAILURES_SQL),
}
