"""Failure sequences against a full search. The log lines are made up for the test."""

import random
from collections import Counter

from pipewatch import schemas
from pipewatch.functions.logs import DEFAULT_WORKSPACE_ROOT
from pipewatch.plans.sequences import PatternTree, failure_sequences

MESSAGES = ["alpha 12", "beta", "gamma  x", "delta", ""]
TEMPLATES = dict(zip(MESSAGES, ["alpha #", "beta", "gamma x", "delta"]))


def holds(sequence, pattern):
    rest = iter(sequence)
    return all(m in rest for m in pattern)


def test_failure_sequences_against_a_full_search(spark, tmp_path):
    rng, rows, failing, clean = random.Random(7), [], [], []
    for log in range(24):
        texts = [rng.choice(MESSAGES) for _ in range(rng.randint(3, 11))]
        (clean if log % 3 == 0 else failing).append([TEMPLATES[t] for t in texts if t])
        if log % 3:
            texts += ["an error", "beta", "delta", "another exception"]
        rows += [(f"{DEFAULT_WORKSPACE_ROOT}C{log:06}/02_Logs/x.log", 5 * i, t + "\r" * (log % 2)) for i, t in enumerate(texts or ["  "])]
    rows.append((f"{DEFAULT_WORKSPACE_ROOT}C/03_Outputs/x.log", 1, "an error"))
    spark.createDataFrame(rows, schemas.LOG_LINES).repartition(3).write.parquet(f"{tmp_path}/script_log_lines.parquet")

    frequent, found = {}, [()]
    while found:
        found = [(*p, m) for p in found for m in TEMPLATES.values()]
        found = [p for p in found if sum(holds(s, p) for s in failing) >= 4]
        frequent |= {p: sum(holds(s, p) for s in failing) for p in found}
    longer = lambda p: (frequent.get((*p[:i], m, *p[i:]), 0) for i in range(len(p) + 1) for m in TEMPLATES.values())
    expected = {p: (n, sum(holds(s, p) for s in clean)) for p, n in frequent.items() if len(p) > 1 and n not in longer(p)}
    got = failure_sequences(spark, str(tmp_path), min_logs=4).collect()
    assert len(got) == len(expected) > 10
    assert {tuple(r.pattern): (r.failing_logs, r.clean_logs) for r in got} == expected
    assert all((r.failing_share, r.clean_share) == (r.failing_logs / 16, r.clean_logs / 8) for r in got)
    assert failure_sequences(spark, str(tmp_path), min_logs=17).collect() == []


def test_a_tree_finds_every_held_pattern():
    rng = random.Random(1)
    patterns = sorted({tuple(rng.choices(range(4), k=rng.randint(1, 5))) for _ in range(200)})
    tree = PatternTree(patterns)
    for _ in range(30):
        sequence = rng.choices(range(5), k=rng.randint(0, 12))
        assert Counter(tree.held(sequence)) == Counter(i for i, p in enumerate(patterns) if holds(sequence, p))
