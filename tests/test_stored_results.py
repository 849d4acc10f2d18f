"""Summaries, indexes and releases that are stored and renewed. Tables and log
files written here are made up for the tests."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from oracle import duck
from pipewatch import schemas
from pipewatch.plans import history as HI
from pipewatch.plans import refresh as N
from pipewatch.plans import reports as P
from pipewatch.plans import runs as U
from pipewatch.plans.windows import RunSummaries
from pipewatch.sources import store
from pipewatch.sources import tables as S
from pipewatch.sources.logfiles import LogRoot
from pipewatch.sources.word_index import WordIndex


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_windows_from_summaries_that_grow(spark, tables, tmp_path):
    """Summaries brought up to date twice answer as if made at once, and within
    their bounds."""
    events, tasks = S.read_table(spark, tables, "task_events"), S.read_table(spark, tables, "tasks")
    grown, whole = RunSummaries(spark, f"{tmp_path}/grown"), RunSummaries(spark, f"{tmp_path}/whole")
    top = events.agg({"id": "max"}).first()[0]
    grown.refresh(events.where(f"id <= {top - 300}"), tasks)
    days = grown.table().select("day").distinct().count()
    assert 0 < grown.changed_days(events, top - 300).count() < days / 2
    grown.refresh(events, tasks)
    whole.refresh(events, tasks)
    exact = lambda s: sorted(map(tuple, s.table().select("day", "name", "runs").collect()))
    assert exact(grown) == exact(whole)

    sql = f"""WITH {U.RUNS_CTE} SELECT t.name, r.task_id, r.duration_seconds AS d, date_trunc('month', r.start_ts) AS month
              FROM runs r JOIN tasks t ON t.id = r.task_id WHERE r.end_ts IS NOT NULL"""
    runs = defaultdict(list)
    for r in duck(tables, sql).itertuples():
        for back in (1, 2, 3):
            n = r.month.year * 12 + r.month.month - 1 + back
            runs[f"{n // 12}-{n % 12 + 1:02}-01", r.name].append((r.d, r.task_id))
    rows = grown.windows().collect()
    assert {(str(r["as_of"]), r["name"]) for r in rows} == set(runs)
    for r in rows:
        mine = runs[str(r["as_of"]), r["name"]]
        lengths, ids = sorted(d for d, _ in mine), {i for _, i in mine}
        assert r["runs"] == len(mine) and abs(r["distinct_tasks"] - len(ids)) <= 0.05 * len(ids)
        for q, v in ((0.5, r["p50_seconds"]), (0.95, r["p95_seconds"])):
            assert bisect_right(lengths, v) >= (q - 0.02) * len(mine) and bisect_left(lengths, v) <= (q + 0.02) * len(mine)
    some = grown.windows(["2024-02-15", "2024-02-15"]).collect()
    assert {str(r["as_of"]) for r in some} == {"2024-02-15"} and len(some) == sum(1 for day, _ in runs if day == "2024-02-01")


def test_summaries_follow_another_history(spark, tmp_path):
    at = lambda day, hour: datetime(2024, 1, day, hour)
    run = lambda i, day: [(i, 7, "RUNNING", at(day, 1)), (i + 1, 7, "DONE", at(day, 2))]
    tasks = spark.createDataFrame([(7, "t", "Family", "h")], schemas.TASKS)
    summaries = RunSummaries(spark, str(tmp_path))
    days = lambda *runs: (summaries.refresh(spark.createDataFrame(sum(runs, []), schemas.TASK_EVENTS), tasks), sorted(r["day"].day for r in summaries.table().collect()))[1]
    assert days(run(1, 5), run(3, 6)) == [5, 6]
    assert days(run(1, 5), run(3, 6), run(5, 2)) == [2, 5, 6]
    assert days(run(5, 2)) == [2]


def test_a_search_opens_only_listed_logs(spark, tmp_path):
    folder, root = tmp_path / "logs", lambda: [LogRoot(str(tmp_path / "logs"), "//x/")]
    folder.mkdir()
    texts = {"a.log": "Größe: 12 rows\nnothing\nGRÖSSE größe\n", "b.log": "other_words\n", "c.log": "größe12\n"}
    for name, text in texts.items():
        (folder / name).write_text(text)
    lines = lambda *names: spark.createDataFrame([("step", f"//x/{n}", i, t) for n in names for i, t in enumerate(texts[n].splitlines(), 1)], "source string, path string, line_no long, line string")
    index = WordIndex(spark, f"{tmp_path}/index")
    index.add(lines("a.log"))
    for _ in range(2):  # adding lines again changes nothing
        index.add(lines("b.log", "c.log"))
    got = {(r.word, r.path): (r.lines, r.first_line_no) for r in index.table().collect()}
    assert got["größe", "//x/a.log"] == (2, 1) and got["other", "//x/b.log"] == (1, 1) and ("größe", "//x/c.log") not in got
    # Were this file opened, its new line would be found.
    (folder / "b.log").write_text("größe\n")
    assert sorted(map(tuple, index.search(root(), "Größe").collect())) == [("//x/a.log", 1, "Größe: 12 rows"), ("//x/a.log", 3, "GRÖSSE größe")]
    assert index.search(root(), "absent").collect() == []


def test_a_refresh_sets_faulty_subscriptions_aside(spark, tables, tmp_path, monkeypatch):
    for name in ("task_events", "tasks", "task_parameters", "script_log_lines", "engine_log_lines"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
    subs = S.read_subscriptions(spark, tables).limit(3).collect()
    faulty = [(900, ["[0-9", "ok"], ["a@example.com"], subs[0]["as_of"]), (901, ["(", ")"], None, subs[0]["as_of"])]
    spark.createDataFrame([*map(tuple, subs), *faulty], schemas.SUBSCRIPTIONS).coalesce(1).write.parquet(f"{tmp_path}/subscriptions.parquet")
    root = f"{tmp_path}/out"
    first = sorted(map(tuple, N.nightly_refresh(spark, str(tmp_path), root).collect()))
    aside = {r["subscription_id"]: r["reason"] for r in store.read_released(spark, root, N.SET_ASIDE).collect()}
    assert aside == {900: "invalid pattern: [0-9", 901: "invalid pattern: ("}
    report = store.read_released(spark, root, "batch_report")
    assert {r[0] for r in report.select("subscription_id").distinct().collect()} <= {s["subscription_id"] for s in subs} and report.count() == dict(first)["batch_report"]

    # A run that stops before its end publishes none of its tables.
    monkeypatch.setattr(N, "log_triage", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        N.nightly_refresh(spark, str(tmp_path), root)
    assert store.read_released(spark, root, "log_triage").count() == dict(first)["log_triage"]


def test_retention_counts_no_event_twice(spark, tables, tmp_path, monkeypatch):
    root, h = str(tmp_path), S.read_history(spark, tables)
    HI.history_release(spark, tables, root)
    retain = lambda: sorted(map(tuple, HI.retain_history(spark, root, h.tasks, h.parameters, keep_months=6).collect()), key=str)
    with monkeypatch.context() as m:
        m.setattr(store.Release, "publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retain()
    assert store.read_released(spark, root, "task_events").count() == h.events.count()
    totals = retain()
    assert retain() == totals
    left = store.read_released(spark, root, "task_events")
    assert str(left.agg({"ts": "min"}).first()[0]) >= "2024-06-01" and 0 < left.count() < h.events.count()
    before = duck(tables, f"WITH {P.MASTER_CTE} SELECT (SELECT count(*) FROM master WHERE event_name = 'RUNNING') + (SELECT sum(runs) FROM run_totals) AS n").n[0]
    ran = HI.OH.task_master(left, h.parameters, h.tasks).where("event_name = 'RUNNING'").count()
    assert sum(r[2] for r in totals) + ran == before


def test_titles_say_what_a_report_covers(spark, tables):
    titled = lambda **given: P.titled_report(spark, tables, **given)
    row = titled(date_start="2024-01-01", date_end="2024-03-31", client_patterns=["2", "^4", "2"], recipients=["a@example.com"]).first()
    assert row["title"] == "Failure report from 2024-01-01 thru 2024-03-31 for 2, ^4, 2" and row["recipients"] == ["a@example.com"]
    assert titled(client_patterns=[]).first()["title"] == "Failure report"
    assert titled(recipients=[]).count() == titled(recipients=None).count() == 0
