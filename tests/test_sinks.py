"""Sinks and stores correct earlier rows, survive repeats, and hide what was not
committed. All events and log lines here are made up for the tests."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from pipewatch import schemas
from pipewatch.functions.logs import DEFAULT_WORKSPACE_ROOT
from pipewatch.operators.history import unique_events
from pipewatch.sources import store
from pipewatch.sources.history_store import HistoryStore
from pipewatch.streaming.alerts import AlertSink
from pipewatch.streaming.events import EventSink
from pipewatch.streaming.triage import Change, Claim, LinkedErrors, run_triage_stream

STEP = f"{DEFAULT_WORKSPACE_ROOT}C000001_a/02_Logs/x.log"


def log_file(spark, folder, *rows):
    """One more file of lines, as a stream reads them."""
    spark.createDataFrame(rows, schemas.LOG_LINES).coalesce(1).write.mode("append").parquet(str(folder))


def events(spark, *rows):
    return spark.createDataFrame([(i, task, name, datetime(2024, 1, 1, hour)) for i, task, name, hour in rows], schemas.TASK_EVENTS)


def test_triage_follows_late_lines(spark, tmp_path):
    steps, engines = tmp_path / "steps", tmp_path / "engines"
    table = lambda: [tuple(r) for r in run_triage_stream(spark, str(steps), str(engines), f"{tmp_path}/store").table().collect()]
    log_file(spark, engines, ("S:/e.log", 1, "an early error"), ("S:/f.log", 1, "error: fetch"))
    log_file(spark, steps, (STEP, 5, "ValueError: second\r"), (STEP, 9, "Redirecting Spark logging to S:/f.log"))
    assert table() == [("ValueError: second", None, None, STEP, None)]
    log_file(spark, steps, (STEP, 1, "Redirecting Spark logging to S:/e.log"), (STEP, 3, "KeyError: first"))
    for _ in range(2):  # a repeated run changes nothing
        assert table() == [("KeyError: first", "an early error", "Miscellaneous error", STEP, "S:/e.log")]
    log_file(spark, engines, ("S:/e.log", 9, "error: connection was forcibly closed"))
    assert table() == [("KeyError: first", "error: connection was forcibly closed", "Connection closed", STEP, "S:/e.log")]
    # The log now follows another Spark log, and no longer the one before.
    log_file(spark, steps, (STEP, 2, "Redirecting Spark logging to S:/f.log"))
    log_file(spark, engines, ("S:/e.log", 10, "error: too late"))
    assert table() == [("KeyError: first", "error: fetch", "Fetch failure while reading to or from disk", STEP, "S:/f.log")]


def test_alerts_are_corrected_and_withdrawn(spark, tmp_path):
    tasks = spark.createDataFrame([(7, "t", "family", "host")], schemas.TASKS)
    sink = AlertSink(spark, str(tmp_path), tasks)
    found = lambda: sorted((r.run_event_id, r.name, r.hours_to_end) for r in sink.alerts().collect())
    sink(events(spark, (1, 7, "RUNNING", 0), (2, None, "RUNNING", 0), (3, 8, "RUNNING", 0)), 0)
    assert found() == [(1, "family", None), (2, None, None), (3, None, None)]
    for _ in range(2):
        sink(events(spark, (4, 7, "DONE", 9), (5, 8, "FAILED", 2)), 1)
        assert found() == [(1, "family", 9.0), (2, None, None)]
    sink(events(spark, (6, 7, "FAILED", 3)), 2)
    assert found() == [(2, None, None)]


def test_a_merge_that_stops_half_way_stays_hidden(spark, tmp_path, monkeypatch):
    history = HistoryStore(spark, str(tmp_path))
    history.initialise()
    tasks = lambda name: spark.createDataFrame([(7, "t", name, "host")], schemas.TASKS)
    parameters = lambda value: spark.createDataFrame([(7, "p", value)], "task_id long, name string, value string")
    history.merge(events(spark, (1, 7, "RUNNING", 0)), tasks("old"), parameters("old"), "first")
    new = events(spark, (1, 7, "RUNNING", 0), (2, 7, "DONE", 1)), tasks("new"), parameters("new"), "second"

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            history.merge(*new)
    state = lambda: (history.events().count(), history.tasks().first().name, history.parameters().first().value)
    assert state() == (1, "old", "old")
    for _ in range(2):
        history.merge(*new)
        assert state() == (2, "new", "new")


def test_reads_touch_only_current_runs(spark, tmp_path):
    runs = [store.write_replacing(spark.range(n), str(tmp_path)) for n in (3, 4, 5)]
    current = store.read_latest(spark, str(tmp_path), spark.range(1).schema)
    assert current.count() == 5
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_run" in plan and runs[-1] in plan and runs[0] not in plan


def test_an_old_batch_merged_again_changes_nothing(spark, tmp_path):
    history = HistoryStore(spark, str(tmp_path))
    history.initialise()
    batch = lambda name, *ids: (
        events(spark, *((i, 7, "RUNNING", i) for i in ids)), spark.createDataFrame([(7, "t", name, "host")], schemas.TASKS),
        spark.createDataFrame([(7, "p", name)], "task_id long, name string, value string"),
    )
    for name, *ids in (("old", 1, 2), ("new", 2, 3), ("old", 1, 2)):
        history.merge(*batch(name, *ids))
    assert (history.events().count(), history.tasks().first().name, history.parameters().first().value) == (3, "new", "new")


def test_reads_after_compaction_touch_one_run(spark, tmp_path):
    root, schema = str(tmp_path), spark.range(1).selectExpr("id", "id as value").schema
    for n in (5, 4, 3):
        store.write_replacing(spark.range(n).selectExpr("id", f"{n} as value"), root, ["id"])
    rows = lambda: sorted(map(tuple, store.read_latest(spark, root, schema, ["id"]).collect()))
    before = rows()
    assert before == [(0, 3), (1, 3), (2, 3), (3, 4), (4, 5)]
    store.compact(spark, root, schema, ["id"])
    runs = {re.search("_run[^/]*", f)[0] for f in store.read_latest(spark, root, schema, ["id"]).inputFiles() if "/data/" in f}
    assert rows() == before and len(runs) == 1
    store.write_replacing(spark.range(1).selectExpr("id", "9L as value"), root, ["id"])
    assert rows() == [(0, 9), *before[1:]]
    (tmp_path / "generations" / "9-half-written").mkdir()
    assert rows() == [(0, 9), *before[1:]]


def test_copies_of_events_are_sought_after_dealing_rows_out(spark):
    found = unique_events(events(spark, (1, 7, "RUNNING", 0), (1, 7, "RUNNING", 0), (2, 7, "DONE", 1)))
    above, below = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
    assert sorted(r.id for r in found.collect()) == [1, 2]


def test_a_large_batch_is_dealt_out_in_more_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "PART_ROWS", 100)
    tasks = spark.createDataFrame([(i, f"t{i}", f"family {i % 3}", None) for i in range(300)], schemas.TASKS)
    sink = EventSink(spark, str(tmp_path), tasks)
    batch = events(spark, *((i, i % 300, "RUNNING" if i % 2 else "FAILED", i % 24) for i in range(1000)))
    for batch_id in range(2):  # the second batch holds no new event
        sink(batch, batch_id)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "events").rglob("part-*")]
    assert sum(sizes) == 1000 and max(sizes) < 200
    assert len(list((tmp_path / "rate_deltas").rglob("part-*"))) > 5
    rates = sink.hourly_rates().collect()
    assert len(rates) == 24 and {(r.name[-1], r.hour_start.hour) for r in rates} == {(str(i % 3), i) for i in range(24)}
    assert (sum(r.runs for r in rates), sum(r.failures for r in rates)) == (500, 500)


def test_covered_keys_are_not_gathered_in_one_task(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        store.write_replacing(spark.range(1000), str(tmp_path), ["id"])
    finally:
        spark.conf.set(setting, before)
    assert len(list((tmp_path / "commits").glob("part-*"))) > 1
    assert store.read_latest(spark, str(tmp_path), spark.range(1).schema, ["id"]).count() == 1000


def test_a_step_log_without_spark_log_needs_no_state():
    linked = LinkedErrors()  # without `init`, so any use of its state fails
    claim = Claim(STEP, STEP, "KeyError: x", None, 1, False)
    assert list(linked.handleInputRows((STEP,), iter([claim]), None)) == [Change(STEP, "KeyError: x", None, None)]
