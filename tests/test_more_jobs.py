"""Jobs that no single statement over the given tables covers. Tables and log
files written here are made up for the tests."""

import os
from datetime import datetime, timedelta

import duckdb
import pytest

from oracle import assert_same, duck
from pipewatch import schemas
from pipewatch.plans import logs as G
from pipewatch.plans import rates as R
from pipewatch.plans import reports as P
from pipewatch.sources import logfiles
from pipewatch.sources.store import stored_in_range


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_backfill_equals_a_batch_report_of_each_month(spark, tables, tmp_path):
    got = P.report_backfill(spark, tables, "2024-03", "2024-04", out=f"{tmp_path}/out")
    for month in ("2024-03-01", "2024-04-01"):
        moved = tmp_path / month
        moved.mkdir()
        for name in ("task_events", "tasks", "task_parameters"):
            (moved / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
        duckdb.sql(f"COPY (SELECT * REPLACE (DATE '{month}' AS as_of) FROM '{tables}/subscriptions.parquet') TO '{moved}/subscriptions.parquet'")
        expected = duck(str(moved), P.BATCH_REPORT_SQL)
        assert len(expected)
        assert_same(got.where(f"as_of = '{month}'").select(*expected.columns), expected)


def test_a_backfill_replaces_only_its_months(spark, tables, tmp_path):
    P.report_backfill(spark, tables, "2024-03", "2024-04", k=2, out=str(tmp_path))
    again = P.report_backfill(spark, tables, "2024-04", "2024-05", k=1, out=str(tmp_path))
    deepest = {str(r["as_of"]): r["rank"] for r in again.groupBy("as_of").agg({"rank": "max"}).withColumnRenamed("max(rank)", "rank").collect()}
    assert deepest == {"2024-03-01": 2, "2024-04-01": 1, "2024-05-01": 1}


def test_prefixes_are_literal(spark, tables):
    code = duck(tables, f"WITH {P.MASTER_CTE} SELECT client_id FROM master WHERE client_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1").client_id[0]
    rows = lambda df: sorted(df.collect(), key=str)
    found = rows(P.failure_report_prefix_match(spark, tables, client_patterns=[code[:2], ".", "^"]))
    assert found and found == rows(P.failure_report(spark, tables, client_patterns=["^" + code[:2]]))
    assert not P.failure_report_prefix_match(spark, tables, client_patterns=[code[1:]]).where(f"client_id = '{code}'").count()


def test_distinct_templates_within_five_percent(spark, tables):
    rows = G._error_templates(G.S.read_script_lines(spark, tables)).select("path", "template").toPandas()
    rows["workspace"] = rows["path"].str.extract(r"^//[^/]+/work/([^/]+)/")
    want = rows.groupby("workspace")["template"].agg(["size", "nunique"])
    got = {r.workspace: r for r in G.approx_distinct_templates_per_workspace(spark, tables).collect()}
    assert set(got) == set(want.index)
    for workspace, n in want.iterrows():
        assert got[workspace].error_lines == n["size"]
        assert abs(got[workspace].distinct_templates - n["nunique"]) <= 0.05 * n["nunique"]


def test_changepoint_is_the_day_of_the_shift(spark, tmp_path):
    start, events = datetime(2024, 1, 1), []
    for day in range(60):
        for run in range(10):
            for task, fails in ((1, run < (1 if day < 30 else 6)), (2, run < 3)):
                at = start + timedelta(days=day, hours=run)
                events.append((len(events), task, "RUNNING", at))
                events.append((len(events), task, "FAILED" if fails else "DONE", at + timedelta(minutes=5)))
    spark.createDataFrame(events, schemas.TASK_EVENTS).write.parquet(f"{tmp_path}/task_events.parquet")
    spark.createDataFrame([(1, "a", "Shifts", "h"), (2, "b", "Steady", "h")], schemas.TASKS).write.parquet(f"{tmp_path}/tasks.parquet")
    parameters = [(i, "pipeline_signature", "4127KLM_ACO24_5-Support_Files") for i in (1, 2)]
    spark.createDataFrame(parameters, schemas.TASK_PARAMETERS).write.parquet(f"{tmp_path}/task_parameters.parquet")
    found = R.failure_rate_changepoints(spark, str(tmp_path)).collect()
    assert [(r.name, str(r.day)[:10]) for r in found] == [("Shifts", "2024-01-31")]
    assert found[0].rate_before == pytest.approx(0.1) and found[0].rate_after == pytest.approx(0.6)


def test_a_merge_reads_only_the_range_of_its_batch(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/stored")
    near = stored_in_range(spark.read.parquet(f"{tmp_path}/stored"), spark.range(40, 50))
    assert near.count() == 10
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,40)" in plan and "LessThanOrEqual(id,49)" in plan


CONTENT = b"one\r\ntwo\rthree\n\n\xff four\x0b\xe2\x80\xa8five\nlast"
LINES = ["one", "two", "three", "", "� four\x0b five", "last"]


def test_hidden_files_load_like_others(spark, tmp_path):
    folder = tmp_path / "logs"
    for name in ("plain.log", "_hidden.log", ".dot/a b+c.log", "_empty.log"):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"" if "empty" in name else CONTENT)
    loaded = logfiles.load_log_tree(spark, [logfiles.LogRoot(str(folder), "//x/")], f"{tmp_path}/lines").collect()
    expected = [(f"//x/{name}", i, line) for name in ("plain.log", "_hidden.log", ".dot/a b+c.log") for i, line in enumerate(LINES, 1)]
    assert sorted(tuple(r) for r in loaded) == sorted(expected)


@pytest.mark.parametrize("range_bytes", [1, 3, 7, 1000])
def test_lines_of_split_files_keep_their_order(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(logfiles, "RANGE_BYTES", range_bytes)
    contents = {"a.log": CONTENT, "b/_c.log": b"\r\n\r\r\n\nend\r", "b/d.log": b"x" * 50 + b"\r\n", "e": b""}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    roots = [logfiles.LogRoot(f"file://{tmp_path}", "S:\\", "\\"), logfiles.LogRoot(f"{tmp_path}/missing", "T:")]
    files = logfiles.list_logs(spark, roots)
    assert {r["path"]: r["size"] for r in files.collect()} == {"S:\\" + n.replace("/", "\\"): len(c) for n, c in contents.items()}
    expected = {"S:\\a.log": LINES, "S:\\b\\_c.log": ["", "", "", "", "end"], "S:\\b\\d.log": ["x" * 50]}
    got = [tuple(r) for r in logfiles.read_lines(files).collect()]
    assert sorted(got) == sorted((path, i, line) for path, lines in expected.items() for i, line in enumerate(lines, 1))
    for path, lines in expected.items():
        placed = sorted((r.line_no, r.line) for r in logfiles.read_lines(files, number=False).collect() if r.path == path)
        assert [line for _, line in placed] == lines


def test_triage_reads_each_table_once(spark, tables, tmp_path):
    """The step logs are read when their errors are saved, and not again by the
    plan that joins them to the Spark logs."""
    triage = G.log_triage(spark, tables)
    plan = triage._jdf.queryExecution().executedPlan().toString()
    assert plan.count("engine_log_lines.parquet") == 1 and "script_log_lines.parquet" not in plan
