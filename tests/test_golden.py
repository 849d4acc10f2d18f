"""Small hand-built tables with hand-derived answers.

All hosts, paths, signatures and log lines below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pipewatch.plans import logs as G
from pipewatch.plans import reports as P

D = dt.datetime


def _write(folder, name, table: pa.Table):
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def history_dir():
    folder = tempfile.mkdtemp(prefix="run-golden-")
    tasks = [
        (1, "Load_1", "Load", "h1"),
        (2, "Load_2", "Load", "h2"),
        (3, "Score_3", "Score", None),
        (4, "client.Custom_4", "client.Custom", "h1"),
        (5, "Load_5", "Load", "h1"),
        (6, "Load_6", "Load", "h1"),
        (7, "Export_7", "Export", "h2"),
        (8, "Export_8", "Export", "h2"),
    ]
    sigs = {
        1: "2000AAA_5-Support_Files",
        2: "3200BBB_5_support_files",
        3: "2000AAA_5-Support_Files",
        4: "2000AAA_5-Support_Files",
        5: "2000AAA_dev",
        7: "1000CCC_5_support_files",
        8: "1000CCC_5_support_files",
    }
    events = [
        (1, "RUNNING", D(2024, 1, 1, 0, 0)),
        (1, "FAILED", D(2024, 1, 1, 0, 5)),
        (1, "RUNNING", D(2024, 1, 1, 1, 0)),
        (1, "DONE", D(2024, 1, 1, 1, 5)),
        (2, "RUNNING", D(2024, 3, 31, 0, 0)),
        (2, "FAILED", D(2024, 3, 31, 0, 0, 1)),
        (3, "RUNNING", D(2024, 2, 10, 10, 0)),
        (3, "FAILED", D(2024, 2, 10, 10, 5)),
        (4, "RUNNING", D(2024, 2, 11, 9, 0)),
        (5, "RUNNING", D(2024, 2, 11, 9, 0)),
        (6, "RUNNING", D(2024, 2, 11, 9, 0)),
        (7, "RUNNING", D(2023, 12, 31, 23, 59)),
        (7, "FAILED", D(2024, 1, 1, 0, 1)),
        (8, "RUNNING", D(2024, 2, 20, 8, 0)),
        (8, "FAILED", D(2024, 2, 20, 8, 10)),
    ]
    _write(
        folder,
        "tasks",
        pa.table(
            {
                "id": pa.array([t[0] for t in tasks], pa.int64()),
                "task_id": [t[1] for t in tasks],
                "name": [t[2] for t in tasks],
                "host": [t[3] for t in tasks],
            }
        ),
    )
    _write(
        folder,
        "task_parameters",
        pa.table(
            {
                "task_id": pa.array(list(sigs), pa.int64()),
                "name": ["pipeline_signature"] * len(sigs),
                "value": list(sigs.values()),
            }
        ),
    )
    _write(
        folder,
        "task_events",
        pa.table(
            {
                "id": pa.array(range(1, len(events) + 1), pa.int64()),
                "task_id": pa.array([e[0] for e in events], pa.int64()),
                "event_name": [e[1] for e in events],
                "ts": pa.array([e[2] for e in events], pa.timestamp("us")),
            }
        ),
    )
    return folder


def _ranked(df):
    rows = df.orderBy("level", "rank").collect()
    out = {}
    for r in rows:
        key = tuple(v for v in (r["name"], r["host"], r["client_id"], r["pipeline_signature"]) if v is not None)
        out.setdefault(r["level"], []).append((key, r["count_runs"], round(r["failure_rate"], 6)))
    return out


def test_failure_rates_golden(spark, history_dir):
    got = _ranked(P.failure_report(spark, history_dir, "2024-01-01", "2024-03-31", min_runs=1))
    assert got["name"] == [(("Export",), 1, 2.0), (("Score",), 1, 1.0), (("Load",), 3, round(1 / 3, 6))]
    assert got["host"] == [(("h2",), 2, 1.0), (("h1",), 2, 0.5)]
    assert got["host_client_id"] == [(("h2", "1000CCC"), 1, 2.0), (("h1", "2000AAA"), 2, 0.5), (("h2", "3200BBB"), 1, 0.0)]
    assert got["client_id"] == [(("1000CCC",), 1, 2.0), (("2000AAA",), 3, round(2 / 3, 6)), (("3200BBB",), 1, 0.0)]
    assert got["pipeline_signature"] == [
        (("1000CCC_5_support_files",), 1, 2.0),
        (("2000AAA_5-Support_Files",), 3, round(2 / 3, 6)),
        (("3200BBB_5_support_files",), 1, 0.0),
    ]


def test_master_row_counts(spark, history_dir):
    from pipewatch.plans.common import master_rows

    assert master_rows(spark, history_dir, "2024-01-01", "2024-03-31").count() == 10
    assert master_rows(spark, history_dir, "2024-01-01", "2024-03-31", ["200"]).count() == 7
    assert master_rows(spark, history_dir, "2024-01-01", "2024-03-31", ["200"], client_match="prefix").count() == 6


def test_min_runs_and_empty_groups(spark, history_dir):
    assert P.failure_report(spark, history_dir, "2024-01-01", "2024-03-31", min_runs=10).count() == 0


ROOT = "//fs-analytics.example.net/work/ws1/02_Logs/"


@pytest.fixture(scope="module")
def logs_dir():
    folder = tempfile.mkdtemp(prefix="run-golden-logs-")
    script = [
        ("a.log", 1, "Redirecting Spark logging to S:/spark/old.log"),
        ("a.log", 2, "Redirecting Spark logging to S:/spark/x.log"),
        ("a.log", 3, "ERROR: The process 12 was not found"),
        ("a.log", 4, "ValueError: bad input\r"),
        ("a.log", 5, "Redirecting Spark logging to S:/spark/late.log"),
        ("a.log", 6, "RuntimeError: later"),
        ("sub/b.log", 1, "Redirecting Spark logging to S:/spark/x.log"),
        ("sub/b.log", 2, "Exception in stage 3"),
        ("c.log", 1, "WARNING: low disk"),
        ("d.log", 1, "error: the process died"),
        ("e.log", 1, "Redirecting Spark logging to S:/spark/y.log"),
        ("e.log", 2, "KeyError: k"),
        ("f.log", 1, "Redirecting Spark logging to S:/spark/z.log"),
        ("f.log", 2, "OSError: io"),
        ("g.txt", 1, "error in a file that is not scanned"),
    ]
    engine = [
        ("S:/spark/x.log", 1, "ERROR java.lang.OutOfMemoryError"),
        ("S:/spark/x.log", 2, "ERROR fetch aborted: connection was forcibly closed"),
        ("S:/spark/x.log", 3, "ERROR helper failed with return code 1"),
        ("S:/spark/y.log", 1, "ERROR java.lang.OutOfMemoryError: heap"),
        ("S:/spark/z.log", 1, "INFO done"),
    ]
    for name, rows, prefix in (("script_log_lines", script, ROOT), ("engine_log_lines", engine, "")):
        _write(
            folder,
            name,
            pa.table(
                {
                    "path": [prefix + r[0] for r in rows],
                    "line_no": pa.array([r[1] for r in rows], pa.int64()),
                    "line": [r[2] for r in rows],
                }
            ),
        )
    return folder


def test_log_triage_literal(spark, logs_dir):
    rows = {r["script_file_path"][len(ROOT):]: r for r in G.log_triage(spark, logs_dir).collect()}
    assert sorted(rows) == ["a.log", "d.log", "e.log", "f.log", "sub/b.log"]
    a = rows["a.log"]
    assert (a["script_error_message"], a["spark_logfile"]) == ("ValueError: bad input", "S:/spark/x.log")
    assert a["spark_error_message"] == "ERROR fetch aborted: connection was forcibly closed"
    assert a["spark_error_description"] == "Fetch failure while reading to or from disk"
    assert rows["d.log"]["spark_logfile"] is None and rows["d.log"]["spark_error_message"] is None
    assert rows["e.log"]["spark_error_description"] == "Miscellaneous error"
    assert rows["f.log"]["spark_logfile"] == "S:/spark/z.log" and rows["f.log"]["spark_error_message"] is None
    assert rows["sub/b.log"]["spark_error_description"] == "Fetch failure while reading to or from disk"


def test_log_triage_casefold(spark, logs_dir):
    rows = {r["script_file_path"][len(ROOT):]: r for r in G.log_triage_casefold(spark, logs_dir).collect()}
    assert rows["c.log"]["script_error_message"] == "WARNING: low disk"
    assert rows["c.log"]["spark_logfile"] is None
    assert rows["e.log"]["spark_error_description"] == "Out of memory"


def test_reporting_window(spark, tmp_path):
    subs = pd.DataFrame(
        {
            "subscription_id": pd.array([1, 2, 3, 4], dtype="int32"),
            "client_patterns": [None, [], ["1"], ["2"]],
            "recipients": [None, None, None, None],
            "as_of": [dt.date(2024, 4, 1), dt.date(2024, 5, 15), dt.date(2024, 3, 31), dt.date(2024, 1, 10)],
        }
    )
    schema = pa.schema(
        [
            ("subscription_id", pa.int32()),
            ("client_patterns", pa.list_(pa.string())),
            ("recipients", pa.list_(pa.string())),
            ("as_of", pa.date32()),
        ]
    )
    pq.write_table(pa.Table.from_pandas(subs, schema=schema, preserve_index=False), str(tmp_path / "subscriptions.parquet"))
    got = {r["subscription_id"]: (r["date_start"], r["date_end"]) for r in P.reporting_window(spark, str(tmp_path)).collect()}
    assert got == {
        1: (dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
        2: (dt.date(2024, 2, 1), dt.date(2024, 4, 30)),
        3: (dt.date(2023, 12, 1), dt.date(2024, 2, 29)),
        4: (dt.date(2023, 10, 1), dt.date(2023, 12, 31)),
    }


def test_percent_text(spark):
    from pyspark.sql import functions as F

    from pipewatch.functions.history import percent_text

    df = spark.createDataFrame([(1 / 32,), (2.0,), (12.5,)], "r DOUBLE")
    assert [r[0] for r in df.select(percent_text(F.col("r"))).collect()] == ["3.12%", "200.00%", "1,250.00%"]
