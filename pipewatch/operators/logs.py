"""Log triage over lines tables (path, line_no, line).

No window spans a whole file: the first error of a step log and the last
error of a Spark log are partial aggregates (`min`/`max` of a (line_no, line)
struct), and the pointer in force at the first error is the latest marker at
or before it, found by joining the few marker lines to the one first-error
row of their file. A log holding a large share of all lines therefore costs
no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipewatch import schemas
from pipewatch.functions import logs as LG
from pipewatch.session import storage_root


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed. Filter before this: no
    search text holds a carriage return, and Spark would otherwise strip each
    line anew for every text it looks for."""
    return lines.select("path", "line_no", LG.strip_cr(F.col("line")).alias("line"))


def step_log_lines(script_lines: DataFrame, layout: LG.LogLayout = LG.LogLayout()) -> DataFrame:
    """Lines of step logs only (`<workspace>/02_Logs/**/*.log`), as stored."""
    return script_lines.where(LG.is_step_log(F.col("path"), layout)).select("path", "line_no", "line")


def redirect_lines(lines: DataFrame, rules: LG.LogRules = LG.LITERAL) -> DataFrame:
    """(path, line_no, pointer) of the lines that redirect to a Spark log."""
    found = clean_lines(lines.where(LG.is_marker(F.col("line"), rules)))
    return found.select("path", "line_no", LG.pointer(F.col("line"), rules).alias("pointer"))


def first_errors(step_lines: DataFrame, rules: LG.LogRules = LG.LITERAL) -> DataFrame:
    """Per step log with an error line: its first error and the pointer of
    the latest marker at or before it.

    Output: script_file_path, script_error_line_no, script_error_message,
    spark_logfile. The lines are read once: errors and markers are reduced in one
    aggregate, whose few rows are saved for both to be taken from.
    """
    storage_root(step_lines.sparkSession)
    line, marks, fails = F.col("line"), LG.is_marker(F.col("line"), rules), LG.is_error(F.col("line"), rules)
    found = (
        step_lines.where(marks | fails)
        .groupBy("path", F.when(marks, F.col("line_no")).alias("marker_no"))
        .agg(F.min(F.when(fails, F.struct("line_no", "line"))).alias("error"), F.max(F.when(marks, LG.pointer(LG.strip_cr(line), rules))).alias("pointer"))
        .checkpoint()
    )
    errors = clean_lines(found.where("error is not null").select("path", "error.line_no", "error.line"))
    return with_pointer(errors, found.where("marker_no is not null").select("path", F.col("marker_no").alias("line_no"), "pointer"))


def with_pointer(error_lines: DataFrame, redirects: DataFrame) -> DataFrame:
    """`first_errors` from the error lines and the redirects of step logs."""
    errors = (
        error_lines.groupBy("path")
        .agg(F.min(F.struct("line_no", "line")).alias("e"))
        .select("path", F.col("e.line_no").alias("err_no"), F.col("e.line").alias("message"))
    )
    markers = redirects.select("path", "line_no", "pointer").toDF("path", "m_no", "ptr")
    in_force = (
        markers.join(errors.select("path", "err_no"), "path")
        .where(F.col("m_no") <= F.col("err_no"))
        .groupBy("path")
        .agg(F.max_by("ptr", "m_no").alias("ptr"))
    )
    return errors.join(in_force, "path", "left").select(
        F.col("path").alias("script_file_path"),
        F.col("err_no").alias("script_error_line_no"),
        F.col("message").alias("script_error_message"),
        F.col("ptr").alias("spark_logfile"),
    )


def last_errors(engine_lines: DataFrame, rules: LG.LogRules = LG.LITERAL) -> DataFrame:
    """Per Spark log with an error line: its last error, the count of its
    error lines and the error's cause label.

    Output: spark_logfile, error_line_no, error_lines, spark_error_message,
    spark_error_description.
    """
    last = (
        clean_lines(engine_lines.where(LG.is_error(F.col("line"), rules)))
        .groupBy("path")
        .agg(F.max(F.struct("line_no", "line")).alias("e"), F.count(F.lit(1)).alias("error_lines"))
    )
    return last.select(
        F.col("path").alias("spark_logfile"),
        F.col("e.line_no").alias("error_line_no"),
        "error_lines",
        F.col("e.line").alias("spark_error_message"),
        LG.classify(F.col("e.line"), rules).alias("spark_error_description"),
    )


def linked_engine_lines(engine_lines: DataFrame, script_errors: DataFrame) -> DataFrame:
    """Only the lines of Spark logs that some script error points to."""
    named = script_errors.where(F.col("spark_logfile").isNotNull()).select(F.col("spark_logfile").alias("path")).distinct()
    return engine_lines.join(named, "path", "left_semi")


def triage(
    script_lines: DataFrame,
    engine_lines: DataFrame,
    rules: LG.LogRules = LG.LITERAL,
    layout: LG.LogLayout = LG.LogLayout(),
) -> DataFrame:
    """One row per failing step log with its first error, its pointer, and
    the last error and cause of the Spark log it points to (null when there
    is no pointer, no such log or no error in it)."""
    firsts = first_errors(step_log_lines(script_lines, layout), rules)
    return with_engine_errors(firsts, linked_engine_lines(engine_lines, firsts), rules)


def with_engine_errors(firsts: DataFrame, engine_lines: DataFrame, rules: LG.LogRules = LG.LITERAL) -> DataFrame:
    """First errors with the last error and cause of the Spark log they point to."""
    engine = last_errors(engine_lines, rules)
    joined = firsts.join(engine.select("spark_logfile", "spark_error_message", "spark_error_description"), "spark_logfile", "left")
    return joined.select(*[f.name for f in schemas.TRIAGE.fields])
