"""Log jobs: triage of failing step logs and analytics over all log lines.

Inputs are the lines tables `script_log_lines` and `engine_log_lines`
(path, line_no, line); `sources.logfiles` builds the same table from raw
files. The DuckDB statements beside the jobs are generated from the same rule
lists, so a rule change updates both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipewatch.functions import logs as LG
from pipewatch.operators import logs as OL
from pipewatch.operators import sequence as Q
from pipewatch.operators.components import connected_components
from pipewatch.plans.common import source_folder
from pipewatch.plans.rates import SKETCH_BITS
from pipewatch.session import storage_root
from pipewatch.sources import tables as S
from pipewatch.sources.logfiles import LogRoot, list_logs, read_lines
from pipewatch.sources.word_index import WordIndex

LAYOUT = LG.LogLayout()


def _lines(spark: SparkSession, tables_dir: str):
    return S.read_script_lines(spark, tables_dir), S.read_engine_lines(spark, tables_dir)


def _triage(spark: SparkSession, tables_dir: str, rules: LG.LogRules = LG.LITERAL) -> DataFrame:
    script, engine = _lines(spark, tables_dir)
    return OL.triage(script, engine, rules, LAYOUT)


# ---------------------------------------------------------------------------
# DuckDB text of the same rules


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_error(col: str, rules: LG.LogRules) -> str:
    flagged = " OR ".join(f"contains(lower({col}), {_q(rules.text(i))})" for i in rules.indicators)
    suppressed = " OR ".join(f"contains({col}, {_q(s)})" for s in rules.suppressions)
    return f"(({flagged}) AND NOT ({suppressed}))"


def _sql_classify(col: str, rules: LG.LogRules) -> str:
    whens = " ".join(
        f"WHEN contains(lower({col}), {_q(rules.text(k))}) THEN {_q(label)}" for k, label in reversed(rules.categories)
    )
    return f"(CASE WHEN {col} IS NULL THEN NULL {whens} ELSE {_q(LG.FALLBACK_CATEGORY)} END)"


def _sql_workspace(col: str) -> str:
    root = LAYOUT.workspace_root.replace(".", "\\.")
    return f"regexp_extract({col}, '^{root}([^/]+)', 1)"


def _triage_cte(rules: LG.LogRules) -> str:
    marker = _q(rules.marker)
    return f"""
sl AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM script_log_lines),
step AS (SELECT * FROM sl WHERE regexp_matches(path, {_q(LAYOUT.step_log_regex())})),
err AS (SELECT path, line_no, line FROM step WHERE {_sql_error('line', rules)}),
fe AS (SELECT path, min(line_no) AS err_no FROM err GROUP BY path),
fe2 AS (SELECT fe.path, fe.err_no, e.line AS message FROM fe JOIN err e ON e.path = fe.path AND e.line_no = fe.err_no),
mk AS (SELECT path, line_no, string_split(line, ' ')[-1] AS ptr FROM step WHERE contains(line, {marker})),
pf AS (SELECT fe.path, arg_max(mk.ptr, mk.line_no) AS ptr FROM fe JOIN mk ON mk.path = fe.path AND mk.line_no <= fe.err_no
       GROUP BY fe.path),
firsts AS (SELECT fe2.path AS script_file_path, fe2.err_no AS script_error_line_no, fe2.message AS script_error_message,
                  pf.ptr AS spark_logfile FROM fe2 LEFT JOIN pf USING (path)),
el AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM engine_log_lines),
eerr AS (SELECT * FROM el WHERE {_sql_error('line', rules)}),
le AS (SELECT path, max(line_no) AS no, count(*) AS n FROM eerr GROUP BY path),
last_err AS (SELECT le.path AS spark_logfile, le.no AS error_line_no, CAST(le.n AS BIGINT) AS error_lines,
                    e.line AS spark_error_message, {_sql_classify('e.line', rules)} AS spark_error_description
             FROM le JOIN eerr e ON e.path = le.path AND e.line_no = le.no),
triage AS (SELECT f.script_error_message, l.spark_error_message, l.spark_error_description, f.script_file_path,
                  f.spark_logfile
           FROM firsts f LEFT JOIN last_err l ON l.spark_logfile = f.spark_logfile)
"""


TRIAGE_CTE = _triage_cte(LG.LITERAL)
TRIAGE_CASEFOLD_CTE = _triage_cte(LG.CASEFOLD)

# ---------------------------------------------------------------------------
# Triage


def log_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per failing step log with the classified error of its Spark log."""
    return _triage(spark, tables_dir)


def triage_log_tree(spark: SparkSession, scripts: LogRoot, engines: LogRoot) -> DataFrame:
    """`log_triage` straight from folders of raw log files.

    Opens only step logs, and of the Spark logs only those that a failing step
    log points to: the pointers meet the listed names before any file is read.
    """
    steps = list_logs(spark, [scripts]).where(LG.is_step_log(F.col("path"), LAYOUT))
    firsts = OL.first_errors(read_lines(steps, number=False)).checkpoint()
    named = firsts.select(F.col("spark_logfile").alias("path")).distinct()
    linked = list_logs(spark, [engines]).join(named, "path", "left_semi").checkpoint()
    return OL.with_engine_errors(firsts, read_lines(linked, number=False))


LOG_TRIAGE_SQL = f"WITH {TRIAGE_CTE} SELECT * FROM triage"


def log_triage_casefold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log triage with case-insensitive indicators and cause rules."""
    return _triage(spark, tables_dir, LG.CASEFOLD)


LOG_TRIAGE_CASEFOLD_SQL = f"WITH {TRIAGE_CASEFOLD_CTE} SELECT * FROM triage"


def engine_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Spark log with an error line: its last error and cause."""
    return OL.last_errors(S.read_engine_lines(spark, tables_dir))


ENGINE_ERROR_SUMMARY_SQL = f"""
WITH {TRIAGE_CTE}
SELECT spark_logfile, error_line_no, error_lines, spark_error_message, spark_error_description FROM last_err
"""


def engine_error_cause_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark logs per cause of their last error, in both match modes."""
    engine = S.read_engine_lines(spark, tables_dir)
    parts = []
    for rules in (LG.LITERAL, LG.CASEFOLD):
        last = OL.last_errors(engine, rules)
        parts.append(
            last.groupBy("spark_error_description")
            .agg(F.count(F.lit(1)).alias("engine_logs"))
            .select(F.lit(rules.match).alias("mode"), "spark_error_description", "engine_logs")
        )
    return parts[0].unionByName(parts[1])


ENGINE_ERROR_CAUSE_COUNTS_SQL = f"""
WITH a AS (WITH {TRIAGE_CTE} SELECT 'literal' AS mode, spark_error_description FROM last_err),
b AS (WITH {TRIAGE_CASEFOLD_CTE} SELECT 'casefold' AS mode, spark_error_description FROM last_err)
SELECT mode, spark_error_description, CAST(count(*) AS BIGINT) AS engine_logs
FROM (SELECT * FROM a UNION ALL SELECT * FROM b) GROUP BY ALL
"""


def unresolved_log_pointers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing step logs whose pointer names no Spark log."""
    script, engine = _lines(spark, tables_dir)
    firsts = OL.first_errors(OL.step_log_lines(script, LAYOUT))
    paths = engine.select(F.col("path").alias("spark_logfile")).distinct()
    return (
        firsts.where(F.col("spark_logfile").isNotNull())
        .join(paths, "spark_logfile", "left_anti")
        .select(
            "script_file_path",
            "spark_logfile",
            F.when(F.col("spark_logfile") == "", "empty").otherwise("missing").alias("reason"),
            "script_error_line_no",
        )
    )


UNRESOLVED_LOG_POINTERS_SQL = f"""
WITH {TRIAGE_CTE}
SELECT script_file_path, spark_logfile, CASE WHEN spark_logfile = '' THEN 'empty' ELSE 'missing' END AS reason,
       script_error_line_no
FROM firsts f WHERE spark_logfile IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM engine_log_lines e WHERE e.path = f.spark_logfile)
"""


def shared_engine_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark logs named by two or more failing step logs."""
    script, engine = _lines(spark, tables_dir)
    t = OL.triage(script, engine, LG.LITERAL, LAYOUT)
    shared = (
        t.where(F.col("spark_logfile").isNotNull() & (F.col("spark_logfile") != ""))
        .groupBy("spark_logfile")
        .agg(F.count(F.lit(1)).alias("script_logs"), F.max("spark_error_description").alias("spark_error_description"))
        .where(F.col("script_logs") >= 2)
    )
    paths = engine.select(F.col("path").alias("spark_logfile")).distinct().withColumn("resolved", F.lit(True))
    return shared.join(paths, "spark_logfile", "left").select(
        "spark_logfile", "script_logs", F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved"), "spark_error_description"
    )


SHARED_ENGINE_LOGS_SQL = f"""
WITH {TRIAGE_CTE}
SELECT spark_logfile, CAST(count(*) AS BIGINT) AS script_logs,
       EXISTS (SELECT 1 FROM engine_log_lines e WHERE e.path = t.spark_logfile) AS resolved,
       max(spark_error_description) AS spark_error_description
FROM triage t WHERE spark_logfile IS NOT NULL AND spark_logfile <> ''
GROUP BY spark_logfile HAVING count(*) >= 2
"""


def error_causes_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing step logs per client code and Spark error cause."""
    t = _triage(spark, tables_dir)
    return t.groupBy(LG.client_code(F.col("script_file_path"), LAYOUT).alias("client_code"), "spark_error_description").agg(
        F.count(F.lit(1)).alias("script_logs")
    )


ERROR_CAUSES_BY_CLIENT_SQL = f"""
WITH {TRIAGE_CTE}
SELECT substr({_sql_workspace('script_file_path')}, 1, 7) AS client_code, spark_error_description,
       CAST(count(*) AS BIGINT) AS script_logs
FROM triage GROUP BY ALL
"""


def script_error_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing step logs by the exception type of their first error."""
    t = _triage(spark, tables_dir)
    head = F.substring_index(F.col("script_error_message"), ":", 1)
    etype = F.when((head == "") | head.contains(" "), "other").otherwise(head)
    return t.groupBy(etype.alias("error_type")).agg(
        F.count(F.lit(1)).alias("script_logs"),
        F.count("spark_logfile").alias("with_pointer"),
        F.count("spark_error_message").alias("with_spark_error"),
    )


SCRIPT_ERROR_TYPE_COUNTS_SQL = f"""
WITH {TRIAGE_CTE},
x AS (SELECT *, split_part(script_error_message, ':', 1) AS head FROM triage)
SELECT CASE WHEN head = '' OR contains(head, ' ') THEN 'other' ELSE head END AS error_type,
       CAST(count(*) AS BIGINT) AS script_logs, CAST(count(spark_logfile) AS BIGINT) AS with_pointer,
       CAST(count(spark_error_message) AS BIGINT) AS with_spark_error
FROM x GROUP BY 1
"""


def first_error_context(spark: SparkSession, tables_dir: str, before: int = 3) -> DataFrame:
    """Each failing step log's first error with the `before` lines above it.

    The ranking keeps at most `before` rows per log and is planned as a group
    limit applied before the shuffle.
    """
    step = OL.step_log_lines(S.read_script_lines(spark, tables_dir), LAYOUT)
    firsts = OL.first_errors(step).select("script_file_path", "script_error_line_no")
    lines = step.withColumnRenamed("path", "script_file_path").join(firsts, "script_file_path")
    above = lines.where(F.col("line_no") < F.col("script_error_line_no"))
    w = Window.partitionBy("script_file_path").orderBy(F.col("line_no").desc())
    ctx = above.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= before)
    err = lines.where(F.col("line_no") == F.col("script_error_line_no")).select("script_file_path", F.lit(0).alias("offset"), "line_no", "line")
    found = err.unionByName(ctx.select("script_file_path", (-F.col("rn")).alias("offset"), "line_no", "line"))
    return found.withColumn("line", LG.strip_cr(F.col("line")))


FIRST_ERROR_CONTEXT_SQL = f"""
WITH {TRIAGE_CTE},
c AS (SELECT f.script_file_path, s.line_no, s.line, f.script_error_line_no,
             row_number() OVER (PARTITION BY f.script_file_path ORDER BY s.line_no DESC) AS rn
      FROM firsts f JOIN step s ON s.path = f.script_file_path AND s.line_no <= f.script_error_line_no)
SELECT script_file_path, CAST(1 - rn AS INTEGER) AS offset, line_no, line FROM c WHERE rn <= 4
"""


def log_pointer_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (step log, pointer) pair with where and how often it is named."""
    step = OL.step_log_lines(S.read_script_lines(spark, tables_dir), LAYOUT)
    return (
        OL.redirect_lines(step)
        .groupBy(F.col("path").alias("script_file_path"), "pointer")
        .agg(F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"), F.count(F.lit(1)).alias("markers"))
    )


LOG_POINTER_INDEX_SQL = f"""
WITH {TRIAGE_CTE}
SELECT path AS script_file_path, ptr AS pointer, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       CAST(count(*) AS BIGINT) AS markers
FROM mk GROUP BY ALL
"""

# ---------------------------------------------------------------------------
# All lines


def _both(spark: SparkSession, tables_dir: str) -> DataFrame:
    script, engine = _lines(spark, tables_dir)
    return script.withColumn("source", F.lit("script")).unionByName(engine.withColumn("source", F.lit("engine")))


def log_grep(spark: SparkSession, tables_dir: str, term: str = "Exception", ignore_case: bool = False) -> DataFrame:
    """Lines of all logs containing `term` literally."""
    if not term:
        raise ValueError("term must be non-empty")
    lines = _both(spark, tables_dir)
    hit = F.lower(F.col("line")).contains(F.lit(term.lower())) if ignore_case else F.col("line").contains(F.lit(term))
    return lines.where(hit).select("source", "path", "line_no", "line")


LOG_GREP_SQL = """
SELECT 'script' AS source, path, line_no, line FROM script_log_lines WHERE contains(line, 'Exception')
UNION ALL SELECT 'engine', path, line_no, line FROM engine_log_lines WHERE contains(line, 'Exception')
"""


def log_word_index(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Which logs contain which words, from an index that is stored and brought up
    to date."""
    index = WordIndex(spark, out or source_folder(spark, "log_word_index", tables_dir))
    index.add(_both(spark, tables_dir), "all lines")
    return index.table()


LOG_WORD_INDEX_SQL = """
WITH l AS (SELECT 'script' AS source, * FROM script_log_lines UNION ALL SELECT 'engine', * FROM engine_log_lines),
w AS (SELECT source, path, line_no, unnest(list_distinct(regexp_extract_all(lower(line), '[\\p{L}\\p{Nd}]+'))) AS word FROM l)
SELECT word, source, path, CAST(count(*) AS BIGINT) AS lines, min(line_no) AS first_line_no FROM w GROUP BY ALL
"""


def _error_templates(lines: DataFrame) -> DataFrame:
    errors = lines.where(LG.is_error(F.col("line"))).withColumn("line", LG.strip_cr(F.col("line")))
    return errors.withColumn("template", LG.message_template(F.col("line")))


def error_message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines grouped into digit-masked templates, per log kind."""
    t = _error_templates(_both(spark, tables_dir))
    return t.groupBy("source", "template").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("path").alias("files"), F.min("path").alias("first_path")
    )


_SQL_TEMPLATE = "trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))"

_SQL_ERR_LINES = f"""
al AS (SELECT 'script' AS source, path, line_no, regexp_replace(line, '\\r$', '') AS line FROM script_log_lines
       UNION ALL SELECT 'engine', path, line_no, regexp_replace(line, '\\r$', '') FROM engine_log_lines),
errl AS (SELECT source, path, line, {_SQL_TEMPLATE} AS template FROM al WHERE {_sql_error('line', LG.LITERAL)})
"""

ERROR_MESSAGE_TEMPLATES_SQL = f"""
WITH {_SQL_ERR_LINES}
SELECT source, template, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT path) AS BIGINT) AS files,
       min(path) AS first_path
FROM errl GROUP BY ALL
"""


def frequent_error_templates(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Templates making up at least `min_share` of all error lines.

    Counts are exact: a partial aggregate per template, then a comparison
    with the total, which is a one-row aggregate of the same counts.
    """
    t = _error_templates(_both(spark, tables_dir))
    counts = t.groupBy("template").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.agg(F.sum("lines_estimate").alias("_n"))
    return (
        counts.join(F.broadcast(total), F.col("lines_estimate") >= F.col("_n") * F.lit(min_share), "inner")
        .select("template", "lines_estimate")
    )


FREQUENT_ERROR_TEMPLATES_SQL = f"""
WITH {_SQL_ERR_LINES},
c AS (SELECT template, CAST(count(*) AS BIGINT) AS lines_estimate FROM errl GROUP BY template)
SELECT template, lines_estimate FROM c WHERE lines_estimate >= (SELECT sum(lines_estimate) FROM c) * 0.001
"""


def approx_distinct_templates_per_workspace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines and a HyperLogLog estimate of distinct templates per workspace."""
    t = _error_templates(S.read_script_lines(spark, tables_dir))
    return t.groupBy(LG.workspace(F.col("path"), LAYOUT).alias("workspace")).agg(
        F.count(F.lit(1)).alias("error_lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg("template", SKETCH_BITS)).cast("double").alias("distinct_templates"),
    )


def log_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, step logs, lines and bytes per workspace."""
    lines = S.read_script_lines(spark, tables_dir)
    nbytes = F.octet_length("line")
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(nbytes).alias("bytes"), F.max(nbytes).alias("max_line_bytes")
    )
    return per_file.groupBy(LG.workspace(F.col("path"), LAYOUT).alias("workspace")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(LG.is_step_log(F.col("path"), LAYOUT), 1)).alias("log_files"),
        F.sum("lines").alias("lines"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("max_line_bytes").cast("bigint").alias("max_line_bytes"),
    )


LOG_VOLUME_SQL = f"""
SELECT {_sql_workspace('path')} AS workspace, CAST(count(DISTINCT path) AS BIGINT) AS files,
       CAST(count(DISTINCT path) FILTER (WHERE regexp_matches(path, {_q(LAYOUT.step_log_regex())})) AS BIGINT) AS log_files,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(strlen(line)) AS BIGINT) AS bytes,
       CAST(max(strlen(line)) AS BIGINT) AS max_line_bytes
FROM script_log_lines GROUP BY 1
"""


def error_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, error, suppressed and marker lines of every step log and Spark log."""
    script, engine = _lines(spark, tables_dir)
    parts = []
    for source, lines in (("script", OL.step_log_lines(script, LAYOUT)), ("engine", engine)):
        line = F.col("line")
        flagged = LG.is_flagged(line)
        supp = LG.is_suppressed(line)
        parts.append(
            lines.groupBy("path").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(flagged & ~supp, 1)).alias("error_lines"),
                F.count(F.when(flagged & supp, 1)).alias("suppressed_lines"),
                F.count(F.when(LG.is_marker(line), 1)).alias("markers"),
            ).select(F.lit(source).alias("source"), "path", "lines", "error_lines", "suppressed_lines", "markers")
        )
    return parts[0].unionByName(parts[1])


def _sql_flag_counts(rel: str, source: str) -> str:
    r = LG.LITERAL
    flagged = " OR ".join(f"contains(lower(line), {_q(r.text(i))})" for i in r.indicators)
    supp = " OR ".join(f"contains(line, {_q(s)})" for s in r.suppressions)
    return f"""SELECT '{source}' AS source, path, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ({flagged}) AND NOT ({supp})) AS BIGINT) AS error_lines,
       CAST(count(*) FILTER (WHERE ({flagged}) AND ({supp})) AS BIGINT) AS suppressed_lines,
       CAST(count(*) FILTER (WHERE contains(line, {_q(r.marker)})) AS BIGINT) AS markers
FROM {rel} GROUP BY path"""


ERROR_LINE_COUNTS_SQL = f"""
WITH {TRIAGE_CTE}
{_sql_flag_counts('step', 'script')}
UNION ALL
{_sql_flag_counts('el', 'engine')}
"""


def engine_error_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark error lines per day (from their own time stamp) and cause."""
    lines = S.read_engine_lines(spark, tables_dir)
    line = F.col("line")
    stamped = line.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
    day = F.try_to_date(F.concat(F.lit("20"), F.substring(line, 1, 8)), "yyyy/MM/dd")
    dated = lines.where(LG.is_error(line) & stamped).withColumn("day", day).where(F.col("day").isNotNull())
    return dated.groupBy("day", LG.classify(line).alias("spark_error_description")).agg(
        F.count(F.lit(1)).alias("error_lines"), F.count_distinct("path").alias("logs")
    )


ENGINE_ERROR_TIMELINE_SQL = f"""
WITH {TRIAGE_CTE},
d AS (SELECT path, line, CAST(try_strptime('20' || substr(line, 1, 8), '%Y/%m/%d') AS DATE) AS day FROM eerr
      WHERE regexp_matches(line, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT day, {_sql_classify('line', LG.LITERAL)} AS spark_error_description, CAST(count(*) AS BIGINT) AS error_lines,
       CAST(count(DISTINCT path) AS BIGINT) AS logs
FROM d WHERE day IS NOT NULL GROUP BY ALL
"""

TRACEBACK_HEADER = "Traceback (most recent call last):"


def _after_flat_line(lines: DataFrame) -> DataFrame:
    """Clean lines with `flat` (set if the line does not begin with a space) and
    `prev_flat`, the latest such line before them: its number, and whether it is
    the head of a traceback."""
    line = F.col("line")
    flat = F.struct(F.col("line_no").alias("no"), (line == TRACEBACK_HEADER).alias("head"))
    tagged = lines.withColumn("flat", F.when(~line.startswith(" "), flat))
    return Q.running(tagged, ["path"], ["line_no"], Q.range_bucket("line_no", 4096), {"prev_flat": ("last", "flat")}, inclusive=False)


def python_tracebacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Python traceback of the step logs as one record.

    A line belongs to the traceback whose header is the latest line before it
    that does not begin with a space; that line is found with a bucketed
    running aggregate per file, so a very long log stays parallel.
    """
    lines = OL.clean_lines(S.read_script_lines(spark, tables_dir))
    body = _after_flat_line(lines).where(F.coalesce(F.col("prev_flat.head"), F.lit(False))).select(
        "path", F.col("prev_flat.no").alias("start_line_no"), "line_no", "line", F.col("flat").isNotNull().alias("ends")
    )
    per = body.groupBy("path", "start_line_no").agg(
        F.max("line_no").alias("end_line_no"),
        F.count(F.when(F.col("line").startswith("  File "), 1)).cast("int").alias("frames"),
        F.max(F.when(F.col("ends"), F.col("line"))).alias("exception_line"),
    )
    heads = lines.where(F.col("line") == TRACEBACK_HEADER).select("path", F.col("line_no").alias("start_line_no"))
    out = heads.join(per, ["path", "start_line_no"], "left")
    return out.select(
        "path",
        "start_line_no",
        F.coalesce(F.col("end_line_no"), F.col("start_line_no")).alias("end_line_no"),
        F.coalesce(F.col("frames"), F.lit(0)).alias("frames"),
        F.when(F.col("exception_line").isNotNull(), F.substring_index(F.col("exception_line"), ":", 1)).alias("exception_type"),
        "exception_line",
    )


PYTHON_TRACEBACKS_SQL = f"""
WITH sl AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM script_log_lines),
x AS (SELECT *, NOT starts_with(line, ' ') AS flat, line = {_q(TRACEBACK_HEADER)} AS head FROM sl),
y AS (SELECT *, max(CASE WHEN flat THEN line_no END) OVER w AS prev_no FROM x
      WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
b AS (SELECT y.path, y.prev_no AS start_line_no, y.line_no, y.line, y.flat FROM y JOIN x h
        ON h.path = y.path AND h.line_no = y.prev_no AND h.head),
p AS (SELECT path, start_line_no, max(line_no) AS end_line_no,
             CAST(count(*) FILTER (WHERE starts_with(line, '  File ')) AS INTEGER) AS frames,
             max(CASE WHEN flat THEN line END) AS exception_line FROM b GROUP BY ALL)
SELECT h.path, h.line_no AS start_line_no, coalesce(p.end_line_no, h.line_no) AS end_line_no,
       coalesce(p.frames, 0) AS frames, split_part(p.exception_line, ':', 1) AS exception_type, p.exception_line
FROM x h LEFT JOIN p ON p.path = h.path AND p.start_line_no = h.line_no WHERE h.head
"""


def failure_precursor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates that occur before the first error of failing step logs,
    with how much more often they do than in clean logs.

    Lines of tracebacks do not count. A template comes before a log's first
    error if its first line does, so each log and template is reduced to one row
    before it meets the log's first error.
    """
    storage_root(spark)
    step = OL.step_log_lines(S.read_script_lines(spark, tables_dir), LAYOUT)
    logs = step.groupBy("path").agg(F.min(F.when(LG.is_error(F.col("line")), F.col("line_no"))).alias("error_no")).checkpoint()
    failing, clean = logs.agg(F.count("error_no"), F.count_if(F.col("error_no").isNull())).first()
    traced = (F.col("line") == TRACEBACK_HEADER) | F.coalesce(F.col("prev_flat.head"), F.lit(False))
    first = (
        _after_flat_line(OL.clean_lines(step)).where(~traced)
        .groupBy("path", LG.message_template(F.col("line")).alias("template"))
        .agg(F.min("line_no").alias("line_no"))
    )
    counts = first.join(logs, "path").where(F.col("error_no").isNull() | (F.col("line_no") < F.col("error_no"))).groupBy("template").agg(
        F.count("error_no").alias("failing_logs"), F.count_if(F.col("error_no").isNull()).alias("clean_logs")
    )
    shares = counts.withColumns({
        "failing_share": F.try_divide("failing_logs", F.lit(failing)),
        "clean_share": F.try_divide("clean_logs", F.lit(clean)),
    })
    return shares.withColumn("lift", F.try_divide("failing_share", "clean_share"))


FAILURE_PRECURSOR_LINES_SQL = f"""
WITH {TRIAGE_CTE},
x AS (SELECT *, NOT starts_with(line, ' ') AS flat, line = {_q(TRACEBACK_HEADER)} AS head FROM step),
y AS (SELECT *, max(CASE WHEN flat THEN line_no END) OVER w AS prev_no FROM x
      WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT DISTINCT y.path, fe.err_no IS NOT NULL AS failing, {_SQL_TEMPLATE.replace('line', 'y.line')} AS template
      FROM y LEFT JOIN x h ON h.path = y.path AND h.line_no = y.prev_no AND h.head LEFT JOIN fe ON fe.path = y.path
      WHERE NOT y.head AND h.path IS NULL AND (fe.err_no IS NULL OR y.line_no < fe.err_no)),
n AS (SELECT count(fe.path) AS failing, count(*) - count(fe.path) AS clean
      FROM (SELECT DISTINCT path FROM step) s LEFT JOIN fe USING (path)),
t AS (SELECT template, count(*) FILTER (WHERE failing) AS f, count(*) FILTER (WHERE NOT failing) AS c FROM c GROUP BY template)
SELECT template, CAST(f AS BIGINT) AS failing_logs, CAST(c AS BIGINT) AS clean_logs, f / nullif(n.failing, 0) AS failing_share,
       c / nullif(n.clean, 0) AS clean_share, (f / nullif(n.failing, 0)) / nullif(c / nullif(n.clean, 0), 0) AS lift
FROM t CROSS JOIN n
"""


def stratified_error_sample(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Up to k Spark logs per cause label, chosen by a seeded hash.

    `row_number() <= k` is planned as a per-partition group limit before the
    shuffle, so a label covering most logs sends only k rows per task.
    """
    summary = OL.last_errors(S.read_engine_lines(spark, tables_dir))
    w = Window.partitionBy("spark_error_description").orderBy(F.xxhash64(F.lit(seed), "spark_logfile"), "spark_logfile")
    return (
        summary.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= k)
        .select("spark_error_description", "spark_logfile", "spark_error_message")
    )


ORACLE_CASES = {
    "log_triage": (log_triage, LOG_TRIAGE_SQL),
    "log_triage_casefold": (log_triage_casefold, LOG_TRIAGE_CASEFOLD_SQL),
    "engine_error_summary": (engine_error_summary, ENGINE_ERROR_SUMMARY_SQL),
    "engine_error_cause_counts": (engine_error_cause_counts, ENGINE_ERROR_CAUSE_COUNTS_SQL),
    "unresolved_log_pointers": (unresolved_log_pointers, UNRESOLVED_LOG_POINTERS_SQL),
    "shared_engine_logs": (shared_engine_logs, SHARED_ENGINE_LOGS_SQL),
    "error_causes_by_client": (error_causes_by_client, ERROR_CAUSES_BY_CLIENT_SQL),
    "script_error_type_counts": (script_error_type_counts, SCRIPT_ERROR_TYPE_COUNTS_SQL),
    "first_error_context": (first_error_context, FIRST_ERROR_CONTEXT_SQL),
    "log_pointer_index": (log_pointer_index, LOG_POINTER_INDEX_SQL),
    "log_grep": (log_grep, LOG_GREP_SQL),
    "log_word_index": (log_word_index, LOG_WORD_INDEX_SQL),
    "error_message_templates": (error_message_templates, ERROR_MESSAGE_TEMPLATES_SQL),
    "frequent_error_templates": (frequent_error_templates, FREQUENT_ERROR_TEMPLATES_SQL),
    "log_volume": (log_volume, LOG_VOLUME_SQL),
    "error_line_counts": (error_line_counts, ERROR_LINE_COUNTS_SQL),
    "engine_error_timeline": (engine_error_timeline, ENGINE_ERROR_TIMELINE_SQL),
    "python_tracebacks": (python_tracebacks, PYTHON_TRACEBACKS_SQL),
    "failure_precursor_lines": (failure_precursor_lines, FAILURE_PRECURSOR_LINES_SQL),
}


def error_message_clusters(spark: SparkSession, tables_dir: str, bands: int = 8, rows: int = 2) -> DataFrame:
    """Clusters error lines of all logs by the words they share.

    Lines with the same set of words, in lower case and with digits masked, are
    one message. Each message has `bands` keys of `rows` MinHash values of its
    words; messages with a key in common are linked, and a cluster is what is
    connected by links. Output per cluster: messages, line and file counts, the
    kinds of log it occurs in, and its smallest line as an example.
    """
    storage_root(spark)
    errors = _both(spark, tables_dir).where(LG.is_error(F.col("line"))).withColumn("line", LG.strip_cr(F.col("line")))
    words = F.filter(F.split(F.regexp_replace(F.lower("line"), "[0-9]+", "#"), "[^a-z#_]+"), lambda w: F.length(w) > 1)
    lines = errors.withColumn("words", F.array_sort(F.array_distinct(words))).where(F.size("words") > 0)
    lines = lines.withColumn("message", F.xxhash64("words"))
    lowest = lambda seed: F.array_min(F.transform("words", lambda w: F.xxhash64(F.lit(seed), w)))
    keys = [F.xxhash64(F.lit(b), *[lowest(b * rows + r) for r in range(rows)]) for b in range(bands)]
    keyed = lines.groupBy("message", "words").agg(F.count("*")).select("message", F.explode(F.array(*keys)).alias("key")).checkpoint()
    heads = keyed.groupBy("key").agg(F.min("message").alias("head")).checkpoint()
    clusters = connected_components(keyed.join(heads, "key").select("message", "head")).toDF("message", "cluster_id")
    return lines.join(clusters, "message").groupBy("cluster_id").agg(
        F.count_distinct("message").alias("messages"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("path").alias("files"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.min("line").alias("example_line"),
    )
