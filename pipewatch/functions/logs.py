"""Match rules for log lines, compiled to Spark column expressions.

The defaults reproduce the triage rules as originally written, where lines are
lower-cased before matching but the indicator and rule texts are not (the
`literal` mode). The `casefold` mode lower-cases the indicator and rule texts
too. Suppressions always match case-sensitively.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error indicators: a line is flagged when its lower-cased text contains one.
ERROR_INDICATORS = (
    "exception",
    "error",
    "INFO:",
    "WARNING:",
    "NOTE: Variable",
    "NOTE: Invalid",
    "NOTE: Library",
    "NOTE: MERGE Statement",
    "NOTE: A hardware",
    "NOTE: Character",
    "NOTE: Missing",
    "NOTE: Division",
    "NOTE: Mathematical",
    "NOTE: Interact",
    "NOTE: SAS set option OBS=0",
)

# Known-harmless phrases: a flagged line containing one (case-sensitive) is
# not an error.
SUPPRESSIONS = (
    "Not validating SparkApp cache due to prior exception",
    "failed with return code",
    "ERROR: The process",
    "During handling of the above exception, another exception occurred:",
    "saved parquet references",
    "Error_Ch",
    "Global Macro launcher_",
    "root|INFO|Exception while sending command",
)

# Cause labels of a Spark error message, in rule order; the last rule whose
# text occurs in the lower-cased message wins.
ERROR_CATEGORIES = (
    ("Connection refused: no further information", "Connection refused"),
    ("connection was forcibly closed", "Connection closed"),
    ("Connection reset", "Connection reset"),
    ("Failed to connect", "Connection failed"),
    ("ConnectionResetError", "Connection reset error"),
    ("Exception in connection from /", "Connection Exception"),
    ("OutOfMemoryError", "Out of memory"),
    ("There is not enough space on the disk", "Out of memory"),
    ("TimeoutException", "Timeout error"),
    ("Error while sending", "Error while sending"),
    ("Error while receiving", "Error while receiving"),
    ("FetchFailed", "Fetch failure while reading to or from disk"),
    ("fetch", "Fetch failure while reading to or from disk"),
    ("PermissionError", "Permissions error"),
    ("Python worker failed to connect back", "Lost worker connection"),
    ("Python worker exited unexpectedly (crashed)", "Python worker crashed"),
    ("Caused by: java.io.EOFException", "End of file exception"),
    ("UncaughtExceptions", "Uncaught exception"),
)

FALLBACK_CATEGORY = "Miscellaneous error"

# A step log line naming the Spark log it redirects to; the pointer is the
# text after the line's last space.
REDIRECT_MARKER = "Redirecting Spark logging to S"

# Folder of each workspace that holds its step logs, and their suffix.
STEP_LOG_FOLDER = "02_Logs"
STEP_LOG_SUFFIX = ".log"

# Root under which every workspace folder lives.
DEFAULT_WORKSPACE_ROOT = "//fs-analytics.example.net/work/"


@dataclass(frozen=True)
class LogRules:
    indicators: tuple[str, ...] = ERROR_INDICATORS
    suppressions: tuple[str, ...] = SUPPRESSIONS
    categories: tuple[tuple[str, str], ...] = ERROR_CATEGORIES
    marker: str = REDIRECT_MARKER
    match: str = "literal"

    def text(self, s: str) -> str:
        if self.match == "literal":
            return s
        if self.match == "casefold":
            return s.lower()
        raise ValueError(f"unknown match mode {self.match!r}")


LITERAL = LogRules()
CASEFOLD = LogRules(match="casefold")


@dataclass(frozen=True)
class LogLayout:
    """Where step logs live inside the log path namespace."""

    workspace_root: str = DEFAULT_WORKSPACE_ROOT
    folder: str = STEP_LOG_FOLDER
    suffix: str = STEP_LOG_SUFFIX

    def step_log_regex(self) -> str:
        return f"^{re.escape(self.workspace_root)}[^/]+/{re.escape(self.folder)}/(.*/)?[^/]*{re.escape(self.suffix)}$"


def strip_cr(line: Column) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def _any_contains(text: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(F.lit(n))
    return cond


def is_flagged(line: Column, rules: LogRules = LITERAL) -> Column:
    """Whether the lower-cased line contains an indicator. Indicators that keep
    a capital in this mode can't match, and are not looked for."""
    return _any_contains(F.lower(line), [t for i in rules.indicators if (t := rules.text(i)) == t.lower()])


def is_suppressed(line: Column, rules: LogRules = LITERAL) -> Column:
    return _any_contains(line, rules.suppressions)


def is_error(line: Column, rules: LogRules = LITERAL) -> Column:
    return is_flagged(line, rules) & ~is_suppressed(line, rules)


def classify(message: Column, rules: LogRules = LITERAL) -> Column:
    """Cause label of a message: the last matching rule, else the fallback;
    a null message stays null."""
    low = F.lower(message)
    expr = None
    for key, label in reversed(rules.categories):
        hit = low.contains(F.lit(rules.text(key)))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return F.when(message.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(FALLBACK_CATEGORY)))


def is_marker(line: Column, rules: LogRules = LITERAL) -> Column:
    return line.contains(F.lit(rules.marker))


def pointer(line: Column, rules: LogRules = LITERAL) -> Column:
    """The redirect target named by a marker line, else null."""
    return F.when(is_marker(line, rules), F.substring_index(line, " ", -1))


def is_step_log(path: Column, layout: LogLayout = LogLayout()) -> Column:
    return path.rlike(layout.step_log_regex())


def workspace(path: Column, layout: LogLayout = LogLayout()) -> Column:
    """The path segment after the workspace root, up to the next '/'."""
    return F.regexp_extract(path, f"^{re.escape(layout.workspace_root)}([^/]+)", 1)


def client_code(path: Column, layout: LogLayout = LogLayout(), length: int = 7) -> Column:
    return F.substring(workspace(path, layout), 1, length)


def step_log_stamp(line: Column) -> Column:
    """The time that a step log's line starts with, as written, else null."""
    stamped = line.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}")
    return F.when(stamped, F.translate(F.substring(line, 1, 23), ",", ".").try_cast("timestamp_ntz"))


def message_template(line: Column) -> Column:
    """Digits runs masked as '#', white space runs collapsed, ends trimmed."""
    masked = F.regexp_replace(line, "[0-9]+", "#")
    return F.trim(F.regexp_replace(masked, "[ \t\n\u000b\f\r]+", " "))
