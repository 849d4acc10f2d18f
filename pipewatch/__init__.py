"""Pipeline health analytics on Spark.

Failure rates from a workflow scheduler's task history, report fan-out to
subscribers, run lifecycle analytics, and triage of the logs that jobs leave
behind. Every job is a lazy DataFrame plan over typed tables; see README.md.
"""

__all__ = ["schemas", "session"]
