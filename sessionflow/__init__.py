"""Clickstream sessions and dwell time on Spark.

Landed page views (keyed topic records, JSON-lines files or a typed archive) are decoded
with lenient field coercions, checked, stripped of test traffic and grouped into per-key
sessions by an inactivity gap. Every kept view then gets its session id, its position in
the session, the time of the view before it and its time on page. The same DataFrame
stages serve batch jobs, Structured Streaming jobs and the reports built on them.
"""

from sessionflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
