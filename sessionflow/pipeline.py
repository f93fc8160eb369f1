"""The end-to-end job: topic records in, enriched page views and rejects out.

The same call serves a batch of landed records and a live stream; the plan is picked from
``records.isStreaming``. Both write the enriched views as Parquet and JSON lines and set
rejected records aside with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sessionflow.plans.views import run_enriched_views
from sessionflow.session import configure
from sessionflow.streaming.sessions import published_rows, run_topic_job, start_topic_job


def run(records: DataFrame, output_dir: str) -> DataFrame:
    """Runs the job over ``records`` to their end and returns the enriched views.

    Batch input is sessionized on event time. Stream input is sessionized on arrival time,
    as a live topic consumer sees it; those still open by the clock come out in a later call.
    """
    spark = configure(records.sparkSession)
    if records.isStreaming:
        run_topic_job(records, output_dir)
        return published_rows(spark, output_dir)
    return run_enriched_views(spark, records, output_dir)


def start(records: DataFrame, output_dir: str) -> list[StreamingQuery]:
    """Starts the job on a live stream and returns its running queries.

    :func:`sessionflow.streaming.sessions.published_rows` reads what they have written so far.
    """
    configure(records.sparkSession)
    return start_topic_job(records, output_dir)
