"""Streaming ingest of user events, from which visits are kept current.

Each micro-batch appends its distinct events to a ledger.  Visits are computed from the
ledger when they are read, so an event that arrives late lengthens its visit or joins two,
however late it is.  For that reason there is no watermark, which would drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.sessions import IDLE, user_visits
from strata.streaming.ledger import append_batch, committed, finish, start_stream

COLUMNS = ["user_id", "ts", "event_id"]


def ingest_events(events: DataFrame, state_dir: str) -> None:
    """Append everything a stream of events has to offer to the ledger, each batch once."""
    def append(batch: DataFrame, name: str) -> None:
        known = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        append_batch(batch.sparkSession, state_dir, name, {"events": known.select(*COLUMNS).distinct()})
    finish(start_stream(events, state_dir, append))


def visits_so_far(spark: SparkSession, state_dir: str, idle: str = IDLE) -> DataFrame:
    """Visits of all events that arrived so far."""
    return user_visits(committed(spark, state_dir, "events"), idle)
