"""The event timeline read as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.timeline import MESSAGES, event_key

TIMELINE_CSV_SCHEMA = "seq bigint, kind string, at timestamp, payload string, demo boolean"


def stream_events(spark: SparkSession, folder: str, start: dt.datetime | None = None,
                  end: dt.datetime | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Timeline CSV files in ``folder`` as a stream: the key parsed from the
    payload, the kind mapped to its message, optionally one time range."""
    events = (spark.readStream.schema(TIMELINE_CSV_SCHEMA).option("header", True)
              .option("escape", '"').option("maxFilesPerTrigger", max_files_per_trigger).csv(folder))
    messages = F.create_map(*[x for k, v in MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    out = events.select("seq", "kind", "at", "payload", "demo", event_key(F.col("payload")).alias("key"),
                        F.element_at(messages, F.col("kind")).alias("message"))
    if start is not None:
        out = out.where(F.col("at") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("at") < F.lit(end))
    return out
