"""Each return line from request to close, as its documents arrive.

A line's state on a day follows from how it is settled and from the dates of its
documents, whatever order they came in. So the stream keeps no state that could forget
a late document. Each micro-batch adds what it learned about its lines, and a reader
puts together what is known of each line and tells its state on the day asked for. A
deadline is such a date, too: goods that haven't come in time count as not returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.returnflow import AS_OF
from tillroll.session import source_dir
from tillroll.streaming.sink import BATCH, write_batch
from tillroll.streaming.sources import stream_table

#: Days after the request on which goods that haven't come are given up.
GIVEN_UP_AFTER = 31
DOCUMENTS = ("credited_date", "refunded_date", "shipped_date")
REFUNDS, GOODS = ("refund_no_return", "refund_after_return"), ("exchange", "replacement_no_return")


def merged(lines: DataFrame) -> DataFrame:
    """What all rows together know about each line: its way and the first date of each document."""
    return lines.groupBy("line_id").agg(F.max("way").alias("way"), *[F.min(c).alias(c) for c in ("requested_date", *DOCUMENTS)])


def follow_returns(spark: SparkSession, folder: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all return lines that have arrived since the last run, and return what is known of every line."""
    stored = spark.read.parquet(f"{folder.rstrip('/')}/return_request_line.parquet").schema
    rows = (stream_table(spark, folder, "return_request_line", max_files_per_trigger, schema=stored)
            .select(*[F.col(f"rl_{c}").alias(c) for c in ("line_id", "way", "requested_date", *DOCUMENTS)]))
    (rows.writeStream.option("checkpointLocation", checkpoint)
     .foreachBatch(lambda batch, batch_id: write_batch(merged(batch), batch_id, table))
     .trigger(availableNow=True).start().awaitTermination())
    return merged(spark.read.option("basePath", table).parquet(f"{table}/{BATCH}=*"))


def _known(day: str, as_of: Column) -> Column:
    """The document's date if it exists by then; none is older than the request."""
    return F.when(F.col(day) <= as_of, F.greatest(day, "requested_date"))


def line_states(lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``line_id``, ``state`` and ``since`` of each line requested by ``as_of``, at the end of that day."""
    day, way = F.lit(as_of), F.col("way")
    credited, refunded, shipped = (_known(c, day) for c in DOCUMENTS)
    given_up = F.date_add("requested_date", GIVEN_UP_AFTER)
    awaits = way.isin("exchange", "refund_after_return")
    came = F.when(way == "exchange", shipped).otherwise(credited)
    came = F.when(came <= given_up, came)
    paid = F.when(way.isin(*REFUNDS), refunded).when(way.isin(*GOODS), shipped)
    closed = F.when(~awaits, paid).otherwise(F.when(came.isNotNull() & paid.isNotNull(), F.greatest(came, paid)))
    lost = awaits & came.isNull() & (given_up <= day)
    state = (F.when(way.isNull(), "received").when(way.startswith("reject"), "rejected").when(closed.isNotNull(), "closed")
             .when(lost, "not_returned").when(awaits & came.isNotNull(), "goods_received").when(awaits, "awaiting_goods").otherwise("settling"))
    since = F.when(F.col("state") == "closed", closed).when(F.col("state") == "not_returned", given_up).when(F.col("state") == "goods_received", came)
    return (lines.where(F.col("requested_date") <= day).withColumn("state", state)
            .select("line_id", "state", F.coalesce(since, "requested_date").alias("since")))


def documents_after_the_end(lines: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Documents dated after their line was rejected, closed or given up: ``line_id``, ``document`` and its date."""
    ended = line_states(lines, as_of).where(F.col("state").isin("rejected", "closed", "not_returned"))
    dated = F.array(*[F.struct(F.lit(c.removesuffix("_date")).alias("document"), F.col(c).alias("document_date")) for c in DOCUMENTS])
    return (lines.join(ended, "line_id").select("line_id", "state", "since", F.explode(dated).alias("d")).select("line_id", "state", "since", "d.*")
            .where((F.col("document_date") > F.col("since")) & (F.col("document_date") <= F.lit(as_of))))


def return_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """The state of every return line of the folder; each run goes on where the last one stopped.

    Documents that came after a line's end are written beside the stream's table.
    """
    work = source_dir(spark, "return_lifecycles", folder)
    lines = follow_returns(spark, folder, f"{work}/table", f"{work}/checkpoint")
    write_batch(documents_after_the_end(lines), 0, f"{work}/after_the_end")
    return line_states(lines)


RETURN_LIFECYCLES_SQL = """
WITH known AS (
  SELECT rl_line_id AS line_id, rl_way AS way, rl_requested_date AS asked, rl_requested_date + 31 AS given_up,
         CASE WHEN rl_credited_date <= DATE '2026-11-02' THEN greatest(rl_credited_date, rl_requested_date) END AS credited,
         CASE WHEN rl_refunded_date <= DATE '2026-11-02' THEN greatest(rl_refunded_date, rl_requested_date) END AS refunded,
         CASE WHEN rl_shipped_date <= DATE '2026-11-02' THEN greatest(rl_shipped_date, rl_requested_date) END AS shipped
    FROM return_request_line WHERE rl_requested_date <= DATE '2026-11-02'),
changes AS (
  SELECT line_id, asked AS day, CASE WHEN way IS NULL THEN 'received' WHEN way LIKE 'reject%' THEN 'rejected'
         WHEN way IN ('exchange', 'refund_after_return') THEN 'awaiting_goods' ELSE 'settling' END AS state, 0 AS step FROM known
  UNION ALL SELECT line_id, given_up, 'not_returned', 1 FROM known WHERE given_up <= DATE '2026-11-02'
     AND (way = 'exchange' AND coalesce(shipped > given_up, true) OR way = 'refund_after_return' AND coalesce(credited > given_up, true))
  UNION ALL SELECT line_id, credited, 'goods_received', 1 FROM known WHERE way = 'refund_after_return' AND credited <= given_up
  UNION ALL SELECT line_id, greatest(credited, refunded), 'closed', 2 FROM known
     WHERE way = 'refund_after_return' AND credited <= given_up AND refunded IS NOT NULL
  UNION ALL SELECT line_id, shipped, 'closed', 2 FROM known WHERE way = 'exchange' AND shipped <= given_up
  UNION ALL SELECT line_id, refunded, 'closed', 2 FROM known WHERE way = 'refund_no_return' AND refunded IS NOT NULL
  UNION ALL SELECT line_id, shipped, 'closed', 2 FROM known WHERE way = 'replacement_no_return' AND shipped IS NOT NULL)
SELECT line_id, arg_max(state, step) AS state, arg_max(day, step) AS since FROM changes GROUP BY 1
"""
