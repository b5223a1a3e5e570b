"""Chunked transfer of portal rows: session assembly over the message table.

Messages of a session are taken in arrival order (``received_at``, then
``message_id``); a redelivered message counts once.  A ``start`` opens a live
session (a later start discards what was collected and opens it anew), a
``chunk`` appends its rows while the session is live, whatever its index, and
the first ``finalize`` of a live session emits the assembled export and closes
it.  A session expires 30 minutes after its opening start.

This batch form expresses the state machine with window functions over each
session's messages: every message learns its opening start (the last start
before it), the first in-time finalize of that opening closes it, and chunks
between are collected in arrival order.  The streaming form in
``shiftaudit.streaming.chunk_sessions`` keeps the same rules as keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_TTL_SECONDS = 30 * 60

def _ordered(messages: DataFrame) -> DataFrame:
    """Distinct messages with the opening start of each and its expiry flag."""
    m = messages.dropDuplicates(["message_id"])
    w = Window.partitionBy("session_id").orderBy("received_at", "message_id") \
              .rowsBetween(Window.unboundedPreceding, 0)
    start = F.when(F.col("msg_type") == "start", F.struct(F.col("received_at").alias("ts"), F.col("message_id").alias("id")))
    m = m.withColumn("opening", F.last(start, ignorenulls=True).over(w))
    age = F.col("received_at").cast("double") - F.col("opening.ts").cast("double")
    return m.withColumn("expired", F.col("opening").isNotNull() & (age > SESSION_TTL_SECONDS)) \
            .withColumn("order", F.struct("received_at", "message_id"))


def _with_close(m: DataFrame) -> DataFrame:
    """Add ``close``: arrival key of the finalize that closes each opening (null if none)."""
    fin = F.when((F.col("msg_type") == "finalize") & F.col("opening").isNotNull() & ~F.col("expired"), F.col("order"))
    per_opening = Window.partitionBy("session_id", "opening")
    return m.withColumn("close", F.min(fin).over(per_opening))


def session_messages(messages: DataFrame) -> DataFrame:
    """Each distinct message with its opening, expiry, closing finalize and outcome."""
    m = _with_close(_ordered(messages))
    accepted_chunk = (F.col("msg_type") == "chunk") & F.col("opening").isNotNull() & ~F.col("expired") \
        & (F.col("close").isNull() | (F.col("order") < F.col("close")))
    emitting = (F.col("msg_type") == "finalize") & (F.col("order") == F.col("close"))
    reason = F.when(F.col("msg_type") == "start", F.lit(None)) \
              .when(accepted_chunk | emitting, F.lit(None)) \
              .when(F.col("opening").isNull(), "not started") \
              .when(F.col("close").isNotNull() & (F.col("order") > F.col("close")), "after finalize") \
              .when(F.col("expired"), "expired") \
              .otherwise("not started")
    return m.withColumn("accepted_chunk", accepted_chunk).withColumn("emitting", emitting).withColumn("reason", reason)


def assemble(messages: DataFrame) -> DataFrame:
    """One row per emitted finalize with the assembled rows of its session."""
    m = session_messages(messages)
    keys = ["session_id", "opening"]
    starts = m.where(F.col("msg_type") == "start").select(
        "session_id", F.struct(F.col("received_at").alias("ts"), F.col("message_id").alias("id")).alias("opening"),
        "client_name", "client_id", "headers", "total_rows", F.col("received_at").alias("started_at"))
    fins = m.where(F.col("emitting")).select(*keys, F.col("message_id").alias("finalize_message_id"),
                                            F.col("received_at").alias("finalized_at"))
    chunks = m.where(F.col("accepted_chunk")).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("order", F.coalesce("rows", F.array()).alias("rows")))).alias("parts"))
    out = fins.join(starts, keys).join(chunks, keys, "left")
    rows = F.flatten(F.transform(F.coalesce(F.col("parts"), F.array()), lambda p: p["rows"]))
    seconds = F.round((F.unix_micros("finalized_at") - F.unix_micros("started_at")) / F.lit(1e6), 2)
    out = out.withColumn("rows", rows).withColumn("row_count", F.size("rows").cast("bigint"))
    return out.select(
        "session_id", "finalize_message_id", "client_name", "client_id", "headers", "total_rows", "row_count",
        (F.col("row_count") == F.col("total_rows")).alias("complete"), "rows", "started_at", "finalized_at",
        seconds.alias("transfer_seconds"))


def rejects(messages: DataFrame) -> DataFrame:
    """Messages that found no live session, plus sessions left open or abandoned."""
    m = session_messages(messages)
    refused = m.where(F.col("reason").isNotNull()).select("message_id", "session_id", "msg_type", "reason")
    # The table's last arrival time: one scalar, read once.
    last_ts = messages.agg(F.max("received_at").alias("t")).first()["t"]
    last_open = Window.partitionBy("session_id").orderBy(F.col("order").desc())
    starts = m.where(F.col("msg_type") == "start").withColumn("rn", F.row_number().over(last_open)) \
              .where(F.col("rn") == 1).where(F.col("close").isNull())
    age = F.lit(last_ts).cast("timestamp").cast("double") - F.col("received_at").cast("double")
    unfinished = starts.select("message_id", "session_id", "msg_type",
                               F.when(age > SESSION_TTL_SECONDS, "abandoned").otherwise("open").alias("reason"))
    return refused.unionByName(unfinished)
