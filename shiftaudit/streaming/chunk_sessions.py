"""Chunked transfer assembly as a stateful stream keyed by session.

Same rules as ``shiftaudit.operators.chunks`` (the batch form): messages of a
session are applied in arrival order (``received_at``, then ``message_id``),
a start (re)opens the session, chunks append while it is live, the first
in-time finalize emits the export.  Expiry is decided from ``received_at``
(event time), never from processing time, so the result does not depend on
speed or batching.  Redelivered messages are dropped by ``message_id``.

Per session the state holds the opening start, the rows collected so far,
whether that opening was finalized and the ids of the messages seen.  There is
no watermark: however late a message comes, it is assembled or rejected, never
dropped.  The collected rows go when the session is finalized or opened anew; the rest
is small and stays.

Emitted sessions, rejected messages and the state of each session leave the
stateful step as one stream and are split into three sinks, each written
idempotently per micro-batch (a replayed batch overwrites its own output),
which with the checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftaudit.operators.chunks import SESSION_TTL_SECONDS
from shiftaudit.session import job_folder
from shiftaudit.sources.tables import PORTAL_ROW
from shiftaudit.streaming.sources import read_stream, run_available

ROW_FIELDS = [f.name for f in PORTAL_ROW.fields]
OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("msg_type", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("headers_json", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("rows_json", T.StringType()),
    T.StructField("started_at_us", T.LongType()),
    T.StructField("finalized_at_us", T.LongType()),
])
STATE = T.StructType([T.StructField("session", T.StringType())])


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _rows(value) -> list:
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return []
    out = []
    for r in list(value):
        if r is None:
            out.append(None)
        else:
            out.append({k: r.get(k) if isinstance(r, dict) else r[k] for k in ROW_FIELDS})
    return out


def _assemble_fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    session_id = key[0]
    out: list[tuple] = []
    s = json.loads(state.get[0]) if state.exists else {"open": None, "rows": [], "closed": False, "seen": []}
    seen = set(s["seen"])
    msgs = pd.concat(list(batches)).drop_duplicates("message_id").sort_values(["received_at", "message_id"])
    for m in msgs[~msgs["message_id"].isin(seen)].itertuples(index=False):
        now, message_id, opened = _us(m.received_at), int(m.message_id), s["open"]
        seen.add(message_id)
        early = opened is not None and (now, message_id) < (opened["ts"], opened["id"])
        if m.msg_type == "start":
            if not early:  # a start that comes after a later one opens nothing
                s |= {"open": {"ts": now, "id": message_id, "client_name": m.client_name, "client_id": m.client_id,
                               "headers": None if m.headers is None else [str(h) for h in list(m.headers)],
                               "total_rows": None if pd.isna(m.total_rows) else int(m.total_rows)},
                      "rows": [], "closed": False}
            continue
        expired = opened is not None and now - opened["ts"] > SESSION_TTL_SECONDS * 1_000_000
        live = opened is not None and not early and not s["closed"] and not expired
        if live and m.msg_type == "chunk":
            s["rows"].extend(_rows(m.rows))
        elif live and m.msg_type == "finalize":
            out.append(("session", session_id, message_id, "finalize", None, opened["client_name"], opened["client_id"],
                        json.dumps(opened["headers"]), opened["total_rows"], json.dumps(s["rows"]), opened["ts"], now))
            s["rows"], s["closed"] = [], True
        else:
            reason = "not started" if opened is None or early else "after finalize" if s["closed"] else "expired"
            out.append(("reject", session_id, message_id, m.msg_type, reason, None, None, None, None, None, None, None))
    s["seen"] = sorted(seen)
    state.update((json.dumps(s),))
    opened = s["open"] or {"id": None, "ts": None}
    out.append(("state", session_id, opened["id"], "start", "closed" if s["closed"] else "open",
                None, None, None, None, None, opened["ts"], _us(msgs["received_at"].max())))
    frame = pd.DataFrame(out, columns=[f.name for f in OUT.fields])
    yield frame.astype({f.name: "Int64" for f in OUT.fields if f.dataType == T.LongType()})


def assemble_stream(messages: DataFrame) -> DataFrame:
    """Stateful assembly: one stream of emitted sessions, rejected messages and session states."""
    return messages.groupBy("session_id").applyInPandasWithState(
        _assemble_fn, OUT, STATE, "append", GroupStateTimeout.NoTimeout)


def _sessions(batch: DataFrame) -> DataFrame:
    rows_type = T.ArrayType(PORTAL_ROW)
    rows = F.from_json("rows_json", rows_type)
    started = F.timestamp_micros("started_at_us")
    finalized = F.timestamp_micros("finalized_at_us")
    return batch.where(F.col("kind") == "session").select(
        "session_id", F.col("message_id").alias("finalize_message_id"), "client_name", "client_id",
        F.from_json("headers_json", T.ArrayType(T.StringType())).alias("headers"), "total_rows",
        F.size(rows).cast("bigint").alias("row_count"),
        (F.size(rows).cast("bigint") == F.col("total_rows")).alias("complete"), rows.alias("rows"),
        started.alias("started_at"), finalized.alias("finalized_at"),
        F.round((F.col("finalized_at_us") - F.col("started_at_us")) / F.lit(1e6), 2).alias("transfer_seconds"))


class ChunkPipeline:
    """Runs the assembly stream into a job folder: sessions (portal exports) and rejects."""

    def __init__(self, spark: SparkSession, base_dir: str, folder: str | None = None):
        self.spark, self.base_dir = spark, base_dir
        self.folder = folder or job_folder(spark, "chunk-stream")

    def run(self) -> None:
        sessions_dir, rejects_dir, states_dir = (f"{self.folder}/{name}" for name in ("sessions", "rejects", "states"))

        def write(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            _sessions(batch).write.mode("overwrite").parquet(f"{sessions_dir}/batch_id={batch_id}")
            batch.where(F.col("kind") == "reject").select("message_id", "session_id", "msg_type", "reason") \
                 .write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
            batch.where(F.col("kind") == "state") \
                 .select("session_id", "message_id", "msg_type", "reason", "started_at_us", F.col("finalized_at_us").alias("last_us")) \
                 .write.mode("overwrite").parquet(f"{states_dir}/batch_id={batch_id}")
            batch.unpersist()

        q = assemble_stream(read_stream(self.spark, self.base_dir, "chunk_messages")).writeStream \
            .outputMode("append").foreachBatch(write) \
            .option("checkpointLocation", f"{self.folder}/_ck/assembly").trigger(availableNow=True).start()
        run_available(q)

    def sessions(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/sessions").drop("batch_id")

    def rejects(self) -> DataFrame:
        """Rejected messages, and the starts of sessions that are still open or were abandoned."""
        states = self.spark.read.parquet(f"{self.folder}/states")
        last_us = states.agg(F.max("last_us")).first()[0]
        now = states.groupBy("session_id").agg(F.max_by(F.struct("message_id", "msg_type", "reason", "started_at_us"), "batch_id").alias("s"))
        age = F.lit(last_us) - F.col("started_at_us")
        unfinished = now.select("session_id", "s.*").where("reason = 'open' and message_id is not null").withColumn(
            "reason", F.when(age > SESSION_TTL_SECONDS * 1_000_000, "abandoned").otherwise("open"))
        refused = self.spark.read.parquet(f"{self.folder}/rejects").drop("batch_id")
        return refused.unionByName(unfinished.select(refused.columns))


def stream_chunk_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assembled transfer sessions, each emitted once by the message stream."""
    p = ChunkPipeline(spark, base_dir)
    p.run()
    return p.sessions()
