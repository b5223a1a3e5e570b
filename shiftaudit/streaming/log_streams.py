"""Live log stream: archive, per-client readiness and per-client status.

One read of the raw log stream feeds the archive (deduplicated by
``event_id`` with checkpointed state, so a redelivered line is written once,
also across restarts).  The status jobs read the archive as a stream, so the
raw source is consumed once.

State is one small row per run and client, so that the clients of a large run
spread over the tasks.  It stays after the run's ``exit`` line, as lines that
come later still count.  Within a micro-batch a client's lines are applied in
``event_id`` order, so the result does not depend on how lines are split into
batches as long as they arrive in event order; a line whose ``ts`` is earlier
than lines already seen is still applied (no event-time filtering is used here).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shiftaudit.functions.text import js_trim
from shiftaudit.operators import logs as LG
from shiftaudit.operators.registry import client_names
from shiftaudit.session import job_folder
from shiftaudit.sources.tables import Tables
from shiftaudit.streaming.sources import read_stream, run_available

ARCHIVE_COLS = ["event_id", "run_id", "ts", "type", "severity", "text", "code"]


def archive_stream(lines: DataFrame) -> DataFrame:
    """Distinct lines with severity and trimmed text, ready to append to the archive.

    ``original`` keeps the text as it came, which client names are looked up in.
    """
    return lines.dropDuplicates(["event_id"]).select(
        "event_id", "run_id", "ts", "type", LG.severity(F.col("text"), F.col("type")).alias("severity"),
        js_trim(F.col("text")).alias("text"), "code", F.col("text").alias("original"))


def start_archive(spark: SparkSession, base_dir: str, archive_dir: str, checkpoint: str):
    """Append every distinct log line to the archive (partitioned by run), exactly once."""
    lines = read_stream(spark, base_dir, "log_lines")
    return archive_stream(lines).writeStream.format("parquet").outputMode("append") \
        .partitionBy("run_id").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start(archive_dir)


def _client_lines(spark: SparkSession, base_dir: str, archive_dir: str) -> DataFrame:
    """Archived lines that name a client, with their original text."""
    clients = client_names(Tables(spark, base_dir).hub_companies)
    archived = spark.readStream.schema("event_id long, ts timestamp, type string, original string, run_id long").parquet(archive_dir)
    return LG.match_lines(archived.withColumnRenamed("original", "text"), clients)


def _contains(text: str, marks: list[str]) -> bool:
    return any(m in text for m in marks)


def _portal_done(text: str) -> bool:
    return _contains(text, LG.PORTAL_DONE) or (
        LG.PORTAL_ROWS_MARK in text and LG.PORTAL_ROWS_TEXT in text and LG.PORTAL_ROWS_EXCEPT not in text)


def _line_status(text: str, type_: str, both: bool) -> str | None:
    if type_ == "error" or _contains(text, LG.FAILED_MARKS):
        return "failed"
    if _contains(text, LG.PROGRESS_MARKS) and not both:
        return "processing"
    if _contains(text, LG.STARTING_MARKS):
        return "processing"
    return None


READY_OUT = "run_id long, companyid long, ready_event_id long, ready_at timestamp"
STATUS_OUT = "run_id long, companyid long, status string, message string"
# First line that finished each extraction, the status last set with its text, and whether readiness was reported.
CLIENT_STATE = "portal_id long, portal_ts timestamp, db_id long, db_ts timestamp, status string, message string, reported boolean"
NEW_CLIENT = (None, None, None, None, None, None, False)


def _apply_lines(client: tuple, batches: Iterator[pd.DataFrame]) -> tuple:
    """A client's state after these lines."""
    portal_id, portal_ts, db_id, db_ts, status, message, reported = client
    for row in pd.concat(batches).sort_values("event_id").itertuples(index=False):
        event_id, text = int(row.event_id), row.text or ""
        if portal_id is None and _portal_done(text):
            portal_id, portal_ts = event_id, row.ts
        if db_id is None and _contains(text, LG.DB_DONE):
            db_id, db_ts = event_id, row.ts
        line = _line_status(text, row.type, portal_id is not None and db_id is not None)
        if line is not None:
            status, message = line, row.text
    return portal_id, portal_ts, db_id, db_ts, status, message, reported


def _ready_fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    client = _apply_lines(state.get if state.exists else NEW_CLIENT, batches)
    portal_id, portal_ts, db_id, db_ts, *_, reported = client
    if not reported and portal_id is not None and db_id is not None:
        client = (*client[:-1], True)
        ready_id, ready_ts = max((portal_id, portal_ts), (db_id, db_ts), key=lambda done: done[0])
        yield pd.DataFrame({"run_id": [key[0]], "companyid": [key[1]], "ready_event_id": [ready_id], "ready_at": [ready_ts]})
    state.update(client)


def _status_fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    client = _apply_lines(state.get if state.exists else NEW_CLIENT, batches)
    state.update(client)
    portal_id, _, db_id, _, status, message, _ = client
    if portal_id is not None and db_id is not None and status != "failed":
        status = "ready"
    yield pd.DataFrame({"run_id": [key[0]], "companyid": [key[1]], "status": [status or "waiting"], "message": [message]})


def ready_events(client_lines: DataFrame) -> DataFrame:
    """One row per run and client, at the line that completes both extractions."""
    return client_lines.groupBy("run_id", "companyid").applyInPandasWithState(
        _ready_fn, READY_OUT, CLIENT_STATE, "append", GroupStateTimeout.NoTimeout)


def status_updates(client_lines: DataFrame) -> DataFrame:
    """The new status of each run and client that a micro-batch speaks about."""
    return client_lines.groupBy("run_id", "companyid").applyInPandasWithState(
        _status_fn, STATUS_OUT, CLIENT_STATE, "update", GroupStateTimeout.NoTimeout)


class LogPipeline:
    """Archive + readiness + status streams over one job folder (checkpoints and outputs)."""

    def __init__(self, spark: SparkSession, base_dir: str, folder: str | None = None):
        self.spark, self.base_dir = spark, base_dir
        self.folder = folder or job_folder(spark, "log-stream")
        self.archive_dir = f"{self.folder}/archive"

    def run_archive(self) -> DataFrame:
        run_available(start_archive(self.spark, self.base_dir, self.archive_dir, f"{self.folder}/_ck/archive"))
        return self.spark.read.parquet(self.archive_dir).select(*ARCHIVE_COLS)

    def run_ready(self) -> DataFrame:
        self.run_archive()
        out = f"{self.folder}/ready"
        q = ready_events(_client_lines(self.spark, self.base_dir, self.archive_dir)) \
            .writeStream.format("parquet").outputMode("append") \
            .option("checkpointLocation", f"{self.folder}/_ck/ready").trigger(availableNow=True).start(out)
        run_available(q)
        return self.spark.read.parquet(out)

    def run_status(self) -> DataFrame:
        self.run_archive()
        table = f"{self.folder}/client_status"
        q = status_updates(_client_lines(self.spark, self.base_dir, self.archive_dir)).writeStream \
            .outputMode("update").foreachBatch(lambda batch, batch_id: store_status(batch, batch_id, table)) \
            .option("checkpointLocation", f"{self.folder}/_ck/client_status").trigger(availableNow=True).start()
        run_available(q)
        return current_status(self.spark, table)


STATUS_ROWS = f"{STATUS_OUT}, batch_id long"
STATUS_PARTS = 64


def _newest_status(rows: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("status", "message", "batch_id"), "batch_id").alias("s")
    return rows.groupBy("run_id", "companyid").agg(newest).select("run_id", "companyid", "s.*")


def store_status(batch: DataFrame, batch_id: int, table: str, parts: int = STATUS_PARTS) -> None:
    """Put a micro-batch's statuses in the status table, which never has more than ``parts`` parts.

    Each batch replaces the part written ``parts`` batches ago.  Twice in that time a
    batch also takes over the newest status of every client, so nothing is lost
    with the part replaced.  A repeated batch writes the same part again.
    """
    spark, part = batch.sparkSession, batch_id % parts
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if batch_id and batch_id % (parts // 2) == 0:
        # The part about to be replaced isn't read: a later one has taken over what it held.
        earlier = spark.read.schema(f"{STATUS_ROWS}, part int").parquet(table).where(F.col("part") != part)
        rows = _newest_status(rows.unionByName(earlier.drop("part")))
    rows.write.mode("overwrite").parquet(f"{table}/part={part}")


def current_status(spark: SparkSession, table: str) -> DataFrame:
    """The newest status of every run and client in the status table."""
    return _newest_status(spark.read.schema(STATUS_ROWS).parquet(table)).drop("batch_id")


def log_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive of every distinct log line with its severity (streamed)."""
    return LogPipeline(spark, base_dir).run_archive()


def stream_client_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    """One readiness event per (run, client), emitted once by the log stream."""
    return LogPipeline(spark, base_dir).run_ready()


def stream_client_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status per (run, client), kept up to date by the log stream."""
    return LogPipeline(spark, base_dir).run_status()
