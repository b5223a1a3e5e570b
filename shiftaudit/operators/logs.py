"""Audit-run log lines: severity, which clients a line speaks about, per-client state.

Lines are ordered by ``event_id`` (arrival order); a redelivered line (same
``event_id``) counts once.  A line speaks about a client when its text
contains the client's name exactly; one line may name several clients (a
name can be a substring of another).

Client matching uses an Aho-Corasick automaton over the client names inside
each task: one scan per line whatever the number of clients.  A client list
longer than ``SHIPPED_CLIENTS`` isn't shipped to the tasks; the lines are then
joined with it.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftaudit.functions.text import first_piece, js_trim, pieces

# Up to so many client names are shipped to every task; more are matched by a join.
SHIPPED_CLIENTS = 200_000

# Markers of a finished portal extraction, of a finished database extraction,
# of a failure, of progress, and of work starting, as printed by audit runs.
PORTAL_DONE = ["Portal data extracted", "Report data extracted"]
PORTAL_ROWS_MARK, PORTAL_ROWS_TEXT, PORTAL_ROWS_EXCEPT = "✅", "rows extracted", "Hours query"
DB_DONE = ["Hours query completed", "DB data extracted successfully", "DB extraction skipped",
           "DB extraction attempt completed"]
FAILED_MARKS = ["❌", "Failed", "Error", "failed"]
PROGRESS_MARKS = ["✅", "completed", "Completed"]
STARTING_MARKS = ["🔄", "Starting", "Processing", "Executing"]
# Severity markers, checked in this order.
SEVERITY_MARKS = [("error", ["❌", "ERROR"]), ("success", ["✅", "SUCCESS"]),
                  ("warning", ["⚠️", "WARNING"]), ("info", ["ℹ️", "INFO"])]


def _any(text: Column, marks: list[str]) -> Column:
    out = F.lit(False)
    for m in marks:
        out = out | text.contains(m)
    return out


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per event_id (redelivered copies are identical rows)."""
    return lines.dropDuplicates(["event_id"])


def severity(text: Column, type_: Column) -> Column:
    t = js_trim(text)
    expr = F.when((type_ == "error") | _any(t, SEVERITY_MARKS[0][1]), "error")
    for level, marks in SEVERITY_MARKS[1:]:
        expr = expr.when(_any(t, marks), level)
    return expr.otherwise("plain")


def log_severity(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).select("event_id", "run_id", severity(F.col("text"), F.col("type")).alias("severity"))


def portal_done(text: Column) -> Column:
    return _any(text, PORTAL_DONE) | (text.contains(PORTAL_ROWS_MARK) & text.contains(PORTAL_ROWS_TEXT)
                                      & ~text.contains(PORTAL_ROWS_EXCEPT))


def db_done(text: Column) -> Column:
    return _any(text, DB_DONE)


MATCHED_LINES = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("ts", T.TimestampType()), T.StructField("type", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("companyid", T.LongType()),
])
_LINE_COLS = ["event_id", "run_id", "ts", "type", "text"]


def _matcher(names: list[tuple[int, str]]):
    """Per-partition Aho-Corasick scan: one output row per (line, named client)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        auto = ahocorasick.Automaton()
        by_name: dict[str, list[int]] = {}
        for cid, name in names:
            by_name.setdefault(name, []).append(cid)
        for name, ids in by_name.items():
            auto.add_word(name, ids)
        if by_name:
            auto.make_automaton()
        for batch in batches:
            take, companies = [], []
            if by_name:
                for i, text in enumerate(batch["text"]):
                    if not isinstance(text, str):
                        continue
                    seen: set[int] = set()
                    for _, ids in auto.iter(text):
                        seen.update(ids)
                    for cid in sorted(seen):
                        take.append(i)
                        companies.append(cid)
            out = batch.iloc[take][_LINE_COLS].reset_index(drop=True)
            out["companyid"] = pd.Series(companies, dtype="int64")
            yield out
    return run


def match_lines(lines: DataFrame, clients: DataFrame, shipped: int = SHIPPED_CLIENTS) -> DataFrame:
    """Lines (batch or stream) with the id of every client they name, one row per pair.

    Null and empty names match nothing.
    """
    lines, clients = lines.select(*_LINE_COLS), clients.where("companyname <> ''").select("companyid", "companyname")
    names = clients.limit(shipped + 1).collect()
    if len(names) <= shipped:
        return lines.mapInPandas(_matcher([(r["companyid"], r["companyname"]) for r in names]), MATCHED_LINES)
    return (lines.withColumn("piece", F.explode(pieces(F.col("text"))))
            .join(clients.withColumn("piece", first_piece(F.col("companyname"))), "piece")
            .where(F.col("text").contains(F.col("companyname"))).select(*_LINE_COLS, "companyid"))


def client_matches(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """(event_id, run_id, ts, type, text, companyid) for every line that contains a client's name."""
    return match_lines(distinct_lines(lines), clients)


def run_failures(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Failures per run and client: error lines, failing stderr lines and exits with another code than 0.

    A failure that names no client counts for companyid null.
    """
    lines = distinct_lines(lines)
    code = lines.where("type = 'exit'").groupBy("run_id").agg(F.max_by("code", "event_id").cast("int").alias("exit_code"))
    failed = lines.where((F.col("type") == "error") | (F.col("type") == "stderr") & _any(F.col("text"), FAILED_MARKS)
                         | (F.col("type") == "exit") & ~F.col("code").eqNullSafe(F.lit(0)))
    named = match_lines(failed, clients).select("event_id", "companyid")
    return (failed.join(named, "event_id", "left").groupBy("run_id", "companyid")
            .agg(F.count("*").alias("failures"), F.min("event_id").alias("first_event_id"), F.max("event_id").alias("last_event_id"),
                 F.min_by("text", "event_id").alias("message"))
            .join(code, "run_id", "left"))


def client_flags(matches: DataFrame) -> DataFrame:
    """Per (run, client): extraction flags and the event at which both first held."""
    g = matches.groupBy("run_id", "companyid").agg(
        F.min(F.when(portal_done(F.col("text")), F.col("event_id"))).alias("first_portal"),
        F.min(F.when(db_done(F.col("text")), F.col("event_id"))).alias("first_db"))
    ready = F.col("first_portal").isNotNull() & F.col("first_db").isNotNull()
    return g.select("run_id", "companyid",
                    F.col("first_portal").isNotNull().alias("portal_extracted"),
                    F.col("first_db").isNotNull().alias("db_extracted"),
                    ready.alias("ready"),
                    F.when(ready, F.greatest("first_portal", "first_db")).alias("ready_event_id"))


def line_status(text: Column, type_: Column, both_flags: Column) -> Column:
    """Status a line sets for its client, or null when it sets none."""
    return F.when((type_ == "error") | _any(text, FAILED_MARKS), "failed") \
            .when(_any(text, PROGRESS_MARKS) & ~both_flags, "processing") \
            .when(_any(text, STARTING_MARKS), "processing")


def client_status(matches: DataFrame) -> DataFrame:
    """Current status and message per (run, client) after all its lines."""
    keys = ["run_id", "companyid"]
    firsts = client_flags(matches).select(*keys, "ready_event_id", "ready")
    lines = matches.join(firsts, keys)
    both = F.coalesce(F.col("ready_event_id") <= F.col("event_id"), F.lit(False))
    lines = lines.withColumn("set", line_status(F.col("text"), F.col("type"), both))
    setter = F.when(F.col("set").isNotNull(), F.col("event_id"))
    g = lines.groupBy(*keys).agg(F.max_by("set", setter).alias("last_set"), F.max_by("text", setter).alias("message"),
                                 F.max(F.col("ready").cast("int")).alias("ready"))
    status = F.when((F.col("ready") == 1) & F.coalesce(F.col("last_set") != "failed", F.lit(True)), "ready") \
              .when(F.col("last_set").isNull(), "waiting").otherwise(F.col("last_set"))
    return g.select(*keys, status.alias("status"), "message")


def status_summary(status: DataFrame) -> DataFrame:
    g = status.groupBy("run_id").agg(
        F.count_if(F.col("status") == "ready").alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "processing").alias("processing"),
        F.count(F.lit(1)).alias("total"))
    return g.select("run_id", "completed", "failed", "processing",
                    (F.col("total") - F.col("completed") - F.col("failed") - F.col("processing")).alias("waiting"),
                    "total", F.format_string("%d/%d completed", F.col("completed"), F.col("total")).alias("label"))
