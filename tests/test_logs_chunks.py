"""Log-line and chunk-transfer jobs: equivalent SQL, hand-made sessions, streams equal to batch."""

from __future__ import annotations

import datetime as dt

import pytest

from sql_compare import compare, rows_of_spark
from shiftaudit.operators import chunks as CH
from shiftaudit.plans import logs

CASES = [
    ("log_severity", logs.LOG_SEVERITY_SQL),
    ("log_client_matches", logs.LOG_CLIENT_MATCHES_SQL),
    ("client_flags", logs.CLIENT_FLAGS_SQL),
    ("client_status", logs.CLIENT_STATUS_SQL),
    ("status_summary", logs.STATUS_SUMMARY_SQL),
    ("chunk_session_assembly", logs.CHUNK_SESSION_ASSEMBLY_SQL),
    ("chunk_rejects", logs.CHUNK_REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, duck_odd, name, sql):
    ok, msg = compare(getattr(logs, name)(spark, odd_dir), duck_odd, sql)
    assert ok, msg


T0 = dt.datetime(2026, 12, 20, 10, 0, tzinfo=dt.timezone.utc)


def _msg(mid, minutes, session, kind, rows=None, total=None):
    row_type = [{"RM": "r", "DM": "d", "StoreName": "s", "UserName": u, "NetHours": "1", "CameraNetHours": "1",
                 "MonitoredPercent": "1%"} for u in (rows or [])]
    return (mid, T0 + dt.timedelta(minutes=minutes), session, kind, "Client", "7", None,
            ["RM"] if kind == "start" else None, total, None, None, row_type if kind == "chunk" else None, None)


def _messages(spark, msgs):
    from shiftaudit.sources.tables import SCHEMAS
    return spark.createDataFrame(msgs, SCHEMAS["chunk_messages"])


def test_session_rules(spark):
    msgs = [
        _msg(1, 0, "a", "chunk", ["x"]),                       # before any start
        _msg(2, 1, "a", "start", total=3),
        _msg(3, 2, "a", "chunk", ["u1", "u2"]),
        _msg(3, 2, "a", "chunk", ["u1", "u2"]),                # redelivered
        _msg(4, 3, "a", "start", total=2),                     # restart discards u1, u2
        _msg(6, 5, "a", "chunk", ["v2"]),
        _msg(5, 4, "a", "chunk", ["v1"]),                      # arrives earlier than message 6
        _msg(7, 6, "a", "finalize"),
        _msg(8, 7, "a", "chunk", ["late"]),                    # after finalize
        _msg(10, 0, "b", "start", total=1),
        _msg(11, 45, "b", "chunk", ["y"]),                     # 45 minutes after its start
        _msg(20, 50, "c", "start", total=1),                   # never finalized, still fresh at the end
    ]
    df = _messages(spark, msgs)
    out = CH.assemble(df).collect()
    assert len(out) == 1
    s = out[0]
    assert (s["session_id"], s["finalize_message_id"], s["row_count"], s["complete"]) == ("a", 7, 2, True)
    assert [r["UserName"] for r in s["rows"]] == ["v1", "v2"]
    assert s["transfer_seconds"] == 180.0
    rejects = {r["message_id"]: r["reason"] for r in CH.rejects(df).collect()}
    assert rejects == {1: "not started", 8: "after finalize", 11: "expired", 10: "abandoned", 20: "open"}


def test_streams_equal_batch(spark, small_dir):
    ready = rows_of_spark(logs.stream_client_ready(spark, small_dir).select("run_id", "companyid", "ready_event_id"))
    flags = rows_of_spark(logs.client_flags(spark, small_dir).where("ready").select("run_id", "companyid", "ready_event_id"))
    assert ready == flags
    assert rows_of_spark(logs.stream_client_status(spark, small_dir)) == rows_of_spark(logs.client_status(spark, small_dir))
    assert rows_of_spark(logs.stream_chunk_assembly(spark, small_dir)) == rows_of_spark(logs.chunk_session_assembly(spark, small_dir))
    archive = logs.log_archive(spark, small_dir)
    assert archive.count() == archive.select("event_id").distinct().count()


def test_chunk_stream_keeps_late_messages(spark, tmp_path):
    from shiftaudit.streaming.chunk_sessions import ChunkPipeline

    # Made-up transfers; the second part arrives days later, with messages from before it.
    parts = [
        [_msg(1, 0, "a", "start", total=2), _msg(2, 1, "a", "chunk", ["x", "y"]), _msg(3, 2, "a", "finalize"),
         _msg(4, 5, "b", "start", total=1), _msg(5, 5000, "c", "start", total=1)],
        [_msg(6, 3, "a", "chunk", ["late"]), _msg(7, 6, "b", "chunk", ["z"]), _msg(8, 7, "b", "finalize"),
         _msg(9, 1, "d", "chunk", ["no start"]), _msg(2, 1, "a", "chunk", ["x", "y"]), _msg(10, 9, "e", "start", total=1)],
    ]
    for part in parts:
        _messages(spark, part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/chunk_messages.parquet")
        pipe = ChunkPipeline(spark, str(tmp_path), folder=f"{tmp_path}/job")
        pipe.run()
        assert rows_of_spark(pipe.sessions()) == rows_of_spark(logs.chunk_session_assembly(spark, str(tmp_path)))
        assert rows_of_spark(pipe.rejects()) == rows_of_spark(logs.chunk_rejects(spark, str(tmp_path)))
    assert {r["message_id"]: r["reason"] for r in pipe.rejects().collect()} == \
        {5: "open", 6: "after finalize", 9: "not started", 10: "abandoned"}


def test_long_client_lists_are_joined(spark):
    from shiftaudit.operators import logs as LG

    # Made-up lines and names, some shorter than a piece, one inside another.
    texts = ["Alpha Shop and Alpha Shop again", "AB", "xABx Élan", "", None, "nothing"]
    lines = spark.createDataFrame([(i, 1, None, "stdout", t) for i, t in enumerate(texts)],
                                  "event_id long, run_id long, ts timestamp, type string, text string")
    clients = spark.createDataFrame([(1, "Alpha Shop"), (2, "Shop"), (3, "AB"), (4, "Élan"), (5, ""), (6, None), (7, "Alpine")],
                                    "companyid long, companyname string")
    found = [rows_of_spark(LG.match_lines(lines, clients, shipped).select("event_id", "companyid")) for shipped in (10, 1)]
    assert found[0] == found[1]
    assert len(found[0]) == 5


def test_archive_restart_writes_each_line_once(spark, small_dir, tmp_path):
    from shiftaudit.streaming.log_streams import LogPipeline

    pipe = LogPipeline(spark, small_dir, folder=str(tmp_path / "logs"))
    first = pipe.run_archive().count()
    again = LogPipeline(spark, small_dir, folder=str(tmp_path / "logs")).run_archive().count()
    assert first == again


def test_client_status_rules(spark):
    from shiftaudit.operators import logs as LG

    # Made-up log lines of one audit run naming three clients.
    lines = [
        (1, 9, "stdout", "🔄 Alpha Shop: Starting"),
        (2, 9, "stdout", "✅ Alpha Shop: Portal data extracted"),
        (3, 9, "stdout", "✅ Alpha Shop: Hours query completed and saved"),
        (4, 9, "stderr", "❌ Alpha Shop: upload failed"),
        (5, 9, "stdout", "✅ Beta Mart: Report data extracted"),
        (6, 9, "stdout", "✅ Beta Mart: DB extraction skipped"),
        (7, 9, "stdout", "Gamma Foods: waiting for login"),
        (8, 9, "stdout", "🔄 Delta Depot: Processing"),
        (8, 9, "stdout", "🔄 Delta Depot: Processing"),
    ]
    ts = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(e, r, ts, t, x, None) for e, r, t, x in lines],
                               "event_id bigint, run_id bigint, ts timestamp, type string, text string, code int")
    clients = spark.createDataFrame([(1, "Alpha Shop"), (2, "Beta Mart"), (3, "Gamma Foods"), (4, "Delta Depot")],
                                    "companyid bigint, companyname string")
    matches = LG.client_matches(df, clients)
    status = {r["companyid"]: (r["status"], r["message"]) for r in LG.client_status(matches).collect()}
    assert status[1] == ("failed", "❌ Alpha Shop: upload failed")
    assert status[2][0] == "ready"
    assert status[3] == ("waiting", None)
    assert status[4] == ("processing", "🔄 Delta Depot: Processing")
    flags = {r["companyid"]: r["ready_event_id"] for r in LG.client_flags(matches).collect()}
    assert flags == {1: 3, 2: 6, 3: None, 4: None}
    summary = LG.status_summary(LG.client_status(matches)).first()
    assert (summary["completed"], summary["failed"], summary["processing"], summary["waiting"], summary["label"]) == \
        (1, 1, 1, 1, "1/4 completed")
