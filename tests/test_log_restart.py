"""Log streams over a table that grows between runs, against the batch form of the same rules."""

import datetime as dt
import os

from shiftaudit.plans import logs
from shiftaudit.streaming.log_streams import STATUS_OUT, LogPipeline, current_status, store_status

# Made-up log lines of one audit run, in the parts in which they arrive.
PARTS = [
    [(1, "stdout", "🔄 Alpha Shop: Starting"), (2, "stdout", "  ✅ Alpha Shop: Portal data extracted \n")],
    [(3, "stdout", "✅ Alpha Shop: Hours query completed"), (4, "stderr", " ❌ Beta Mart: upload failed "), (5, "exit", "done")],
    [(6, "stdout", "✅ Alpha Shop: Hours query completed"), (7, "stdout", "🔄 Alpha Shop: Processing"),
     (8, "stdout", "✅ Beta Mart: Report data extracted"), (4, "stderr", " ❌ Beta Mart: upload failed ")],
]


def test_growing_table_gives_the_batch_result(spark, tmp_path):
    base = str(tmp_path / "tables")
    spark.createDataFrame(
        [(1, "A", "Alpha Shop", "a", None, None, 1), (2, "A", "Beta Mart", "b", None, None, 1)],
        "companyid long, hub string, companyname string, dbname string, landingurl string, liveserverip string, isactive int",
    ).write.parquet(f"{base}/hub_companies.parquet")
    at = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)
    for part in PARTS:
        rows = [(e, 9, at + dt.timedelta(seconds=e), t, text, 0 if t == "exit" else None) for e, t, text in part]
        (spark.createDataFrame(rows, "event_id long, run_id long, ts timestamp, type string, text string, code int")
         .coalesce(1).write.mode("append").parquet(f"{base}/log_lines.parquet"))
        pipe = LogPipeline(spark, base, folder=str(tmp_path / "job"))
        status = sorted(map(tuple, pipe.run_status().collect()))
        assert status == sorted(map(tuple, logs.client_status(spark, base).collect()))
        ready = pipe.run_ready().select("run_id", "companyid", "ready_event_id").collect()
        expected = logs.client_flags(spark, base).where("ready").select("run_id", "companyid", "ready_event_id").collect()
        assert sorted(map(tuple, ready)) == sorted(map(tuple, expected))
    assert [tuple(r) for r in ready] == [(9, 1, 3)]
    assert pipe.run_archive().count() == 8


def test_status_table_keeps_every_client_in_few_parts(spark, tmp_path):
    table, expected = str(tmp_path / "status"), {}
    for n in range(15):
        rows = [(1, n % 7, f"status {n}", None), (2, n, "waiting", f"message {n}")] if n != 9 else []
        for _ in range(1 + (n in (4, 8, 11))):  # some batches are repeated after a failure
            store_status(spark.createDataFrame(rows, STATUS_OUT).coalesce(1), n, table, parts=4)
        expected |= {row[:2]: row for row in rows}
        assert sorted(map(tuple, current_status(spark, table).collect())) == sorted(expected.values())
    assert len([name for name in os.listdir(table) if name.startswith("part=")]) == 4
