"""Hand-made rows for rules on damaged markup, odd documents, exact times and numbers."""

import datetime as dt
import shutil

from pyspark.sql import functions as F
from sql_compare import compare

from shiftaudit.functions.text import js_number_text
from shiftaudit.operators.logs import run_failures
from shiftaudit.plans import exports
from shiftaudit.plans.hours import manager_hours_report
from shiftaudit.sources.export_docs import parse_document
from shiftaudit.streaming.sources import read_stream, run_available


def test_half_pairs_and_deep_nesting_do_not_stop_the_scan():
    parsed = parse_document('{"clientName": "\\ud83d x", "data": [{"a": "\\udc00"}]}')
    assert parsed["valid"] and parsed["top"] == {"clientName": "� x"}
    parsed["items_json"].encode()
    parse_document('{"a": ' + "[" * 700 + "]" * 700 + "}")


def test_small_and_large_numbers_keep_all_digits(spark):
    values = [0.000123456789012, 1.5e-7, 0.5, 10.0, 12345678.25, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "v double").select(js_number_text(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == ["0.000123456789012", "0.00000015", "0.5", "10", "12345678.25", "100000000000000000000"]


def test_new_rows_show_in_the_same_session(spark, small_dir, tmp_path):
    for name in ("export_files", "hub_companies"):
        (tmp_path / f"{name}.parquet").mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet" / "part-0.parquet")
    before = exports.export_file_scan(spark, str(tmp_path)).count()
    shutil.copy(f"{small_dir}/export_files.parquet", tmp_path / "export_files.parquet" / "part-1.parquet")
    assert exports.export_file_scan(spark, str(tmp_path)).count() == 2 * before > 0


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    folder = tmp_path / "log_lines.parquet"
    folder.mkdir()
    shutil.copy(f"{small_dir}/log_lines.parquet", folder / "part-0.parquet")
    query = (read_stream(spark, str(tmp_path), "log_lines").writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start())
    run_available(query)
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(str(folder)).count() > 0


def test_run_failures(spark):
    rows = [(1, 7, "stderr", "warning Acme", None), (2, 7, "error", "Acme broke", None), (2, 7, "error", "Acme broke", None),
            (3, 7, "stderr", "❌ Acme", None), (4, 7, "exit", "bye", 2), (5, 8, "exit", "bye", 0), (6, 9, "exit", "bye", None)]
    lines = spark.createDataFrame([(i, r, dt.datetime(2027, 1, 1), t, x, c) for i, r, t, x, c in rows],
                                  "event_id long, run_id long, ts timestamp, type string, text string, code int")
    clients = spark.createDataFrame([(4, "Acme")], "companyid long, companyname string")
    got = {tuple(r) for r in run_failures(lines, clients).collect()}
    assert got == {(7, 4, 2, 2, 3, "Acme broke", 2), (7, None, 1, 4, 4, "bye", 2), (9, None, 1, 6, 6, "bye", None)}


MANAGER_HOURS = """
WITH d AS (SELECT DISTINCT company_id, am, store_id FROM store_hierarchy WHERE file_date >= DATE '2026-12-01' AND file_date < DATE '2027-01-01'),
w AS (SELECT m.company_id, m.store_id, sum(coalesce(date_diff('minute', punchintime, punchouttime), 0)) AS minutes
      FROM punches p JOIN store_monitoring m ON p.company_id = m.company_id AND p.storemonitoringid = m.storemonitoringid
      WHERE punchintime >= DATE '2026-12-01' AND punchintime < DATE '2027-01-01' GROUP BY ALL)
SELECT d.company_id, am, CAST(round(sum(coalesce(minutes, 0)) / 60.0, 2) AS DOUBLE) AS hours
FROM d LEFT JOIN w ON d.company_id = w.company_id AND d.store_id = w.store_id GROUP BY d.company_id, am
"""


def test_manager_hours_count_each_store_once(spark, small_dir, duck_small):
    got = manager_hours_report(spark, small_dir, "2026-12-01", "2026-12-31")
    same, message = compare(got.select("company_id", "am", F.col("managertotalhours").cast("double")), duck_small, MANAGER_HOURS)
    assert same, message
    assert got.where("managermonitordays > 0 and managertotalopendays > 0").count() > 0
