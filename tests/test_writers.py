"""Writers: versioned registry, append-only run outputs, per-tenant documents."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shiftaudit.plans import audit, exports, hours, reconcile, registry


def test_registry_versions_and_pointer(spark, small_dir, tmp_path):
    root = str(tmp_path / "registry")
    registry.write_registry(spark, small_dir, root, "v1")
    assert registry.current_version(spark, root) == "v1"
    registry.write_registry(spark, small_dir, root, "v2")
    assert registry.current_version(spark, root) == "v2"
    v1 = spark.read.json(f"{root}/version=v1/tenants").count()
    assert v1 == spark.read.json(f"{root}/version=v2/tenants").count() > 0
    assert "password" not in spark.read.json(f"{root}/version=v2/tenants").columns


def test_reconciliation_appends_per_run(spark, small_dir, tmp_path):
    out = str(tmp_path / "recon")
    reconcile.write_reconciliation(spark, small_dir, out, 1000)
    first = spark.read.parquet(f"{out}/differences").count()
    reconcile.write_reconciliation(spark, small_dir, out, 2000)
    diffs = spark.read.parquet(f"{out}/differences")
    assert diffs.count() == 2 * first
    assert sorted(r[0] for r in diffs.select("run_ts").distinct().collect()) == [1000, 2000]
    history = exports.run_history(spark, out).where(F.col("run_timestamp") == 2000)
    stats = reconcile.reconcile_stats(spark, small_dir)
    counts = ["run_id", "total_db_records", "total_portal_records", "differences", "db_only", "portal_only", "matching"]
    ids = F.col("client_id").cast("long").alias("companyid")
    assert sorted(history.select(ids, *counts).collect()) == sorted(stats.select("companyid", *counts).collect())


def test_export_rows_and_quarantine(spark, small_dir, tmp_path):
    out = str(tmp_path / "exports")
    skipped = exports.write_export_rows(spark, small_dir, out)
    assert skipped == spark.read.parquet(f"{out}/quarantine").count()
    assert spark.read.parquet(f"{out}/export_rows").count() == exports.export_file_scan(spark, small_dir).count()


def test_audit_writes_one_document_per_tenant(spark, small_dir, tmp_path):
    out = str(tmp_path / "audit")
    audit.write_audit(spark, small_dir, out, 1000, "2026-12-01", "2026-12-31")
    tenants = audit.db_export_envelopes(spark, small_dir, "2026-12-01", "2026-12-31").count()
    docs = spark.read.json(f"{out}/db_exports")
    assert docs.count() == tenants
    assert docs.select("company_id").distinct().count() == tenants
    assert spark.read.parquet(f"{out}/status").count() > 0


def test_reports_replace_only_their_own_parts(spark, small_dir, tmp_path):
    months, out = [dt.date(2026, 11, 1), dt.date(2026, 12, 1)], str(tmp_path / "months")
    hours.write_employee_months(spark, small_dir, out, months)
    files = set(os.listdir(f"{out}/period_month=2026-11-01"))
    hours.write_employee_months(spark, small_dir, out, months[1:])
    assert set(os.listdir(f"{out}/period_month=2026-11-01")) == files
    assert spark.read.parquet(out).count() == hours.employee_hours_backfill(spark, small_dir, months).count() > 0
    stores, period = str(tmp_path / "stores"), ("2026-12-01", "2026-12-31")
    hours.write_store_hours(spark, small_dir, stores, *period)
    hours.write_store_hours(spark, small_dir, stores, *period)
    assert spark.read.parquet(stores).count() == hours.store_hours_report(spark, small_dir, *period).count() > 0
