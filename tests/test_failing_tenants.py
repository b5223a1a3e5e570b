"""A damaged tenant is listed as failed, and the audit of the others finishes."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from shiftaudit.plans import audit

PERIOD = ("2026-12-01", "2026-12-31")


def test_an_impossible_punch_fails_its_own_tenant_only(spark, small_dir, tmp_path):
    before = {(r.run_id, r.companyid): r for r in audit.audit_all_tenants(spark, small_dir, *PERIOD).collect()}
    assert {r.error for r in before.values()} == {None}
    damaged = next(k[1] for k, r in sorted(before.items(), key=str) if r.report_rows > 0)
    base = tmp_path / "tables"
    base.mkdir()
    for name in os.listdir(small_dir):
        if name != "punches.parquet":
            shutil.copy(f"{small_dir}/{name}", base / name)
    punches = spark.read.parquet(f"{small_dir}/punches.parquet")
    # Made-up damage: thousands of years of work, more hours than the report's number type holds.
    punches.withColumn("punchouttime", F.when(F.col("company_id") == damaged, F.lit(dt.datetime(9999, 12, 31))).otherwise(F.col("punchouttime"))) \
        .union(punches.where(F.col("company_id") == damaged).withColumn("punchouttime", F.lit(dt.datetime(9999, 12, 31)))) \
        .write.parquet(str(base / "punches.parquet"))
    after = {(r.run_id, r.companyid): r for r in audit.audit_all_tenants(spark, str(base), *PERIOD).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        if key[1] == damaged:
            assert row.status == "failed" and "out of range" in row.error
        else:
            assert row == before[key]
    out = str(tmp_path / "audit")
    audit.write_audit(spark, str(base), out, 1000, *PERIOD)
    assert [(r.companyid, r.step) for r in spark.read.parquet(f"{out}/failures").collect()] == [(damaged, "report")]
    written = spark.read.json(f"{out}/db_exports").select("company_id").distinct().collect()
    assert damaged not in {r.company_id for r in written} and len(written) > 0
