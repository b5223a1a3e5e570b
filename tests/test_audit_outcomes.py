"""Outcome and history of audit runs, the account of all punches, and the stored client list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shiftaudit.operators import reconcile as C
from shiftaudit.plans import hours, reconcile, registry


def test_verdicts(spark):
    files = "run_id long, companyid long, file_path string"
    verdicts = C.audit_verdicts(
        spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "run_id long, companyid long"),
        spark.createDataFrame([(1, 2, "d2"), (1, 3, "d3"), (1, 4, "d4"), (1, 5, "d5")], files),
        spark.createDataFrame([(1, 3, "p3"), (1, 4, "p4"), (1, 5, "p5"), (1, 6, "p6")], files),
        spark.createDataFrame([("d3",), ("p9",)], "file_path string"),
        spark.createDataFrame([(1, 3, 7), (1, 4, 2), (1, 5, 0)], "run_id long, companyid long, differences long"))
    assert {r["companyid"]: tuple(r)[2:] for r in verdicts.collect()} == {
        1: ("skipped", "no database export", None), 2: ("skipped", "no portal export", None),
        3: ("failed", "unreadable database export", None), 4: ("failed", "mismatch", 2), 5: ("passed", None, 0),
        6: ("skipped", "no database export", None)}


def test_history_follows_the_clients_own_runs(spark):
    # Five runs of client 1, whose numbers aren't in order of time, and one of client 2.
    portal = spark.createDataFrame([(r, 1, t) for t, r in enumerate([50, 10, 20, 30, 40])] + [(60, 2, 9)],
                                   "run_id long, companyid long, modified_at int")
    diffs = spark.createDataFrame(
        [(50, 1, "a", "s0"), (20, 1, "a", "s2"), (30, 1, "a", "s3"), (40, 1, "b", "s4"), (60, 2, "a", "t")],
        "run_id long, companyid long, key string, summary string").withColumn("status", F.lit("DIFFERENT"))
    history = C.discrepancy_history(portal, portal.select("run_id", "companyid"), diffs)
    assert {(r["companyid"], r["key"]): tuple(r)[2:] for r in history.collect()} == {
        (1, "a"): (3, 50, 30, "resolved", 2, "DIFFERENT", "s3"), (1, "b"): (1, 40, 40, "open", 1, "DIFFERENT", "s4"),
        (2, "a"): (1, 60, 60, "open", 1, "DIFFERENT", "t")}


def test_outcomes_over_the_tables(spark, odd_dir):
    verdicts = reconcile.audit_verdict(spark, odd_dir)
    assert verdicts.count() == verdicts.select("run_id", "companyid").distinct().count() > 0
    differing = reconcile.reconcile_exports(spark, odd_dir).select("run_id", "companyid", "key").distinct().count()
    assert reconcile.discrepancy_history(spark, odd_dir).agg(F.sum("runs_differing")).first()[0] == differing


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_punch_is_accounted_for(spark, folder, request):
    base, period = request.getfixturevalue(folder), ("2026-12-01", "2026-12-31")
    account = hours.hours_accounting(spark, base, *period).groupBy("company_id").agg(
        F.sum("punches").alias("punches"), (F.sum("report_minutes") / 60).alias("hours")).collect()
    punches = {r[0]: r[1] for r in hours.punch_minutes(spark, base)
               .where("punchintime >= timestamp_ntz'2026-12-01' and punchintime < timestamp_ntz'2027-01-01'")
               .groupBy("company_id").count().collect()}
    assert {r["company_id"]: r["punches"] for r in account} == punches
    report = {r[0]: (float(r[1] or 0), r[2]) for r in hours.employee_hours_report(spark, base, *period)
              .groupBy("company_id").agg(F.sum("netcamerahours"), F.count("*")).collect()}
    for r in account:
        total, rows = report.get(r["company_id"], (0, 0))
        assert abs((r["hours"] or 0) - total) <= 0.005 * rows + 1e-6


def test_client_list_comes_from_the_current_version(spark, small_dir, tmp_path):
    clients = registry.registry_clients(spark, small_dir, str(tmp_path / "registry"), "a")
    assert clients.count() == registry.tenant_registry(spark, small_dir).count() > 0
    # A version that was never made current doesn't show.
    spark.createDataFrame([(1, "Unfinished")], "companyid long, companyname string").write.json(f"{tmp_path}/registry/version=b/tenants")
    assert registry.stored_clients(spark, str(tmp_path / "registry")).where("name = 'Unfinished'").count() == 0
