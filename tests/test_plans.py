"""Plan shape of the hours reports: filters reach the scan, only needed columns are read."""

from __future__ import annotations

import pytest

from shiftaudit.plans import hours


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Scan metadata (filters, schema) is abbreviated at 100 characters by default."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_and_pruning_reach_the_punch_scan(spark, small_dir):
    plan = _plan(hours.employee_hours_report(spark, small_dir, "2026-12-01", "2026-12-31"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "punchintime" in line]
    assert scans, plan
    scan = scans[0]
    assert "GreaterThanOrEqual(punchintime" in scan and "LessThan(punchintime" in scan
    # Only the five punch columns are read.
    assert "ReadSchema: struct<storemonitoringid:bigint,company_id:bigint,employee_id:bigint,punchintime:timestamp_ntz," \
           "punchouttime:timestamp_ntz>" in scan


def test_no_cartesian_or_nested_loop_joins_in_reports(spark, small_dir):
    for fn in (hours.employee_hours_report, hours.store_hours_report, hours.district_hours_report,
               hours.region_hours_report):
        plan = _plan(fn(spark, small_dir, "2026-12-01", "2026-12-31"))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_hierarchy_month_filter_is_pushed(spark, small_dir):
    plan = _plan(hours.store_snapshot(spark, small_dir, "2026-12-15"))
    assert "GreaterThanOrEqual(file_date,2026-12-01)" in plan and "LessThan(file_date,2027-01-01)" in plan
