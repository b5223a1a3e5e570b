"""Hours reports: equal to their equivalent SQL, and the multiplicity rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sql_compare import compare
from shiftaudit.functions.timecalc import MonthlyPeriods, Period, resolve_period
from shiftaudit.operators import hours as H
from shiftaudit.plans import hours

CASES = [
    ("store_snapshot", hours.STORE_SNAPSHOT_SQL),
    ("hierarchy_changes", hours.HIERARCHY_CHANGES_SQL),
    ("punch_minutes", hours.PUNCH_MINUTES_SQL),
    ("employee_store_day_minutes", hours.EMPLOYEE_STORE_DAY_MINUTES_SQL),
    ("store_day_minutes", hours.STORE_DAY_MINUTES_SQL),
    ("store_monitor_days", hours.STORE_MONITOR_DAYS_SQL),
    ("store_open_days_distinct", hours.STORE_OPEN_DAYS_DISTINCT_SQL),
    ("store_open_days_raw", hours.STORE_OPEN_DAYS_RAW_SQL),
    ("tenant_punch_counts", hours.TENANT_PUNCH_COUNTS_SQL),
    ("employee_hours_report", hours.EMPLOYEE_HOURS_REPORT_SQL),
    ("store_hours_report", hours.STORE_HOURS_REPORT_SQL),
    ("district_hours_report", hours.DISTRICT_HOURS_REPORT_SQL),
    ("region_hours_report", hours.REGION_HOURS_REPORT_SQL),
    ("district_hours_store_grain", hours.DISTRICT_HOURS_STORE_GRAIN_SQL),
    ("region_hours_store_grain", hours.REGION_HOURS_STORE_GRAIN_SQL),
    ("double_counted_hours", hours.DOUBLE_COUNTED_HOURS_SQL),
    ("unmonitored_days", hours.UNMONITORED_DAYS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_small_tables(spark, small_dir, duck_small, name, sql):
    ok, msg = compare(getattr(hours, name)(spark, small_dir), duck_small, sql)
    assert ok, msg


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, duck_odd, name, sql):
    ok, msg = compare(getattr(hours, name)(spark, odd_dir), duck_odd, sql)
    assert ok, msg


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_minute_boundaries(spark):
    rows = [
        (1, 1, 1, _ts("2026-12-01 08:00:59"), _ts("2026-12-01 08:01:00")),
        (1, 1, 1, _ts("2026-12-01 08:00:00"), _ts("2026-12-01 08:00:59")),
        (1, 1, 1, _ts("2026-12-01 08:00:00"), None),
        (1, 1, 1, _ts("2026-12-01 09:30:00"), _ts("2026-12-01 09:00:00")),
        (1, 1, 1, _ts("2026-12-01 22:00:30"), _ts("2026-12-03 06:00:00")),
    ]
    df = spark.createDataFrame(rows, "company_id bigint, storemonitoringid bigint, employee_id bigint, "
                                     "punchintime timestamp_ntz, punchouttime timestamp_ntz")
    got = [r["minutes"] for r in H.punch_minutes(df).collect()]
    assert got == [1, 0, None, -30, 32 * 60]


def _tables(spark, hierarchy, monitoring, punches, calendar, employees):
    h = spark.createDataFrame(hierarchy, "company_id bigint, am string, rm string, dm string, sm string, "
                                         "store_id bigint, store_name string, file_date date")
    m = spark.createDataFrame(monitoring, "storemonitoringid bigint, company_id bigint, monitoringfordate date, store_id bigint")
    p = spark.createDataFrame(punches, "storemonitoringid bigint, company_id bigint, employee_id bigint, "
                                       "punchintime timestamp_ntz, punchouttime timestamp_ntz")
    c = spark.createDataFrame(calendar, "store_id bigint, company_id bigint, processdate timestamp_ntz, isclosed int")
    e = spark.createDataFrame(employees, "employee_id bigint, company_id bigint, username string, userid string, "
                                         "isvirtualemployee int")
    return h, m, p, c, e


@pytest.fixture()
def two_version_store(spark):
    d = dt.date
    hierarchy = [
        (1, "A1", "R1", "D1", "S1", 10, "Store 10", d(2026, 12, 1)),
        (1, "A1", "R1", "D1", "S2", 10, "Store 10", d(2026, 12, 15)),   # second SM in the month
        (1, "A1", "R1", "D1", "S1", 10, "Store 10", d(2026, 12, 1)),    # repeated file row
        (1, "A1", "R1", "D2", "S3", 20, "Store 20", d(2026, 12, 1)),
        (1, "A1", "R1", "D9", "S9", 10, "Store 10", d(2026, 11, 1)),    # other month
    ]
    monitoring = [(100, 1, d(2026, 12, 2), 10), (101, 1, d(2026, 12, 3), 10), (102, 1, None, 10),
                  (200, 1, d(2026, 12, 2), 20)]
    punches = [
        (100, 1, 7, _ts("2026-12-02 08:00:00"), _ts("2026-12-02 09:00:00")),
        (100, 1, 7, _ts("2026-12-02 08:00:00"), _ts("2026-12-02 09:00:00")),   # exact repeat counts twice
        (101, 1, 7, _ts("2026-12-03 08:00:00"), _ts("2026-12-03 08:30:00")),
        (102, 1, 8, _ts("2026-12-04 08:00:00"), _ts("2026-12-04 08:10:00")),
        (200, 1, 7, _ts("2026-12-02 10:00:00"), None),
        (200, 1, 99, _ts("2026-12-02 10:00:00"), _ts("2026-12-02 11:00:00")),   # unknown employee
    ]
    calendar = [(10, 1, _ts("2026-12-02 00:00:00"), 0), (10, 1, _ts("2026-12-02 00:00:00"), 0),
                (10, 1, _ts("2026-12-03 00:00:00"), 0), (10, 1, _ts("2026-12-31 09:00:00"), 0),
                (10, 1, _ts("2026-12-05 00:00:00"), None), (10, 1, _ts("2026-12-06 00:00:00"), 1)]
    employees = [(7, 1, "Ann", "ann@x", 0), (8, 1, "Bob", "bob@x", 0), (8, 1, "bob", "bob@x", 0)]
    return _tables(spark, hierarchy, monitoring, punches, calendar, employees)


def test_versions_multiply_minutes_and_open_days(two_version_store):
    h, m, p, c, e = two_version_store
    inputs = H.HoursInputs(h, m, p, c, Period(dt.date(2026, 12, 1), dt.date(2026, 12, 31)))
    emp = {(r["sm"], r["store_id"], r["employeename"]): r for r in inputs.employee_hours(e).collect()}
    # Store 10 has two versions: each row carries 2 x (60 + 60 + 30) minutes = 5h.
    assert emp[("S1", 10, "Ann")]["netcamerahours"] == Decimal("5.00")
    assert emp[("S2", 10, "Ann")]["netcamerahours"] == Decimal("5.00")
    # Open rows in range: 12-02 twice and 12-03 (12-31 09:00 is after the end at 00:00): 3 rows x 2 versions.
    assert emp[("S1", 10, "Ann")]["totaldays"] == 6
    # Distinct non-null monitored dates of store 10: 12-02, 12-03 (the null date is not counted).
    assert emp[("S1", 10, "Ann")]["monitordays"] == 2
    # Bob's id has two employee rows with different names: both rows carry full hours.
    assert emp[("S1", 10, "Bob")]["netcamerahours"] == emp[("S1", 10, "bob")]["netcamerahours"] == Decimal("0.33")
    # Store 20: the only known employee has a null punch-out, so hours are null; unknown employees drop.
    assert emp[("S3", 20, "Ann")]["netcamerahours"] is None


def test_district_fan_out_and_store_grain(two_version_store):
    h, m, p, c, e = two_version_store
    inputs = H.HoursInputs(h, m, p, c, Period(dt.date(2026, 12, 1), dt.date(2026, 12, 31)))
    fan = {r["dm"]: r for r in inputs.district_hours(True).collect()}
    grain = {r["dm"]: r for r in inputs.district_hours(False).collect()}
    # Store 10: d = 2 distinct dates, r = 3 day rows (two dates and the null date), o = 2 distinct open days.
    assert fan["D1"]["districtmonitordays"] == 2 * 3
    assert fan["D1"]["districttotalopendays"] == 2 * 3
    assert grain["D1"]["districtmonitordays"] == 2
    assert grain["D1"]["districttotalopendays"] == 2
    assert fan["D1"]["districtmonitoredpercent"] == Decimal("100.00")
    # Minutes are not fanned out: (60 + 60 + 30 + 10) minutes at district grain (one (am, rm, dm)).
    assert fan["D1"]["districttotalhours"] == Decimal("2.67")
    # Store 20 has no open days: percent is 0, not an error.
    assert fan["D2"]["districtmonitoredpercent"] == Decimal("0.00")


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 800), (1, 8), (2, 3), (0, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(H.percent_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.13"), Decimal("12.50"), Decimal("66.67"), Decimal("0.00")]


def test_backfill_month_equals_single_period_report(spark, small_dir):
    month = dt.date(2026, 12, 1)
    back = hours.employee_hours_backfill(spark, small_dir, months=[month]).drop("period_month")
    single = hours.employee_hours_report(spark, small_dir, "2026-12-01", "2026-12-31")
    assert sorted(back.collect()) == sorted(single.collect())


def test_resolve_period_defaults():
    p = resolve_period(today=dt.date(2027, 1, 9))
    assert (p.start, p.end) == (dt.date(2027, 1, 1), dt.date(2027, 1, 9))
    assert resolve_period("12/05/2026", "2026-12-20").start == dt.date(2026, 12, 5)
    with pytest.raises(ValueError):
        resolve_period("2026-13-45")


def test_monthly_periods_tag_calendar_excludes_time_on_last_day(spark):
    cal = spark.createDataFrame([(1, 1, _ts("2026-12-31 00:00:00"), 0), (1, 1, _ts("2026-12-31 10:00:00"), 0)],
                                "store_id bigint, company_id bigint, processdate timestamp_ntz, isclosed int")
    got = MonthlyPeriods((dt.date(2026, 12, 1),)).tag_calendar(cal).collect()
    assert [r["processdate"] for r in got] == [_ts("2026-12-31 00:00:00")]


def test_overlapping_punches_count_each_minute_once(spark):
    punches = [
        (1, 1, 7, _ts("2026-12-02 08:00:30"), _ts("2026-12-02 10:00:10")),
        (2, 1, 7, _ts("2026-12-02 08:30:00"), _ts("2026-12-02 09:00:00")),   # inside the first
        (2, 1, 7, _ts("2026-12-02 09:59:59"), _ts("2026-12-02 10:30:00")),   # one minute shared
        (2, 1, 7, _ts("2026-12-02 10:30:00"), _ts("2026-12-02 11:00:00")),   # only touches
        (1, 1, 8, _ts("2026-12-31 23:00:00"), _ts("2027-01-01 01:00:00")),   # past midnight and the period's end
        (1, 1, 8, _ts("2026-12-31 23:00:00"), _ts("2027-01-01 01:00:00")),   # the same row again
        (1, 1, 9, _ts("2026-12-02 08:00:00"), _ts("2026-12-02 09:00:00")),
        (1, 1, 9, _ts("2026-12-02 08:30:00"), None),
        (1, 1, 9, _ts("2026-12-02 08:30:00"), _ts("2026-12-02 08:00:00")),   # ends before it starts
        (1, 1, 9, _ts("2027-01-01 08:00:00"), _ts("2027-01-01 09:00:00")),   # outside the period
    ]
    df = spark.createDataFrame(punches, "storemonitoringid bigint, company_id bigint, employee_id bigint, "
                                        "punchintime timestamp_ntz, punchouttime timestamp_ntz")
    got = sorted(tuple(r) for r in H.double_counted_hours(df, Period(dt.date(2026, 12, 1), dt.date(2026, 12, 31))).collect())
    assert got == [(1, 7, 120 + 30 + 31 + 30, 180, 31, _ts("2026-12-02 08:30:00")),
                   (1, 8, 240, 120, 120, _ts("2026-12-31 23:00:00"))]


def test_closed_days_do_not_end_an_unmonitored_stretch(spark, two_version_store):
    _, m, p, _, _ = two_version_store
    days = [(1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (6, None), (8, 0), (8, 1)]
    cal = spark.createDataFrame([(10, 1, dt.datetime(2026, 12, d, d), closed) for d, closed in days],
                                "store_id bigint, company_id bigint, processdate timestamp_ntz, isclosed int")
    got = sorted(tuple(r) for r in H.unmonitored_days(cal, m, p, Period(dt.date(2026, 12, 1), dt.date(2026, 12, 8))).collect())
    assert got == [(1, 10, dt.date(2026, 12, 1), dt.date(2026, 12, 1), 1), (1, 10, dt.date(2026, 12, 4), dt.date(2026, 12, 8), 2)]
