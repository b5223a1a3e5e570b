"""Hours-report jobs over the audit tables: each takes ``(spark, base_dir)``.

``base_dir`` holds one Parquet file per table.  Missing period bounds resolve
to the first day of the current month and today (UTC) before planning.  The
``*_SQL`` constants state the same results as plain SQL over the tables (as
views named like the tables) and serve as reference checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.functions.timecalc import MonthlyPeriods, resolve_period
from shiftaudit.operators import hours as H
from shiftaudit.session import materialize
from shiftaudit.sources.tables import Tables


def _inputs(spark: SparkSession, base_dir: str, periods) -> H.HoursInputs:
    t = Tables(spark, base_dir)
    return H.HoursInputs(t.store_hierarchy, t.store_monitoring, t.punches, t.store_calendar, periods)


def _period_inputs(spark, base_dir, start_date, end_date) -> H.HoursInputs:
    return _inputs(spark, base_dir, resolve_period(start_date, end_date))


# --------------------------------------------------------------------- components

def store_snapshot(spark: SparkSession, base_dir: str, end_date=None) -> DataFrame:
    """Distinct hierarchy versions of the month containing the end date."""
    period = resolve_period(None, end_date)
    t = Tables(spark, base_dir)
    return H.store_snapshot(t.store_hierarchy, period).drop("period")


def hierarchy_changes(spark: SparkSession, base_dir: str, end_date=None) -> DataFrame:
    """Stores with more than one hierarchy version in the report month."""
    period = resolve_period(None, end_date)
    t = Tables(spark, base_dir)
    return H.hierarchy_changes(H.store_snapshot(t.store_hierarchy, period), period)


def punch_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every punch with its worked minutes."""
    p = Tables(spark, base_dir).punches
    return H.punch_minutes(p).select("company_id", "storemonitoringid", "employee_id",
                                     "punchintime", "punchouttime", "minutes")


def employee_store_day_minutes(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Minutes per monitoring record, store, date and employee in the period."""
    return _period_inputs(spark, base_dir, start_date, end_date).employee_store_day_minutes().drop("period")


def store_day_minutes(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Minutes per store and monitoring date at district grain."""
    return _period_inputs(spark, base_dir, start_date, end_date).store_day_minutes("district").drop("period")


def store_monitor_days(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Distinct monitored dates per store with a punch-in in the period."""
    return _period_inputs(spark, base_dir, start_date, end_date).store_monitor_days().drop("period")


def store_open_days_distinct(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Distinct open calendar days per snapshot store."""
    return _period_inputs(spark, base_dir, start_date, end_date).store_open_days_distinct().drop("period")


def store_open_days_raw(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Open calendar rows x hierarchy versions per snapshot store."""
    return _period_inputs(spark, base_dir, start_date, end_date).store_open_days_raw().drop("period")


def tenant_punch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Punch rows per hub tenant (0 when none)."""
    t = Tables(spark, base_dir)
    return H.tenant_punch_counts(t.punches, t.hub_companies)


def hours_accounting(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Punches of the period per tenant: counted in the employee report, multiplied there, or left out and why."""
    t, inputs = Tables(spark, base_dir), _period_inputs(spark, base_dir, start_date, end_date)
    return H.hours_accounting(t.punches, t.store_monitoring, inputs.factors, t.employees, inputs.periods).drop("period")


def double_counted_hours(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Employees whose punches overlap, with the minutes that the hours reports count more than once."""
    return H.double_counted_hours(Tables(spark, base_dir).punches, resolve_period(start_date, end_date))


def unmonitored_days(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Stretches of open days on which nobody monitored the store; they explain a low monitored percent."""
    t = Tables(spark, base_dir)
    return H.unmonitored_days(t.store_calendar, t.store_monitoring, t.punches, resolve_period(start_date, end_date))


# --------------------------------------------------------------------- reports

def employee_hours_report(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Camera hours, monitored days and open days per employee and store version."""
    t = Tables(spark, base_dir)
    return _period_inputs(spark, base_dir, start_date, end_date).employee_hours(t.employees).drop("period")


def checked_employee_hours(spark, base_dir, start_date=None, end_date=None, periods=None) -> tuple[DataFrame, DataFrame]:
    """The employee hours report of the tenants it can be computed for, and ``companyid, error`` of the others.

    With ``periods``, both are told apart by the keys of those periods.
    """
    periods = periods or resolve_period(start_date, end_date)
    keys = [*periods.keys, "company_id"]
    rows = materialize(_inputs(spark, base_dir, periods).employee_hours(Tables(spark, base_dir).employees, with_minutes=True))
    failed = rows.where("minutes IS NOT NULL AND netcamerahours IS NULL").groupBy(*keys).agg(F.max(F.abs("minutes")).alias("most"))
    report = rows.drop("minutes").join(failed, keys, "left_anti")
    return report, failed.select(*periods.keys, F.col("company_id").alias("companyid"),
                                 F.format_string("worked hours out of range: %d minutes", "most").alias("error"))


def store_hours_report(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Camera hours, monitored days and open days per store version."""
    t = Tables(spark, base_dir)
    return _period_inputs(spark, base_dir, start_date, end_date).store_hours(t.employees).drop("period")


def district_hours_report(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """District rollup with the published report's per-day fan-out of day counts."""
    return _period_inputs(spark, base_dir, start_date, end_date).district_hours(fan_out=True).drop("period")


def region_hours_report(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Region rollup with the published report's per-day fan-out of day counts."""
    return _period_inputs(spark, base_dir, start_date, end_date).region_hours(fan_out=True).drop("period")


def manager_hours_report(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Hours and days per area manager, each store counted once."""
    return _period_inputs(spark, base_dir, start_date, end_date).manager_hours().drop("period")


def district_hours_store_grain(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """District rollup counting each store's days once."""
    return _period_inputs(spark, base_dir, start_date, end_date).district_hours(fan_out=False).drop("period")


def region_hours_store_grain(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Region rollup counting each store's days once."""
    return _period_inputs(spark, base_dir, start_date, end_date).region_hours(fan_out=False).drop("period")


def hierarchy_months(spark: SparkSession, base_dir: str) -> list[dt.date]:
    """Distinct months of the hierarchy file dates (a tiny aggregate)."""
    rows = Tables(spark, base_dir).store_hierarchy \
        .select(F.trunc("file_date", "MM").alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows if r["m"] is not None)


def employee_hours_backfill(spark, base_dir, months=None) -> DataFrame:
    """Employee report for every month at once, each month with its own snapshot."""
    month_list = tuple(sorted(months)) if months else tuple(hierarchy_months(spark, base_dir))
    t = Tables(spark, base_dir)
    out = _inputs(spark, base_dir, MonthlyPeriods(month_list)).employee_hours(t.employees)
    return out.withColumnRenamed("period", "period_month")


# --------------------------------------------------------------------- writers

def _replace_parts(report: DataFrame, part: str, out_dir: str) -> None:
    """Write a report by ``part``; parts that the report doesn't hold stay as they are."""
    # Ranges keep the files of a part few, and split a part that is large.
    report.repartitionByRange(part, "store_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(part).parquet(out_dir)


def write_store_hours(spark, base_dir, out_dir: str, start_date=None, end_date=None) -> None:
    """Write the store report, replacing the tenants that it holds."""
    _replace_parts(store_hours_report(spark, base_dir, start_date, end_date), "company_id", out_dir)


def write_employee_months(spark, base_dir, out_dir: str, months=None) -> None:
    """Write the employee report of the given months, or of all, replacing only those months."""
    _replace_parts(employee_hours_backfill(spark, base_dir, months), "period_month", out_dir)


# --------------------------------------------------------------------- equivalent SQL

_PARAMS = """p AS (SELECT CAST(date_trunc('month', current_date) AS DATE) AS s, current_date AS e)"""
_SNAP = """snap AS (
  SELECT DISTINCT h.company_id, h.am, h.rm, h.dm, h.sm, h.store_id, h.store_name
  FROM store_hierarchy h, p WHERE year(h.file_date) = year(p.e) AND month(h.file_date) = month(p.e))"""
_QP = """qp AS (
  SELECT pu.company_id, pu.storemonitoringid, pu.employee_id, m.monitoringfordate, m.store_id,
         date_diff('minute', pu.punchintime, pu.punchouttime) AS minutes
  FROM punches pu
  JOIN store_monitoring m ON m.company_id = pu.company_id AND m.storemonitoringid = pu.storemonitoringid, p
  WHERE CAST(pu.punchintime AS DATE) BETWEEN p.s AND p.e)"""
_OPEN = """cal AS (
  SELECT c.company_id, c.store_id, c.processdate FROM store_calendar c, p
  WHERE c.isclosed = 0 AND c.processdate BETWEEN CAST(p.s AS TIMESTAMP) AND CAST(p.e AS TIMESTAMP)
    AND EXISTS (SELECT 1 FROM snap s WHERE s.company_id = c.company_id AND s.store_id = c.store_id))"""

STORE_SNAPSHOT_SQL = f"WITH {_PARAMS}, {_SNAP} SELECT * FROM snap"

HIERARCHY_CHANGES_SQL = f"""WITH {_PARAMS}, {_SNAP}
SELECT company_id, store_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT [dm]) AS BIGINT) AS distinct_dm,
       CAST(count(DISTINCT [sm]) AS BIGINT) AS distinct_sm
FROM snap GROUP BY 1, 2 HAVING count(*) >= 2"""

PUNCH_MINUTES_SQL = """SELECT company_id, storemonitoringid, employee_id, punchintime, punchouttime,
       CAST(date_diff('minute', punchintime, punchouttime) AS BIGINT) AS minutes FROM punches"""

EMPLOYEE_STORE_DAY_MINUTES_SQL = f"""WITH {_PARAMS}, {_SNAP}, {_QP}
SELECT q.company_id, q.storemonitoringid, q.monitoringfordate, q.store_id, q.employee_id,
       CAST(sum(q.minutes) AS BIGINT) AS minutes
FROM qp q JOIN snap s ON s.company_id = q.company_id AND s.store_id = q.store_id
GROUP BY 1, 2, 3, 4, 5"""

STORE_DAY_MINUTES_SQL = f"""WITH {_PARAMS}, {_SNAP}, {_QP},
d AS (SELECT DISTINCT company_id, am, rm, dm, store_id FROM snap)
SELECT q.company_id, q.monitoringfordate, q.store_id, CAST(sum(q.minutes) AS BIGINT) AS minutes
FROM qp q JOIN d ON d.company_id = q.company_id AND d.store_id = q.store_id
GROUP BY 1, 2, 3"""

STORE_MONITOR_DAYS_SQL = f"""WITH {_PARAMS}, {_SNAP}, {_QP}
SELECT company_id, store_id, CAST(count(DISTINCT monitoringfordate) AS BIGINT) AS monitor_days
FROM qp q WHERE EXISTS (SELECT 1 FROM snap s WHERE s.company_id = q.company_id AND s.store_id = q.store_id)
GROUP BY 1, 2"""

STORE_OPEN_DAYS_DISTINCT_SQL = f"""WITH {_PARAMS}, {_SNAP}, {_OPEN}
SELECT company_id, store_id, CAST(count(DISTINCT processdate) AS BIGINT) AS open_days FROM cal GROUP BY 1, 2"""

STORE_OPEN_DAYS_RAW_SQL = f"""WITH {_PARAMS}, {_SNAP}, {_OPEN},
v AS (SELECT company_id, store_id, count(*) AS n FROM snap GROUP BY 1, 2),
c AS (SELECT company_id, store_id, count(*) AS k FROM cal GROUP BY 1, 2)
SELECT v.company_id, v.store_id, CAST(coalesce(c.k, 0) * v.n AS BIGINT) AS total_days
FROM v LEFT JOIN c ON c.company_id = v.company_id AND c.store_id = v.store_id"""

TENANT_PUNCH_COUNTS_SQL = """SELECT t.companyid, CAST(count(p.company_id) AS BIGINT) AS punch_rows
FROM (SELECT DISTINCT companyid FROM hub_companies) t LEFT JOIN punches p ON p.company_id = t.companyid
GROUP BY 1"""

_E = f"""{_PARAMS}, {_SNAP}, {_QP},
e AS (SELECT q.company_id, q.storemonitoringid, q.monitoringfordate, q.store_id, q.employee_id, sum(q.minutes) AS minutes
      FROM qp q JOIN snap s ON s.company_id = q.company_id AND s.store_id = q.store_id GROUP BY 1, 2, 3, 4, 5),
md AS (SELECT company_id, store_id, count(DISTINCT monitoringfordate) AS d FROM qp q
       WHERE EXISTS (SELECT 1 FROM snap s WHERE s.company_id = q.company_id AND s.store_id = q.store_id) GROUP BY 1, 2),
{_OPEN},
od AS (SELECT v.company_id, v.store_id, coalesce(c.k, 0) * v.n AS t
       FROM (SELECT company_id, store_id, count(*) AS n FROM snap GROUP BY 1, 2) v
       LEFT JOIN (SELECT company_id, store_id, count(*) AS k FROM cal GROUP BY 1, 2) c
         ON c.company_id = v.company_id AND c.store_id = v.store_id)"""

EMPLOYEE_HOURS_REPORT_SQL = f"""WITH {_E},
g AS (SELECT s.company_id, s.am, s.rm, s.dm, s.sm, s.store_id, s.store_name, e.employee_id,
             em.username AS employeename, sum(e.minutes) AS minutes
      FROM e JOIN snap s ON s.company_id = e.company_id AND s.store_id = e.store_id
      JOIN employees em ON em.company_id = e.company_id AND em.employee_id = e.employee_id
      GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9)
SELECT g.company_id, g.am, g.rm, g.dm, g.sm, g.store_id, g.store_name, g.employee_id, g.employeename,
       CAST(round(g.minutes / 60.0, 2) AS DECIMAL(10,2)) AS netcamerahours,
       CAST(md.d AS BIGINT) AS monitordays, CAST(coalesce(od.t, 0) AS BIGINT) AS totaldays
FROM g LEFT JOIN md ON md.company_id = g.company_id AND md.store_id = g.store_id
LEFT JOIN od ON od.company_id = g.company_id AND od.store_id = g.store_id"""

STORE_HOURS_REPORT_SQL = f"""WITH {_E},
g AS (SELECT s.company_id, s.am, s.rm, s.dm, s.sm, s.store_id, s.store_name, sum(e.minutes) AS minutes
      FROM e JOIN snap s ON s.company_id = e.company_id AND s.store_id = e.store_id
      JOIN employees em ON em.company_id = e.company_id AND em.employee_id = e.employee_id
      GROUP BY 1, 2, 3, 4, 5, 6, 7)
SELECT g.company_id, g.am, g.rm, g.dm, g.sm, g.store_id, g.store_name,
       CAST(round(g.minutes / 60.0, 2) AS DECIMAL(10,2)) AS netcamerahours,
       CAST(md.d AS BIGINT) AS monitordays, CAST(coalesce(od.t, 0) AS BIGINT) AS totaldays
FROM g LEFT JOIN md ON md.company_id = g.company_id AND md.store_id = g.store_id
LEFT JOIN od ON od.company_id = g.company_id AND od.store_id = g.store_id"""


def _rollup_sql(levels: list[str], prefix: str, fan_out: bool, hours_name: str) -> str:
    lv = ", ".join(levels)
    d_lv = ", ".join(f"d.{c}" for c in levels)
    r = "greatest(1, coalesce(mr.r, 0))" if fan_out else "1"
    return f"""WITH {_PARAMS}, {_SNAP}, {_QP},
dd AS (SELECT DISTINCT company_id, {lv}, store_id FROM snap),
m AS (SELECT q.company_id, q.store_id, q.monitoringfordate, sum(q.minutes) AS minutes
      FROM qp q JOIN dd ON dd.company_id = q.company_id AND dd.store_id = q.store_id GROUP BY 1, 2, 3),
mr AS (SELECT company_id, store_id, count(*) AS r, sum(coalesce(minutes, 0)) AS minutes FROM m GROUP BY 1, 2),
md AS (SELECT company_id, store_id, count(DISTINCT monitoringfordate) AS d FROM qp q
       WHERE EXISTS (SELECT 1 FROM snap s WHERE s.company_id = q.company_id AND s.store_id = q.store_id) GROUP BY 1, 2),
{_OPEN},
o AS (SELECT company_id, store_id, count(DISTINCT processdate) AS o FROM cal GROUP BY 1, 2),
g AS (SELECT d.company_id, {d_lv},
             sum(coalesce(mr.minutes, 0)) AS minutes,
             sum(coalesce(md.d, 0) * {r}) AS days,
             sum(coalesce(o.o, 0) * {r}) AS open
      FROM dd d
      LEFT JOIN mr ON mr.company_id = d.company_id AND mr.store_id = d.store_id
      LEFT JOIN md ON md.company_id = d.company_id AND md.store_id = d.store_id
      LEFT JOIN o ON o.company_id = d.company_id AND o.store_id = d.store_id
      GROUP BY ALL)
SELECT company_id, {lv},
       CAST(round(minutes / 60.0, 2) AS DECIMAL(10,2)) AS {hours_name},
       CAST(days AS BIGINT) AS {prefix}monitordays,
       CAST(open AS BIGINT) AS {prefix}totalopendays,
       CAST(CASE WHEN open > 0 THEN ((20000 * days + open) // (2 * open)) / 100.0 ELSE 0 END AS DECIMAL(10,2))
         AS {prefix}monitoredpercent
FROM g"""


DISTRICT_HOURS_REPORT_SQL = _rollup_sql(["am", "rm", "dm"], "district", True, "districttotalhours")
REGION_HOURS_REPORT_SQL = _rollup_sql(["am", "rm"], "regional", True, "regionaltotalhours")
DISTRICT_HOURS_STORE_GRAIN_SQL = _rollup_sql(["am", "rm", "dm"], "district", False, "districttotalhours")
REGION_HOURS_STORE_GRAIN_SQL = _rollup_sql(["am", "rm"], "regional", False, "regionaltotalhours")

# Every punch as its single minutes, which are then counted.
DOUBLE_COUNTED_HOURS_SQL = f"""WITH {_PARAMS},
w AS (SELECT company_id, employee_id, date_trunc('minute', punchintime) AS a, date_trunc('minute', punchouttime) AS b
      FROM punches, p WHERE CAST(punchintime AS DATE) BETWEEN p.s AND p.e),
m AS (SELECT company_id, employee_id, unnest(range(a, b, INTERVAL 1 MINUTE)) AS minute FROM w WHERE b > a),
n AS (SELECT company_id, employee_id, minute, count(*) AS times FROM m GROUP BY 1, 2, 3)
SELECT company_id, employee_id, CAST(sum(times) AS BIGINT) AS minutes, count(*) AS covered_minutes,
       CAST(sum(times) - count(*) AS BIGINT) AS double_minutes, min(minute) FILTER (times > 1) AS first_overlap
FROM n GROUP BY 1, 2 HAVING max(times) > 1"""

UNMONITORED_DAYS_SQL = f"""WITH {_PARAMS},
o AS (SELECT DISTINCT company_id, store_id, CAST(processdate AS DATE) AS d FROM store_calendar, p
      WHERE isclosed = 0 AND CAST(processdate AS DATE) BETWEEN p.s AND p.e),
seen AS (SELECT o.*, EXISTS (SELECT 1 FROM store_monitoring m JOIN punches USING (company_id, storemonitoringid)
                          WHERE m.company_id = o.company_id AND m.store_id = o.store_id AND m.monitoringfordate = o.d) AS seen FROM o),
g AS (SELECT *, row_number() OVER (PARTITION BY company_id, store_id ORDER BY d)
              - row_number() OVER (PARTITION BY company_id, store_id, seen ORDER BY d) AS grp FROM seen)
SELECT company_id, store_id, min(d) AS first_day, max(d) AS last_day, count(*) AS open_days
FROM g WHERE NOT seen GROUP BY company_id, store_id, grp"""
