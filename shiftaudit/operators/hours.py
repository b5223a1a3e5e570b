"""Worked and monitored hours per employee, store, district, region and area manager.

All four reports share three inputs computed once per plan:

* the store snapshot - distinct hierarchy rows of the snapshot month;
* the qualifying punches - punches whose punch-in date lies in the period,
  joined to their monitoring record and restricted to snapshot stores;
* the open calendar - open calendar rows of snapshot stores in the period.

The reports keep the multiplicities of the published report on purpose: a store
with n hierarchy versions in the month carries n times its minutes, and the
district/region rollups multiply each store's day counts by its number of
monitored-day rows (``r``).  Instead of materialising those fan-outs, the
plans aggregate facts once per store and apply the multiplicities as factors,
which keeps every shuffle at store or employee grain.

Every function works for one period or for many months at once: the
``periods`` argument tags facts with a ``period`` key that is part of every
join and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftaudit.functions.timecalc import minute_index, minute_time, punch_minutes_col

SNAPSHOT_COLS = ["company_id", "am", "rm", "dm", "sm", "store_id", "store_name"]


def store_key(periods) -> list[str]:
    """Store identity within the period keys: (period?, company_id, store_id)."""
    return [*periods.keys, "company_id", "store_id"]


# ---------------------------------------------------------------- rounding

def hours_from_minutes(minutes: Column) -> Column:
    """minutes / 60 as DECIMAL(10,2), rounded half away from zero (exact); null where it has more digits.

    One impossible punch must not end the report of every tenant.
    """
    return (minutes.cast("decimal(38,0)") / F.lit(60)).try_cast("decimal(10,2)")


def percent_2dp(numerator: Column, denominator: Column) -> Column:
    """numerator*100/denominator rounded half up to 2 decimals, 0 when denominator is 0.

    Integer arithmetic keeps ties exact: floor((20000*a + b) / (2*b)) / 100.
    """
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    hundredths = F.floor((a * F.lit(20000) + b) / (b * F.lit(2)))
    return F.when(denominator > 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(10,2)")) \
            .otherwise(F.lit(0).cast("decimal(10,2)"))


# ---------------------------------------------------------------- shared inputs

def punch_minutes(punches: DataFrame) -> DataFrame:
    """Every punch row with its worked minutes (minute boundaries crossed)."""
    return punches.withColumn("minutes", punch_minutes_col(F.col("punchintime"), F.col("punchouttime")))


def store_snapshot(hierarchy: DataFrame, periods) -> DataFrame:
    """Distinct seven-column hierarchy versions of the snapshot month, per period."""
    return periods.tag_hierarchy(hierarchy).select(*periods.keys, *SNAPSHOT_COLS).distinct()


def store_factors(snapshot: DataFrame, periods) -> DataFrame:
    """Per snapshot store: number of versions, of distinct (am,rm,dm) and of distinct (am,rm).

    These are the multiplicities the published report applies through its joins.
    Versions per store are few, so collecting them per key is bounded.
    """
    return snapshot.groupBy(*store_key(periods)).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.size(F.collect_set(F.struct("am", "rm", "dm"))).cast("bigint").alias("n_district"),
        F.size(F.collect_set(F.struct("am", "rm"))).cast("bigint").alias("n_region"),
    )


def qualifying_punches(punches: DataFrame, monitoring: DataFrame, factors: DataFrame, periods) -> DataFrame:
    """Punches of the period joined to monitoring and to snapshot stores (with factors)."""
    p = periods.tag_punches(
        punches.select("company_id", "storemonitoringid", "employee_id", "punchintime", "punchouttime")
    ).select(
        *periods.keys, "company_id", "storemonitoringid", "employee_id",
        punch_minutes_col(F.col("punchintime"), F.col("punchouttime")).alias("minutes"),
    )
    m = monitoring.select("company_id", "storemonitoringid", "monitoringfordate", "store_id")
    return p.join(m, ["company_id", "storemonitoringid"]).join(factors, store_key(periods))


def store_day_raw(qp: DataFrame, key: list[str]) -> DataFrame:
    """Raw minutes per (store, monitoring date); a null date is its own row."""
    return qp.groupBy(*key, "monitoringfordate").agg(F.sum("minutes").alias("raw_minutes"))


def store_stats(day_raw: DataFrame, key: list[str]) -> DataFrame:
    """Per store: monitored days d (distinct non-null dates), day rows r, raw minute total."""
    return day_raw.groupBy(*key).agg(
        F.count("monitoringfordate").alias("monitor_days"),
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("raw_minutes").alias("raw_minutes"),
    )


def open_calendar(calendar: DataFrame, factors: DataFrame, periods) -> DataFrame:
    """Open calendar rows (isclosed = 0) of snapshot stores, counted per store and timestamp."""
    cal = periods.tag_calendar(
        calendar.where(F.col("isclosed") == 0).select("company_id", "store_id", "processdate")
    )
    key = store_key(periods)
    per_day = cal.groupBy(*key, "processdate").agg(F.count(F.lit(1)).alias("rows"))
    return per_day.join(factors.select(*key, "n_versions"), key)


def open_days(open_cal: DataFrame, key: list[str]) -> DataFrame:
    """Per store: distinct open timestamps and raw open rows x versions."""
    return open_cal.groupBy(*key, "n_versions").agg(
        F.count(F.lit(1)).alias("open_days"),
        F.sum("rows").alias("open_rows"),
    ).select(*key, "open_days", (F.col("open_rows") * F.col("n_versions")).alias("total_days"))


class HoursInputs:
    """The shared inputs of the four reports for one set of periods."""

    def __init__(self, hierarchy, monitoring, punches, calendar, periods):
        self.periods = periods
        self.pk = list(periods.keys)
        self.key = store_key(periods)
        self.snapshot = store_snapshot(hierarchy, periods)
        self.factors = store_factors(self.snapshot, periods)
        self.qp = qualifying_punches(punches, monitoring, self.factors, periods)
        self.day_raw = store_day_raw(self.qp, self.key)
        self.stats = store_stats(self.day_raw, self.key)
        self.open = open_days(open_calendar(calendar, self.factors, periods), self.key)

    # Component results -----------------------------------------------------

    def employee_store_day_minutes(self) -> DataFrame:
        grouped = self.qp.groupBy(*self.key, "storemonitoringid", "monitoringfordate", "employee_id", "n_versions") \
                         .agg(F.sum("minutes").alias("raw"))
        return grouped.select(*self.pk, "company_id", "storemonitoringid", "monitoringfordate", "store_id",
                              "employee_id", (F.col("raw") * F.col("n_versions")).alias("minutes"))

    def store_day_minutes(self, grain: str = "district") -> DataFrame:
        factor = "n_district" if grain == "district" else "n_region"
        return self.day_raw.join(self.factors.select(*self.key, factor), self.key) \
                   .select(*self.pk, "company_id", "monitoringfordate", "store_id",
                           (F.col("raw_minutes") * F.col(factor)).alias("minutes"))

    def store_monitor_days(self) -> DataFrame:
        return self.stats.select(*self.key, "monitor_days")

    def store_open_days_distinct(self) -> DataFrame:
        return self.open.select(*self.key, "open_days")

    def store_open_days_raw(self) -> DataFrame:
        return self.factors.select(*self.key).join(self.open.select(*self.key, "total_days"), self.key, "left") \
                   .select(*self.key, F.coalesce("total_days", F.lit(0)).cast("bigint").alias("total_days"))

    # Reports -----------------------------------------------------------------

    def _employee_store_minutes(self) -> DataFrame:
        """Minutes per (store, employee), already multiplied by the store's versions."""
        return self.qp.groupBy(*self.key, "employee_id", "n_versions").agg(F.sum("minutes").alias("raw")) \
                   .select(*self.key, "employee_id", (F.col("raw") * F.col("n_versions")).alias("minutes"))

    def _day_columns(self, df: DataFrame) -> DataFrame:
        days = self.stats.select(*self.key, F.col("monitor_days").alias("monitordays"))
        total = self.store_open_days_raw().withColumnRenamed("total_days", "totaldays")
        return df.join(days, self.key, "left").join(total, self.key, "left")

    def employee_hours(self, employees: DataFrame, with_minutes: bool = False) -> DataFrame:
        emp = employees.select("company_id", "employee_id", F.col("username").alias("employeename"))
        rows = self._employee_store_minutes().join(self.snapshot, self.key).join(emp, ["company_id", "employee_id"])
        keys = [*self.pk, *SNAPSHOT_COLS, "employee_id", "employeename"]
        grouped = rows.groupBy(*keys).agg(F.sum("minutes").alias("minutes"))
        out = self._day_columns(grouped)
        return out.select(*keys, hours_from_minutes(F.col("minutes")).alias("netcamerahours"),
                          F.col("monitordays").cast("bigint"), F.coalesce("totaldays", F.lit(0)).cast("bigint").alias("totaldays"),
                          *["minutes"] * with_minutes)

    def store_hours(self, employees: DataFrame) -> DataFrame:
        # Inner join to employees: unknown employees drop, repeated ids count k times.
        emp_rows = employees.groupBy("company_id", "employee_id").agg(F.count(F.lit(1)).alias("k"))
        per_store = self._employee_store_minutes().join(emp_rows, ["company_id", "employee_id"]) \
                        .groupBy(*self.key).agg(F.sum(F.col("minutes") * F.col("k")).alias("minutes"))
        rows = per_store.join(self.snapshot, self.key)
        out = self._day_columns(rows)
        return out.select(*self.pk, *SNAPSHOT_COLS, hours_from_minutes(F.col("minutes")).alias("netcamerahours"),
                          F.col("monitordays").cast("bigint"), F.coalesce("totaldays", F.lit(0)).cast("bigint").alias("totaldays"))

    def _rollup(self, hierarchy_levels: list[str], factor: Column, fan_out: bool) -> DataFrame:
        d_rows = self.snapshot.select(*self.pk, "company_id", *hierarchy_levels, "store_id").distinct()
        stats = self.stats.join(self.factors.select(*self.key, "n_district", "n_region"), self.key)
        rows = d_rows.join(stats, self.key, "left").join(self.store_open_days_distinct(), self.key, "left")
        r = F.coalesce(F.col("day_rows"), F.lit(1)) if fan_out else F.lit(1)
        d = F.coalesce(F.col("monitor_days"), F.lit(0))
        o = F.coalesce(F.col("open_days"), F.lit(0))
        minutes = F.coalesce(F.col("raw_minutes"), F.lit(0)) * F.coalesce(factor, F.lit(0))
        return rows.groupBy(*self.pk, "company_id", *hierarchy_levels).agg(
            F.sum(minutes).alias("minutes"), F.sum(d * r).alias("days"), F.sum(o * r).alias("open"),
        )

    def district_hours(self, fan_out: bool = True) -> DataFrame:
        g = self._rollup(["am", "rm", "dm"], F.col("n_district"), fan_out)
        return g.select(*self.pk, "company_id", "am", "rm", "dm",
                        hours_from_minutes(F.col("minutes")).alias("districttotalhours"),
                        F.col("days").cast("bigint").alias("districtmonitordays"),
                        F.col("open").cast("bigint").alias("districttotalopendays"),
                        percent_2dp(F.col("days"), F.col("open")).alias("districtmonitoredpercent"))

    def region_hours(self, fan_out: bool = True) -> DataFrame:
        g = self._rollup(["am", "rm"], F.col("n_region"), fan_out)
        return g.select(*self.pk, "company_id", "am", "rm",
                        hours_from_minutes(F.col("minutes")).alias("regionaltotalhours"),
                        F.col("days").cast("bigint").alias("regionalmonitordays"),
                        F.col("open").cast("bigint").alias("regionaltotalopendays"),
                        percent_2dp(F.col("days"), F.col("open")).alias("regionalmonitoredpercent"))

    def manager_hours(self) -> DataFrame:
        """Per area manager; every store's hours and days count once."""
        g = self._rollup(["am"], F.lit(1), fan_out=False)
        return g.select(*self.pk, "company_id", "am",
                        hours_from_minutes(F.col("minutes")).alias("managertotalhours"),
                        F.col("days").cast("bigint").alias("managermonitordays"),
                        F.col("open").cast("bigint").alias("managertotalopendays"),
                        percent_2dp(F.col("days"), F.col("open")).alias("managermonitoredpercent"))


def hierarchy_changes(snapshot: DataFrame, periods) -> DataFrame:
    """Stores with two or more hierarchy versions in the month (hours get multiplied)."""
    return snapshot.groupBy(*store_key(periods)).agg(
        F.count(F.lit(1)).alias("versions"),
        F.size(F.collect_set(F.struct("dm"))).cast("bigint").alias("distinct_dm"),
        F.size(F.collect_set(F.struct("sm"))).cast("bigint").alias("distinct_sm"),
    ).where(F.col("versions") >= 2)


def tenant_punch_counts(punches: DataFrame, hub_companies: DataFrame) -> DataFrame:
    """Punch rows per hub tenant, zero when it has none (the registry's data gate)."""
    counts = punches.groupBy("company_id").agg(F.count(F.lit(1)).alias("punch_rows"))
    tenants = hub_companies.select("companyid").distinct()
    return tenants.join(counts, tenants.companyid == counts.company_id, "left") \
                  .select("companyid", F.coalesce("punch_rows", F.lit(0)).cast("bigint").alias("punch_rows"))


def hours_accounting(punches: DataFrame, monitoring: DataFrame, factors: DataFrame, employees: DataFrame, periods) -> DataFrame:
    """What became of every punch of the period in the employee hours report, per tenant.

    Punches are counted per monitoring record and employee first, so the joins
    see one row for each of those.
    """
    ids = ["company_id", "storemonitoringid", "employee_id"]
    minutes = punch_minutes_col(F.col("punchintime"), F.col("punchouttime"))
    groups = periods.tag_punches(punches.select(*ids, "punchintime", "punchouttime")) \
        .groupBy(*periods.keys, *ids, F.col("punchouttime").isNull().alias("still_in")) \
        .agg(F.count("*").alias("punches"), F.sum(minutes).alias("minutes"))
    known = employees.groupBy("company_id", "employee_id").agg(F.count("*").alias("k"))
    rows = groups.join(monitoring.select("company_id", "storemonitoringid", "store_id", F.lit(True).alias("monitored")),
                       ["company_id", "storemonitoringid"], "left") \
        .join(factors.select(*store_key(periods), F.col("n_versions").alias("n")), store_key(periods), "left") \
        .join(known, ["company_id", "employee_id"], "left")
    outcome = F.when(F.col("monitored").isNull(), "no monitoring record").when(F.col("n").isNull(), "store not in hierarchy") \
               .when(F.col("k").isNull(), "unknown employee").when(F.col("still_in"), "no punch-out") \
               .when(F.col("n") * F.col("k") > 1, "multiplied").otherwise("counted")
    reported = F.when(outcome.isin("multiplied", "counted"), F.col("minutes") * F.col("n") * F.col("n") * F.col("k")).otherwise(0)
    return rows.groupBy(*periods.keys, "company_id", outcome.alias("outcome")).agg(
        F.sum("punches").alias("punches"), F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum(reported).cast("bigint").alias("report_minutes"))


def double_counted_hours(punches: DataFrame, period) -> DataFrame:
    """Employees with a minute that two or more punches cover, and how many minutes are counted again.

    Punches are first merged by the minute they start in, so that an id shared
    by very many punches has no more rows to put in order than the period has
    minutes.
    """
    employee = ["company_id", "employee_id"]
    begin, end = minute_index(F.col("punchintime")), minute_index(F.col("punchouttime"))
    starts = period.tag_punches(punches.select(*employee, "punchintime", "punchouttime")) \
        .select(*employee, begin.alias("begin"), end.alias("end")).where("end > begin") \
        .groupBy(*employee, "begin").agg(F.count("*").alias("punches"), F.sum(F.col("end") - F.col("begin")).alias("minutes"), F.max("end").alias("end"))
    earlier = Window.partitionBy(*employee).orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    rows = starts.withColumn("covered_to", F.coalesce(F.max("end").over(earlier), F.col("begin")))
    again = (F.col("punches") > 1) | (F.col("covered_to") > F.col("begin"))
    return rows.groupBy(*employee).agg(
        F.sum("minutes").alias("minutes"),
        F.sum(F.greatest(F.col("end") - F.greatest("begin", "covered_to"), F.lit(0))).alias("covered_minutes"),
        F.min(F.when(again, F.col("begin"))).alias("first")) \
        .where(F.col("first").isNotNull()) \
        .select(*employee, "minutes", "covered_minutes", (F.col("minutes") - F.col("covered_minutes")).alias("double_minutes"),
                minute_time(F.col("first")).alias("first_overlap"))


def unmonitored_days(calendar: DataFrame, monitoring: DataFrame, punches: DataFrame, period) -> DataFrame:
    """Stretches of successive open days of a store, none of them monitored.

    A day is monitored if a monitoring record for it has a punch.  Closed days
    and days without a calendar row don't interrupt a stretch.
    """
    in_period = lambda day: F.col(day).between(F.lit(period.start), F.lit(period.end))
    day = ["company_id", "store_id", "day"]
    open_days = calendar.where("isclosed = 0").select("company_id", "store_id", F.to_date("processdate").alias("day")).where(in_period("day")).distinct()
    # Distinct first: a monitoring record with very many punches is one row by the time of the join.
    used = punches.select("company_id", "storemonitoringid").distinct()
    monitored = monitoring.where(in_period("monitoringfordate")).join(used, ["company_id", "storemonitoringid"], "left_semi") \
        .select("company_id", "store_id", F.col("monitoringfordate").alias("day"), F.lit(1).alias("monitored")).distinct()
    # Open days between the same two monitored days have the same number of monitored days before them.
    so_far = Window.partitionBy("company_id", "store_id").orderBy("day")
    rows = open_days.join(monitored, day, "left").withColumn("stretch", F.count("monitored").over(so_far))
    return rows.where("monitored IS NULL").groupBy("company_id", "store_id", "stretch") \
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("open_days")).drop("stretch")
