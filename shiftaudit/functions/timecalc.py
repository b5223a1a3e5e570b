"""Report periods and worked-minute arithmetic.

Worked minutes count minute *boundaries* crossed between punch-in and
punch-out (08:00:59 -> 08:01:00 is one minute, 08:00:00 -> 08:00:59 is zero),
computed on wall-clock times without any zone conversion.

A report period is resolved on the driver before planning: missing bounds
default to the first day of the current month and today.  Periods are
expressed as *taggers* that filter a fact table to the period; for many
months at once (backfill) they also add a ``period`` key column that joins
and groupings carry.  A single period adds no column, so it adds no key to
any shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MINUTE_MICROS = 60_000_000


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no zone conversion)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def minute_index(ts: Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a wall-clock timestamp, floored."""
    epoch = ntz(dt.datetime(1970, 1, 1))
    micros = F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
    return ((micros - F.pmod(micros, F.lit(_MINUTE_MICROS))) / F.lit(_MINUTE_MICROS)).cast("bigint")


def minute_time(index: Column) -> Column:
    """The wall-clock time at which a minute of ``minute_index`` begins."""
    return ntz(dt.datetime(1970, 1, 1)) + F.make_dt_interval(mins=index.cast("int"))


def punch_minutes_col(punch_in: Column, punch_out: Column) -> Column:
    """Minute boundaries between punch-in and punch-out; null when out is null.

    Negative spans (out before in) and spans over 24 hours pass through.
    """
    return minute_index(punch_out) - minute_index(punch_in)


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month_start(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return next_month_start(day) - dt.timedelta(days=1)


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    text = str(value).strip()
    for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a date: {value!r} (expected YYYY-MM-DD or MM/DD/YYYY)")


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class Period:
    """One inclusive report period; the store snapshot is the month of ``end``."""

    start: dt.date
    end: dt.date

    # A single period needs no key column: every row belongs to it.
    keys = ()

    @property
    def snapshot_from(self) -> dt.date:
        return month_start(self.end)

    @property
    def snapshot_until(self) -> dt.date:
        return next_month_start(self.end)

    # Taggers: filter to the period and add the ``period`` key column.
    def tag_punches(self, df: DataFrame, ts: str = "punchintime") -> DataFrame:
        lo = dt.datetime.combine(self.start, dt.time())
        hi = dt.datetime.combine(self.end + dt.timedelta(days=1), dt.time())
        return df.where((F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi)))

    def tag_hierarchy(self, df: DataFrame) -> DataFrame:
        return df.where((F.col("file_date") >= F.lit(self.snapshot_from)) & (F.col("file_date") < F.lit(self.snapshot_until)))

    def tag_calendar(self, df: DataFrame) -> DataFrame:
        # Full-timestamp comparison: a row on the end date carrying a time of day is outside.
        lo = dt.datetime.combine(self.start, dt.time())
        hi = dt.datetime.combine(self.end, dt.time())
        return df.where((F.col("processdate") >= ntz(lo)) & (F.col("processdate") <= ntz(hi)))


@dataclass(frozen=True)
class MonthlyPeriods:
    """Every listed month as its own period (first to last day), for backfills."""

    months: tuple[dt.date, ...]

    keys = ("period",)

    def _in_months(self, month_col: Column) -> Column:
        return month_col.isin([F.lit(m) for m in self.months])

    def tag_punches(self, df: DataFrame, ts: str = "punchintime") -> DataFrame:
        lo = dt.datetime.combine(min(self.months), dt.time())
        hi = dt.datetime.combine(next_month_start(max(self.months)), dt.time())
        month = F.trunc(F.to_date(F.col(ts)), "MM")
        return df.where((F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi))) \
                 .withColumn("period", month).where(self._in_months(F.col("period")))

    def tag_hierarchy(self, df: DataFrame) -> DataFrame:
        return df.where((F.col("file_date") >= F.lit(min(self.months))) & (F.col("file_date") < F.lit(next_month_start(max(self.months))))) \
                 .withColumn("period", F.trunc("file_date", "MM")).where(self._in_months(F.col("period")))

    def tag_calendar(self, df: DataFrame) -> DataFrame:
        lo = dt.datetime.combine(min(self.months), dt.time())
        hi = dt.datetime.combine(month_end(max(self.months)), dt.time())
        day = F.to_date("processdate")
        on_last_day_with_time = (day == F.last_day(day)) & (F.col("processdate") != day.cast("timestamp_ntz"))
        return df.where((F.col("processdate") >= ntz(lo)) & (F.col("processdate") <= ntz(hi))) \
                 .withColumn("period", F.trunc(day, "MM")) \
                 .where(self._in_months(F.col("period")) & ~on_last_day_with_time)


def resolve_period(start=None, end=None, today: dt.date | None = None) -> Period:
    """Resolve missing bounds: first day of the current month, and today."""
    today = today or today_utc()
    start_d = _as_date(start) or month_start(today)
    end_d = _as_date(end) or today
    return Period(start_d, end_d)
