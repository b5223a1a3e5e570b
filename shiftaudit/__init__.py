"""Workforce-hours audit jobs on Spark.

Computes camera hours, monitored days and open days per employee, store,
district and region for every tenant in one job; builds the tenant registry;
extracts report rows from captured HTML pages; reconciles database exports
with portal exports; and assembles chunked transfers and client status from
event streams.  Every job is a DataFrame plan keyed by tenant.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
