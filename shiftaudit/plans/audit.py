"""Cross-source audit jobs: exports and report vs captured pages, document renders, the full audit.

Each job takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.operators import reconcile as C
from shiftaudit.operators import rendering as RD
from shiftaudit.plans import hours
from shiftaudit.plans.html import extraction
from shiftaudit.plans.reconcile import ReconcileInputs
from shiftaudit.plans.registry import RegistryInputs
from shiftaudit.plans.transfers import TransferInputs
from shiftaudit.session import materialize
from shiftaudit.sources.tables import Tables

log = logging.getLogger(__name__)


def db_export_envelopes(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """One database export document per tenant with its employee report rows."""
    report = hours.employee_hours_report(spark, base_dir, start_date, end_date)
    return RD.envelopes(report, Tables(spark, base_dir).hub_companies)


def report_html_render(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Each tenant's employee report as an HTML document."""
    return RD.render_html(db_export_envelopes(spark, base_dir, start_date, end_date))


def column_width_profile(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """Display width of each exported column per tenant."""
    return RD.width_profile(hours.employee_hours_report(spark, base_dir, start_date, end_date))


def _newest_pages(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """The newest captured page per run and tenant, chosen before any page is parsed."""
    pages = Tables(spark, base_dir).report_pages
    if run_id is not None:
        pages = pages.where(F.col("run_id") == run_id)
    return pages.join(C.newest_pages(pages).select("page_id"), "page_id", "left_semi")


def page_vs_export_reconcile(spark, base_dir) -> DataFrame:
    """Database export vs the rows extracted from the same run's captured page."""
    db = ReconcileInputs(spark, base_dir).database_records()
    pages = _newest_pages(spark, base_dir)
    portal = materialize(C.page_records(extraction(spark, base_dir, pages).extracted(), pages))
    _, _, diffs = C.reconcile_two(db, portal)
    return diffs


class ReportAudit:
    """The employee report beside the newest captured page of each run and tenant.

    A tenant whose report or page can't be processed is listed in ``failures``
    with the step and the error, and doesn't keep the others from finishing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, start_date=None, end_date=None, run_id: int | None = None):
        self.spark, self.base_dir = spark, base_dir
        self.report, without_report = hours.checked_employee_hours(spark, base_dir, start_date, end_date)
        self.pages = _newest_pages(spark, base_dir, run_id)
        self.x = extraction(spark, base_dir, self.pages)
        portal = materialize(C.page_records(self.x.extracted(), self.pages))
        db = materialize(C.report_records(self.report, portal.select(*C.KEYS)))
        self.pairs, self.kept, self.diffs = C.reconcile_two(db, portal)
        tenants = self.pages.select("page_id", "run_id", F.col("company_id").alias("companyid"))
        unreadable = self.x.unreadable.join(tenants, "page_id").select(*C.KEYS, F.lit("page").alias("step"), "error")
        self.failures = unreadable.unionByName(without_report.select(F.lit(None).cast("bigint").alias("run_id"), "companyid", F.lit("report").alias("step"), "error"))

    def stats(self) -> DataFrame:
        return C.reconcile_stats(self.pairs, self.kept, self.diffs)

    def transfers(self) -> DataFrame:
        """Per run and tenant, what became of the page's rows on their way: ``complete`` or ``rows lost``."""
        checked = TransferInputs(self.spark, self.base_dir).check(self.x)
        # Of several transfers of a page the last one counts.
        last = checked.groupBy("page_id").agg(F.max_by("missing_rows", "finalize_message_id").alias("missing"))
        return last.join(C.newest_pages(self.pages), "page_id").select(*C.KEYS, F.when(F.col("missing") > 0, "rows lost").otherwise("complete").alias("transfer"))

    def outcomes(self, tenants: DataFrame) -> DataFrame:
        """One row per tenant and run that captured its page; a tenant without a page has one row."""
        report_rows = self.report.groupBy(F.col("company_id").alias("companyid")).agg(F.count("*").alias("report_rows"))
        found = self.x.accounting().join(C.newest_pages(self.pages), "page_id").select(*C.KEYS, "found", F.col("extracted").alias("page_rows"))
        failed = lambda step: self.failures.where(F.col("step") == step)
        out = (tenants.select("companyid").distinct().join(found, "companyid", "left").join(report_rows, "companyid", "left")
               .join(self.stats(), C.KEYS, "left").join(self.transfers(), C.KEYS, "left")
               .join(failed("report").select("companyid", F.col("error").alias("report_error")), "companyid", "left")
               .join(failed("page").select(*C.KEYS, F.col("error").alias("page_error")), C.KEYS, "left"))
        error = F.coalesce("report_error", "page_error")
        status = (F.when(error.isNotNull(), "failed").when(F.col("run_id").isNull(), "no captured page").when(~F.col("found"), "no report table on page")
                  .when(F.coalesce("report_rows", F.lit(0)) == 0, "no report rows").when(F.col("differences") == 0, "matched").otherwise("differences"))
        rows = lambda name: F.coalesce(name, F.lit(0)).alias(name)
        return out.select(*C.KEYS, rows("report_rows"), rows("page_rows"), "total_db_records", "total_portal_records", "different", "db_only", "portal_only", "matching",
                          F.when(F.col("run_id").isNotNull(), F.coalesce("transfer", F.lit("not transferred"))).alias("transfer"),
                          status.alias("status"), error.alias("error"))


def report_vs_page_reconcile(spark, base_dir, start_date=None, end_date=None, run_id=None) -> DataFrame:
    """Employee report from the raw tables vs rows extracted from each tenant's captured page."""
    return ReportAudit(spark, base_dir, start_date, end_date, run_id).diffs


def audit_all_tenants(spark, base_dir, start_date=None, end_date=None) -> DataFrame:
    """One status row per registry tenant and run: report rows, page rows, transfer, differences, or the error.

    Every tenant is processed in the same job; one that can't be processed has
    the status ``failed``, and the others finish.
    """
    return ReportAudit(spark, base_dir, start_date, end_date).outcomes(RegistryInputs(spark, base_dir).registry())


def write_audit(spark: SparkSession, base_dir: str, out_dir: str, run_ts_ms: int,
                start_date=None, end_date=None) -> None:
    """Write the per-tenant exports, differences, counts, statuses and failures of one audit run.

    Exports are written per tenant, overwriting only that tenant's previous
    document.  The rest is appended under this run's timestamp, so earlier runs
    stay readable.
    """
    a = ReportAudit(spark, base_dir, start_date, end_date)
    docs = materialize(RD.envelopes(a.report, Tables(spark, base_dir).hub_companies))
    # Dynamic partition overwrite: only the tenants written now replace their previous document.
    docs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("company_id").json(f"{out_dir}/db_exports")
    RD.render_html(docs).select("company_id", "html") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("company_id").text(f"{out_dir}/html")
    stamp = F.lit(run_ts_ms).cast("bigint").alias("run_ts")
    a.diffs.select(stamp, "*").write.mode("append").partitionBy("run_ts", "companyid").parquet(f"{out_dir}/differences")
    status = materialize(a.outcomes(RegistryInputs(spark, base_dir).registry()))
    for name, rows in (("counts", a.stats()), ("failures", a.failures), ("status", status)):
        rows.select(stamp, "*").write.mode("append").partitionBy("run_ts").parquet(f"{out_dir}/{name}")
    for row in status.groupBy("status").count().collect():
        log.info("audit %s: %s = %d", run_ts_ms, row["status"], row["count"])
    for row in a.failures.groupBy("step").count().collect():
        log.warning("audit %s: %d tenants failed at the %s", run_ts_ms, row["count"], row["step"])
