"""Reconciliation jobs over the export files: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.operators import exports as X
from shiftaudit.operators import reconcile as C
from shiftaudit.operators.registry import client_names
from shiftaudit.plans.exports import ExportInputs
from shiftaudit.plans.logs import log_client_matches
from shiftaudit.session import materialize
from shiftaudit.sources import export_docs as D
from shiftaudit.sources.tables import table_path


class ReconcileInputs:
    """Resolved file pairs and their normalised records."""

    def __init__(self, spark: SparkSession, base_dir: str):
        x = ExportInputs(spark, base_dir)
        self.x = x
        self.rows = D.export_rows(x.parsed)
        self.db_files = x.db_exports()
        self.portal_files = x.latest_portal()
        self.pairs = self.db_files.select("run_id", "companyid").join(
            self.portal_files.select("run_id", "companyid"), ["run_id", "companyid"])

    @cached_property
    def records(self) -> DataFrame:
        """Normalised records, written once as the noise filter, dedup, comparison and stats all start from them."""
        return materialize(C.normalized_records(self.rows, self.db_files, self.portal_files))

    def database_records(self) -> DataFrame:
        """The database side alone, without reading a portal row."""
        return materialize(C.normalized_records(self.rows, self.db_files, self.portal_files, portal_side=False))

    def reconciled(self):
        return C.reconcile(self.records)


def parse_numbers(spark, base_dir) -> DataFrame:
    """Numeric members of export rows parsed the lenient way."""
    return C.parsed_numbers(D.export_rows(ExportInputs(spark, base_dir).parsed))


def normalized_records(spark, base_dir) -> DataFrame:
    """Canonical records of each client's resolved database and newest portal export."""
    return ReconcileInputs(spark, base_dir).records


def noise_rows(spark, base_dir) -> DataFrame:
    """Records dropped as totals, headers or rows without a user."""
    return C.noise_rows(ReconcileInputs(spark, base_dir).records)


def reconcile_filter_accounting(spark, base_dir) -> DataFrame:
    """Rows before and after the noise filter per client, run and side."""
    return C.filter_accounting(ReconcileInputs(spark, base_dir).records)


def duplicate_keys(spark, base_dir) -> DataFrame:
    """Matching keys occurring more than once on one side after filtering."""
    return C.duplicate_keys(C.kept_records(ReconcileInputs(spark, base_dir).records))


def dedup_first(spark, base_dir) -> DataFrame:
    """First record per matching key on each side."""
    return C.dedup_first(C.kept_records(ReconcileInputs(spark, base_dir).records))


def reconcile_exports(spark, base_dir) -> DataFrame:
    """Differences between each client's database and newest portal export."""
    _, _, diffs = ReconcileInputs(spark, base_dir).reconciled()
    return diffs


def reconcile_stats(spark, base_dir) -> DataFrame:
    """Record and difference counts per reconciled client and run."""
    r = ReconcileInputs(spark, base_dir)
    kept, _, diffs = r.reconciled()
    return C.reconcile_stats(r.pairs, kept, diffs)


def reconcile_db_only(spark, base_dir) -> DataFrame:
    """Database records without a portal counterpart."""
    _, first, _ = ReconcileInputs(spark, base_dir).reconciled()
    return C.one_sided(first, "db", "portal")


def reconcile_portal_only(spark, base_dir) -> DataFrame:
    """Portal records without a database counterpart."""
    _, first, _ = ReconcileInputs(spark, base_dir).reconciled()
    return C.one_sided(first, "portal", "db")


def audit_verdict(spark, base_dir) -> DataFrame:
    """Whether each client passed each audit run, failed it or was skipped, and why."""
    r = ReconcileInputs(spark, base_dir)
    kept, _, diffs = r.reconciled()
    unreadable = r.x.parsed.where(~F.col("doc.valid"))
    return C.audit_verdicts(log_client_matches(spark, base_dir), r.db_files, r.portal_files, unreadable,
                            C.reconcile_stats(r.pairs, kept, diffs))


def discrepancy_history(spark, base_dir) -> DataFrame:
    """How long each difference between database and portal has lasted over a client's audit runs."""
    r = ReconcileInputs(spark, base_dir)
    _, _, diffs = r.reconciled()
    return C.discrepancy_history(r.portal_files, r.pairs, diffs)


def write_reconciliation(spark: SparkSession, base_dir: str, out_dir: str, run_ts_ms: int) -> None:
    """Write database rows, portal rows and differences per run and client, and run records.

    Outputs are appended under ``run_ts=<run_ts_ms>`` partitions so earlier
    runs are never overwritten.  One record per reconciled client carries the
    counts; ``run_history(spark, out_dir)`` reads them back.
    """
    r = ReconcileInputs(spark, base_dir)
    kept, first, diffs = r.reconciled()
    stamp = F.lit(run_ts_ms).cast("bigint").alias("run_ts")
    parts = ["run_ts", "run_id", "companyid"]
    first.where(F.col("side") == "db").select(stamp, "*").write.mode("append").partitionBy(*parts).parquet(f"{out_dir}/db_rows")
    first.where(F.col("side") == "portal").select(stamp, "*").write.mode("append").partitionBy(*parts).parquet(f"{out_dir}/portal_rows")
    diffs.select(stamp, "*").write.mode("append").partitionBy(*parts).parquet(f"{out_dir}/differences")
    stats = C.reconcile_stats(r.pairs, kept, diffs)
    X.run_records(stats, client_names(r.x.hub_companies), run_ts_ms).write.mode("append").parquet(table_path(out_dir, "export_files"))
