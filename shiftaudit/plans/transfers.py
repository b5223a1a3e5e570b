"""Jobs that follow transferred report rows: each takes ``(spark, base_dir)``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.operators import chunks as CH
from shiftaudit.operators import reconcile as C
from shiftaudit.operators import transfers as TR
from shiftaudit.operators.html_report import PageExtraction
from shiftaudit.plans.exports import ExportInputs
from shiftaudit.plans.html import extraction
from shiftaudit.session import job_folder, materialize
from shiftaudit.sources import export_docs as D
from shiftaudit.sources.tables import PORTAL_ROW, Tables, append_new, table_path

log = logging.getLogger(__name__)


def warn_about(rows: DataFrame, condition: str, message: str) -> None:
    """Log how many of the rows meet a condition that doesn't stop the job."""
    if found := rows.where(condition).count():
        log.warning("%d %s", found, message)


class TransferInputs:
    """Finished transfers, each with the captured page that its rows came from."""

    def __init__(self, spark: SparkSession, base_dir: str):
        tables = Tables(spark, base_dir)
        self.pages = tables.report_pages
        self.sessions = materialize(CH.assemble(tables.chunk_messages))
        self.page_of = materialize(TR.newest_page_before(self.sessions, self.pages))
        self.received = materialize(TR.received_records(self.sessions))

    def check(self, x: PageExtraction) -> DataFrame:
        """Rows lost and added by each transfer, given the extraction of its page."""
        checked = materialize(TR.page_check(self.page_of, materialize(TR.extracted_records(x.extracted())), self.received))
        warn_about(checked, "missing_rows > 0", "transfers lost rows of their page")
        return checked


def transfer_page_check(spark, base_dir) -> DataFrame:
    """Rows lost and added between each captured page and its transfer."""
    t = TransferInputs(spark, base_dir)
    # Only pages that a transfer came from are parsed.
    return t.check(extraction(spark, base_dir, t.pages.join(t.page_of, "page_id", "left_semi")))


def _audited(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t, x, e = TransferInputs(spark, base_dir), extraction(spark, base_dir), ExportInputs(spark, base_dir)
    readable = e.parsed.where(F.col("doc.valid")).select("file_path")
    exports = materialize(e.db_exports().join(readable, "file_path", "left_semi").select(*C.KEYS, "file_path"))
    rows = D.export_rows(e.parsed, ("db",)).select("file_path", "pos", "fields").join(exports, "file_path")
    records = materialize(C.with_key(C.normalise_db_rows(rows, [*C.KEYS, "pos"])))
    return TR.page_outcomes(t.pages, x.accounting(), t.check(x), t.sessions, t.received, records, exports)


def transfer_audit(spark, base_dir) -> DataFrame:
    """How far each captured page came: transferred, complete, and equal to the database export."""
    return _audited(spark, base_dir)[0]


def write_transfer_audit(spark: SparkSession, base_dir: str, out_dir: str, run_ts_ms: int) -> None:
    """Append each page's outcome, and the differences found per run and client, under this run's time."""
    outcomes, diffs = _audited(spark, base_dir)
    stamp = F.lit(run_ts_ms).cast("bigint").alias("run_ts")
    diffs.select(stamp, "*").write.mode("append").partitionBy("run_ts", "run_id", "companyid").parquet(f"{out_dir}/transfer_differences")
    outcomes.select(stamp, "*").write.mode("append").partitionBy("run_ts").parquet(f"{out_dir}/transfer_outcomes")


DOCUMENT = ("clientName string, clientId string, totalRows bigint, headers array<string>, transferMethod string, transferTime string, "
            f"data array<{PORTAL_ROW.simpleString()}>")


def write_transfer_exports(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store each finished transfer once, as a portal export document in the table ``export_files`` of ``out_dir``.

    The HTML table that came with a transfer, if any, is stored beside it in
    ``transfer_tables``.  Stored documents are never changed; a repeated run
    adds only those that are missing.
    """
    messages = Tables(spark, base_dir).chunk_messages
    sessions = materialize(CH.assemble(messages))
    warn_about(sessions, "not complete", "transfers brought fewer or more rows than announced")
    documents = TR.export_documents(sessions)
    append_new(documents, table_path(out_dir, "export_files"), "file_name")
    tables = messages.where("html_table is not null").select(F.col("message_id").alias("finalize_message_id"), "html_table").dropDuplicates(["finalize_message_id"])
    append_new(documents.select("file_name", "finalize_message_id").join(tables, "finalize_message_id"), table_path(out_dir, "transfer_tables"), "file_name")


def stored_transfers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stored transfer documents, read back from their JSON."""
    files = spark.read.parquet(table_path(out_dir, "export_files")).withColumn("doc", F.from_json("body", DOCUMENT))
    return files.select(
        *TR.TRANSFER, "file_name", F.col("doc.clientName").alias("client_name"), F.col("doc.clientId").alias("client_id"), F.col("doc.totalRows").alias("total_rows"),
        F.col("doc.transferMethod").alias("transfer_method"), F.col("doc.transferTime").alias("transfer_time"), "doc.headers", "doc.data")


def transfer_exports(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Store every finished transfer as a portal export document and read the documents back."""
    out_dir = out_dir or job_folder(spark, "transfer-exports")
    write_transfer_exports(spark, base_dir, out_dir)
    return stored_transfers(spark, out_dir)
