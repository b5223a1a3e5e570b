"""Finished transfers beside what was captured and what the database holds.

A transfer is one assembled session of ``shiftaudit.operators.chunks``.  It is
followed in both directions: back to the captured report page that its rows
came from, and on to the comparison with the run's database export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftaudit.operators import reconcile as C

TRANSFER = ["session_id", "finalize_message_id"]


def newest_page_before(sessions: DataFrame, pages: DataFrame) -> DataFrame:
    """``page_id`` of the newest page of each session's client captured by the time it started; null if none.

    Pages and sessions of a client meet day by day, so that a client with most
    of the rows spreads over many tasks; from earlier days only the newest page
    of each is looked at.
    """
    client = F.col("company_id").cast("string")
    pages = pages.select(client.alias("client"), F.col("captured_at").alias("at"), F.struct("captured_at", "page_id").alias("page"))
    asked = sessions.select(F.col("client_id").alias("client"), F.col("started_at").alias("at"), F.struct(*TRANSFER).alias("session"))
    events = pages.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("client").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("client", "day").agg(F.max("page").alias("newest")).withColumn("earlier", F.max("newest").over(before))
    # At the same moment the page comes first.
    by_now = Window.partitionBy("client", "day").orderBy("at", F.col("session").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("today", F.max("page").over(by_now)).where(F.col("session").isNotNull())
    found = found.join(days.select(F.col("client").alias("c"), F.col("day").alias("d"), "earlier"),
                       F.col("client").eqNullSafe(F.col("c")) & (F.col("day") == F.col("d")), "left")
    return found.select("session.*", F.coalesce("today.page_id", "earlier.page_id").alias("page_id"))


def received_records(sessions: DataFrame) -> DataFrame:
    """The rows of each transfer as portal records, in the order received."""
    names = sessions.schema["rows"].dataType.elementType.names
    fields = F.create_map(*[part for n in names for part in (F.lit(n), F.col(f"row.{n}"))])
    rows = sessions.select(*TRANSFER, F.posexplode("rows").alias("pos", "row")).select(*TRANSFER, "pos", fields.alias("fields"))
    return C.with_key(C.normalise_portal_rows(rows, [*TRANSFER, "pos"]).select(*TRANSFER, "pos", *C.RECORD_COLS))


def extracted_records(extracted: DataFrame) -> DataFrame:
    """Rows extracted from captured pages as portal records."""
    rows = extracted.select("page_id", F.col("row_idx").alias("pos"), C.extracted_fields().alias("fields"))
    return C.with_key(C.normalise_portal_rows(rows, ["page_id", "pos"]).select("page_id", "pos", *C.RECORD_COLS))


def page_check(page_of: DataFrame, shown: DataFrame, received: DataFrame) -> DataFrame:
    """Per transfer: rows on the page before it, rows received, and how many were lost and added on the way.

    Rows count by their key, as often as they repeat; order and hours don't
    matter.  ``page_of`` gives each transfer's page; ``shown`` and ``received``
    are the records of pages and transfers.
    """
    keys = lambda records, by: C.kept_records(records).groupBy(*by, "key").agg(F.count("*").alias("n"))
    shown_keys = page_of.join(keys(shown, ["page_id"]), "page_id").select(*TRANSFER, "key", F.col("n").alias("shown"), F.lit(0).alias("came"))
    came = keys(received, TRANSFER).select(*TRANSFER, "key", F.lit(0).alias("shown"), F.col("n").alias("came"))
    per_key = shown_keys.union(came).groupBy(*TRANSFER, "key").agg(F.sum("shown").alias("shown"), F.sum("came").alias("came"))
    more = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    sums = per_key.groupBy(*TRANSFER).agg(F.sum("shown").alias("page_rows"), F.sum("came").alias("received_rows"),
                                          more("shown", "came").alias("missing_rows"), more("came", "shown").alias("extra_rows"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    on_page = lambda name: F.when(F.col("page_id").isNotNull(), count(name)).alias(name)
    return page_of.join(sums, TRANSFER, "left").select(
        *TRANSFER, "page_id", on_page("page_rows"), count("received_rows").alias("received_rows"), on_page("missing_rows"), on_page("extra_rows"))


def page_outcomes(pages: DataFrame, accounting: DataFrame, checked: DataFrame, sessions: DataFrame, received: DataFrame, db_records: DataFrame, db_found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How far each captured page came, and the differences of those that were compared.

    ``db_found`` lists the (run, client) pairs with a readable database export,
    ``db_records`` their records.  Differences carry the page they belong to.
    """
    latest = F.max_by(F.struct(*TRANSFER, "missing_rows"), F.struct("finalized_at", "finalize_message_id")).alias("t")
    moved = checked.where(F.col("page_id").isNotNull()).join(sessions.select(*TRANSFER, "finalized_at"), TRANSFER).groupBy("page_id").agg(latest)
    followed = (pages.select("page_id", "run_id", "company_id").join(accounting.select("page_id", "found"), "page_id").join(moved, "page_id", "left")
                .join(db_found.select("run_id", F.col("companyid").alias("company_id"), F.lit(True).alias("exported")), ["run_id", "company_id"], "left"))
    stopped = (F.when(~F.col("found"), "no report table").when(F.col("t").isNull(), "not transferred")
               .when(F.col("t.missing_rows") > 0, "rows lost").when(F.col("exported").isNull(), "no database export"))
    followed = followed.withColumn("stopped", stopped)
    compared = followed.where(F.col("stopped").isNull()).select("page_id", "run_id", F.col("company_id").alias("companyid"), "t.session_id", "t.finalize_message_id")
    # Both sides are compared per page: it takes the place of the run.
    of_page = lambda df, pos: df.select(F.col("page_id").alias("run_id"), "companyid", F.lit(pos).alias("side"), "pos", *C.RECORD_COLS, "key")
    portal = of_page(received.join(compared.select("page_id", "companyid", *TRANSFER), TRANSFER), "portal")
    db = of_page(db_records.join(compared.select("page_id", "run_id", "companyid"), ["run_id", "companyid"]), "db")
    _, _, diffs = C.reconcile(portal.unionByName(db))
    diffs = diffs.withColumnRenamed("run_id", "page_id").join(compared.select("page_id", "run_id"), "page_id")
    found = diffs.groupBy("page_id").agg(F.count("*").alias("n"))
    differences = F.when(F.col("stopped").isNull(), F.coalesce("n", F.lit(0)))
    outcome = F.coalesce("stopped", F.when(differences > 0, "mismatch").otherwise("passed"))
    out = followed.join(found, "page_id", "left")
    return out.select("page_id", "run_id", "company_id", "t.session_id", outcome.alias("outcome"), differences.alias("differences")), diffs


def letters_and_digits(name: Column) -> Column:
    return F.regexp_replace(F.coalesce(name, F.lit("")), "[^A-Za-z0-9]", "")


def export_documents(sessions: DataFrame) -> DataFrame:
    """Each transfer as a portal export document, in the columns of the export files.

    Name and content depend on the transfer alone, so a repeated run makes the
    same documents.
    """
    name = F.concat(letters_and_digits(F.col("client_name")), F.lit("-report-"), F.col("finalize_message_id").cast("string"), F.lit(".json"))
    iso = lambda at: F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    body = F.to_json(F.struct(
        F.col("client_name").alias("clientName"), F.coalesce("client_id", F.lit("")).alias("clientId"), iso("started_at").alias("timestamp"),
        iso("finalized_at").alias("generatedAt"), F.col("row_count").alias("totalRows"), "headers", F.col("rows").alias("data"),
        F.lit("chunked").alias("transferMethod"), F.format_string("%.2fs", "transfer_seconds").alias("transferTime")), {"ignoreNullFields": "false"})
    return sessions.select(F.concat(F.lit("portal/"), name).alias("file_path"), F.lit(None).cast("bigint").alias("run_id"), F.lit("portal").alias("folder"),
                           name.alias("file_name"), F.col("finalized_at").alias("modified_at"), body.alias("body"), *TRANSFER)
