"""Locate each client's export files per run, and read the run records.

Name matching follows the naming cascade of the audit runs.  Database exports: exact
sanitised file name, then the underscore form, then the client name written
inside the document.  Portal exports: file-name prefix, then file-name
containment, then the name inside the document, with a soft preference for
files carrying the client's id.

Every step is an equi-join on derived keys.  Containment joins the short pieces
of a file name with the first characters of the client's name, then checks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftaudit.functions.text import first_piece, pieces

NON_ALNUM = "[^A-Za-z0-9]"


def squeeze_name(name: Column) -> Column:
    """Client name with every character outside A-Z, a-z, 0-9 removed."""
    return F.regexp_replace(name, NON_ALNUM, "")


def underscore_name(name: Column) -> Column:
    """Client name with every character outside A-Z, a-z, 0-9 replaced by '_'."""
    return F.regexp_replace(name, NON_ALNUM, "_")


def match_key(text: Column) -> Column:
    """Letters and digits only, lower-cased: the in-document name comparison key."""
    return F.lower(squeeze_name(text))


def clients_with_keys(names: DataFrame) -> DataFrame:
    """(companyid, client_name) with the two sanitised file-name forms."""
    return names.select(
        "companyid", F.col("companyname").alias("client_name"),
        squeeze_name(F.col("companyname")).alias("s1"),
        underscore_name(F.col("companyname")).alias("s2"),
    )


def resolve_db_exports(parsed: DataFrame, clients: DataFrame) -> DataFrame:
    """Best database export per (run, client): rank 1 exact, 2 underscore, 3 in-document name."""
    files = parsed.where(F.col("folder") == "db").select(
        "run_id", "file_name", "file_path",
        F.when(F.col("doc.is_object"), F.col("doc.top")["clientName"]).alias("doc_client"))
    c = clients
    by_exact = files.join(c, files.file_name == F.concat(c.s1, F.lit(".json"))).withColumn("match_rank", F.lit(1))
    by_underscore = files.join(c, files.file_name == F.concat(c.s2, F.lit(".json"))).withColumn("match_rank", F.lit(2))
    docs = files.where(F.col("doc_client").isNotNull()).withColumn("k", match_key(F.col("doc_client")))
    by_content = docs.join(c.withColumn("k", match_key(F.col("client_name"))), "k").withColumn("match_rank", F.lit(3))
    cols = ["run_id", "companyid", "client_name", "file_name", "file_path", "match_rank"]
    allm = by_exact.select(*cols).unionByName(by_underscore.select(*cols)).unionByName(by_content.select(*cols))
    best = allm.groupBy("run_id", "companyid", "client_name").agg(
        F.min(F.struct("match_rank", "file_name", "file_path")).alias("b"))
    return best.select("run_id", "companyid", "client_name", F.col("b.file_path").alias("file_path"),
                       F.col("b.match_rank").cast("int").alias("match_rank"))


def resolve_portal_exports(parsed: DataFrame, clients: DataFrame) -> DataFrame:
    """Candidate portal exports per (run, client), newest first (``recency`` = 1)."""
    files = parsed.where((F.col("folder") == "portal") & F.col("doc.valid")).select(
        "run_id", "file_name", "file_path", "modified_at",
        F.lower(F.col("file_name")).alias("lname"),
        F.when(F.col("doc.is_object"), F.col("doc.top")["clientName"]).alias("doc_client"),
        F.when(F.col("doc.is_object"), F.col("doc.top")["clientId"]).alias("doc_client_id"))
    c = clients.select("companyid", "client_name", F.lower("s1").alias("l1"), F.lower("s2").alias("l2"))
    prefix = F.when(F.instr(F.col("lname"), "-") > 0, F.substring_index(F.col("lname"), "-", 1))
    tier1 = files.withColumn("prefix", prefix).join(c, F.col("prefix") == F.col("l1")).withColumn("tier", F.lit(1))
    forms = c.withColumn("form", F.explode(F.array_distinct(F.array("l1", "l2")))).withColumn("piece", first_piece(F.col("form")))
    tier2 = files.withColumn("piece", F.explode(pieces(F.col("lname")))).join(forms, "piece") \
                 .where(F.col("lname").contains(F.col("form"))).withColumn("tier", F.lit(2))
    tier3 = files.where(F.col("doc_client").isNotNull()).withColumn("k", match_key(F.col("doc_client"))) \
                 .join(c.withColumn("k", F.col("l1")), "k").withColumn("tier", F.lit(3))
    cols = ["run_id", "companyid", "file_name", "file_path", "modified_at", "doc_client_id", "tier"]
    cand = tier1.select(*cols).unionByName(tier2.select(*cols)).unionByName(tier3.select(*cols)) \
                .dropDuplicates(["run_id", "companyid", "file_path", "tier"])
    per_client = Window.partitionBy("run_id", "companyid")
    cand = cand.withColumn("best_tier", F.min("tier").over(per_client)).where(F.col("tier") == F.col("best_tier"))
    cand = cand.withColumn("id_match", F.coalesce(F.col("doc_client_id") == F.col("companyid").cast("string"), F.lit(False)))
    cand = cand.withColumn("any_id", F.max(F.col("id_match").cast("int")).over(per_client)) \
               .where((F.col("any_id") == 0) | F.col("id_match"))
    order = Window.partitionBy("run_id", "companyid").orderBy(F.col("modified_at").desc(), F.col("file_name").desc())
    return cand.select("run_id", "companyid", "file_path", "modified_at", "id_match",
                       F.row_number().over(order).alias("recency"))


def latest_portal_export(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("recency") == 1).select("run_id", "companyid", "file_path", "modified_at")


def _count(top: Column, stats: Column, member: str) -> Column:
    raw = F.coalesce(top[member], stats[member])
    return F.coalesce(raw.try_cast("bigint"), raw.try_cast("double").try_cast("bigint"))


RUN_COUNTS = {
    "total_db_records": "totalDBRecords", "total_portal_records": "totalPortalRecords",
    "differences": "differences", "db_only": "dbOnly", "portal_only": "portalOnly", "matching": "matching",
}


def run_history(parsed: DataFrame) -> DataFrame:
    """Comparison run records parsed from object bodies; others are skipped."""
    runs = parsed.where((F.col("folder") == "comparisons") & F.col("doc.valid") & F.col("doc.is_object"))
    top, stats = F.col("doc.top"), F.coalesce(F.col("doc.stats"), F.create_map().cast("map<string,string>"))
    ts = top["runTimestamp"]
    return runs.select(
        "file_path", "run_id",
        top["clientId"].alias("client_id"), top["clientName"].alias("client_name"),
        F.coalesce(ts.try_cast("bigint"), ts.try_cast("double").try_cast("bigint")).alias("run_timestamp"),
        top["status"].alias("status"), top["fileName"].alias("file_name"),
        *[_count(top, stats, member).alias(col) for col, member in RUN_COUNTS.items()],
        "modified_at",
    )


def run_records(stats: DataFrame, names: DataFrame, run_ts_ms: int) -> DataFrame:
    """Comparison counts per (run, client) as the export files that ``run_history`` reads."""
    at = F.lit(run_ts_ms).cast("bigint")
    name = F.concat_ws("-", at, F.col("run_id"), F.col("companyid"))
    body = F.to_json(F.struct(
        F.col("companyid").cast("string").alias("clientId"), F.col("companyname").alias("clientName"), at.alias("runTimestamp"),
        F.lit("success").alias("status"), *[F.col(column).alias(member) for column, member in RUN_COUNTS.items()]))
    return stats.join(names, "companyid", "left").select(
        F.concat(F.lit("comparisons/"), name, F.lit(".json")).alias("file_path"), "run_id", F.lit("comparisons").alias("folder"),
        F.concat(name, F.lit(".json")).alias("file_name"), F.timestamp_millis(at).alias("modified_at"), body.alias("body"))


def latest_comparison(history: DataFrame, companies: DataFrame) -> DataFrame:
    """Newest comparison workbook per company id, by file modification time."""
    ids = companies.select("companyid").distinct()
    tokens = history.where(F.col("file_name").endswith(".xlsx")).select(
        "file_name", "file_path", "modified_at",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("file_name"), F.lit("-([0-9]+)(?=-)"), 1))).alias("token"))
    hit = tokens.join(ids, F.col("token") == F.col("companyid").cast("string"))
    best = hit.groupBy("companyid").agg(F.max(F.struct("modified_at", "file_path", "file_name")).alias("b"))
    return best.select("companyid", F.col("b.file_name").alias("file_name"), F.col("b.file_path").alias("file_path"),
                       F.col("b.modified_at").alias("modified_at"))


def run_coverage(db: DataFrame, portal_latest: DataFrame, history: DataFrame, companies: DataFrame) -> DataFrame:
    """Which of database export, portal export and run record exist per (run, client)."""
    ids = companies.select("companyid").distinct()
    d = db.select("run_id", "companyid").distinct().withColumn("has_db", F.lit(True))
    p = portal_latest.select("run_id", "companyid").distinct().withColumn("has_portal", F.lit(True))
    h = history.join(ids, F.col("client_id") == F.col("companyid").cast("string")) \
               .select("run_id", "companyid").distinct().withColumn("has_comparison", F.lit(True))
    keys = ["run_id", "companyid"]
    out = d.join(p, keys, "full").join(h, keys, "full")
    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("has_db", "has_portal", "has_comparison")]
    out = out.select(*keys, *flags)
    return out.withColumn("complete", F.col("has_db") & F.col("has_portal") & F.col("has_comparison"))
