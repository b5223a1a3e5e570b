"""Reconciliation of a database export with a portal export, for all clients at once.

Pipeline per (run, client):

1. normalise both sides into seven canonical fields and a matching key
   ``n(store) + '_' + n(user)``;
2. drop noise rows (no user, totals, repeated header rows);
3. keep the first record per key in file order;
4. full outer join on the key and classify DB_ONLY / PORTAL_ONLY / DIFFERENT
   (text compared on matching form, numbers with a 0.01 tolerance in doubles).

Keys collide by design (store 'a_b' + user 'c' equals store 'a' + user
'b_c'); the tolerance stays in double arithmetic (1.01 vs 1.00 differs,
10.01 vs 10.00 does not).  Everything is partitioned by (run, client, key),
so the work spreads over all clients with no per-client loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftaudit.functions.text import is_blank, js_number_text, js_round_percent, js_trim, match_key_part, parse_number

RECORD_COLS = ["rm", "dm", "store_name", "user_name", "net_hours", "camera_net_hours", "monitored_percent"]
TEXT_FIELDS = [("rm", "RM"), ("dm", "DM"), ("store_name", "StoreName"), ("user_name", "UserName")]
NUMBER_FIELDS = [("net_hours", "NetHours"), ("camera_net_hours", "CameraNetHours"), ("monitored_percent", "MonitoredPercent")]
KEYS = ["run_id", "companyid"]

# Members holding numbers in export rows.
NUMERIC_MEMBERS = ["NetHours", "NetCameraHours", "CameraNetHours", "MonitoredPercent", "MonitorDays", "TotalDays"]

# Candidate member names per canonical field (list order is priority order).
STORE_CANDIDATES = ["StoreName"]
PORTAL_USER_CANDIDATES = ["UserName", "userName", "username"]
DB_USER_CANDIDATES = [*PORTAL_USER_CANDIDATES, "User_Name", "employeename", "employeeName", "EmployeeName", "employee_name"]

# Cell values that mark a repeated header row.
HEADER_WORDS = [
    "rm", "dm", "store name", "storename", "user name", "username", "camera net hours", "cameranethours",
    "monitored", "monitoredpercent", "monitored percent", "monitored days", "total days", "net hours",
]


def parsed_numbers(rows: DataFrame) -> DataFrame:
    """(file_path, pos, member, raw, value) for the numeric members of export rows."""
    entries = rows.select("file_path", "pos", F.explode("fields").alias("member", "raw"))
    return entries.where(F.col("member").isin(NUMERIC_MEMBERS)) \
                  .select("file_path", "pos", "member", "raw", parse_number(F.col("raw")).alias("value"))


DB_MEMBERS = ["RM", "DM", *STORE_CANDIDATES, *DB_USER_CANDIDATES, "NetHours", "NetCameraHours", "CameraNetHours",
              "MonitoredPercent", "MonitorDays", "TotalDays"]
PORTAL_MEMBERS = ["RM", "DM", *STORE_CANDIDATES, *PORTAL_USER_CANDIDATES, "NetHours", "CameraNetHours", "MonitoredPercent"]


def _slot(name: str) -> str:
    """Column-name-safe tag of a member name (column names ignore case, member names do not)."""
    return "".join(f"{ord(ch):x}" for ch in name)


def _member_columns(df: DataFrame, members: list[str]) -> DataFrame:
    """Stage the candidate members once per row: exact value, case-folded value, non-blank flags.

    Later expressions refer to these columns, so every map lookup and
    white-space test runs once per row instead of once per use.
    """
    folded = sorted({m.lower() for m in members})
    staged = df.select(
        "*",
        *[F.col("fields")[m].alias(f"e__{_slot(m)}") for m in members],
        *[F.try_element_at(F.map_values(F.map_filter("fields", _folded_key(f))), F.lit(-1)).alias(f"f__{_slot(f)}")
          for f in folded])
    return staged.select(
        "*",
        *[(~is_blank(F.col(f"e__{_slot(m)}"))).alias(f"ok_e__{_slot(m)}") for m in members],
        *[(~is_blank(F.col(f"f__{_slot(f)}"))).alias(f"ok_f__{_slot(f)}") for f in folded])


def _folded_key(lowered: str):
    def predicate(k: Column, v: Column) -> Column:
        return F.lower(k) == F.lit(lowered)
    return predicate


def _pick(names: list[str]) -> Column:
    """First candidate with a non-blank value: exact names first, then ignoring case."""
    exact = [F.when(F.col(f"ok_e__{_slot(n)}"), F.col(f"e__{_slot(n)}")) for n in names]
    folded = [F.when(F.col(f"ok_f__{_slot(n.lower())}"), F.col(f"f__{_slot(n.lower())}")) for n in names]
    return F.coalesce(*exact, *folded)


def _text(names: list[str]) -> Column:
    """First candidate that isn't empty, trimmed only then, so that a blank one wins and gives ''."""
    held = [F.col(f"e__{_slot(n)}") for n in names] + [F.col(f"f__{_slot(n.lower())}") for n in names]
    return js_trim(F.coalesce(*[F.when(c != "", c) for c in held], F.lit("")))


def normalise_db_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Canonical fields of database export rows (``fields`` maps), keeping ``keep`` columns."""
    staged = _member_columns(rows, DB_MEMBERS)
    picked = staged.select(
        *keep,
        _text(["RM"]).alias("rm"), _text(["DM"]).alias("dm"),
        _text(STORE_CANDIDATES).alias("store_name"), _text(DB_USER_CANDIDATES).alias("user_name"),
        *[_pick([m]).alias(f"p__{m}") for m in ["NetHours", "NetCameraHours", "CameraNetHours",
                                                "MonitoredPercent", "MonitorDays", "TotalDays"]])
    num = {m: F.when(F.col(f"p__{m}").isNotNull(), parse_number(F.col(f"p__{m}")))
           for m in ["NetHours", "NetCameraHours", "CameraNetHours", "MonitoredPercent"]}
    parsed = picked.select(
        *keep, "rm", "dm", "store_name", "user_name",
        *[v.alias(f"n__{m}") for m, v in num.items()],
        parse_number(F.col("p__MonitorDays")).alias("md"), parse_number(F.col("p__TotalDays")).alias("td"))
    zero = F.lit(0.0)
    return parsed.select(
        *keep, "rm", "dm", "store_name", "user_name",
        F.coalesce("n__NetHours", "n__NetCameraHours", "n__CameraNetHours", zero).alias("net_hours"),
        F.coalesce("n__CameraNetHours", "n__NetCameraHours", "n__NetHours", zero).alias("camera_net_hours"),
        F.coalesce("n__MonitoredPercent", js_round_percent(F.col("md"), F.col("td"))).alias("monitored_percent"))


def normalise_portal_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Canonical fields of portal rows; net hours fall back to camera hours."""
    staged = _member_columns(rows, PORTAL_MEMBERS)
    picked = staged.select(
        *keep,
        _text(["RM"]).alias("rm"), _text(["DM"]).alias("dm"),
        _text(STORE_CANDIDATES).alias("store_name"), _text(PORTAL_USER_CANDIDATES).alias("user_name"),
        *[_pick([m]).alias(f"p__{m}") for m in ["NetHours", "CameraNetHours", "MonitoredPercent"]])
    camera = F.coalesce(F.when(F.col("p__CameraNetHours").isNotNull(), parse_number(F.col("p__CameraNetHours"))),
                        F.lit(0.0))
    with_camera = picked.select(*keep, "rm", "dm", "store_name", "user_name", "p__NetHours", "p__MonitoredPercent",
                                camera.alias("camera_net_hours"))
    return with_camera.select(
        *keep, "rm", "dm", "store_name", "user_name",
        F.when(F.col("p__NetHours").isNotNull(), parse_number(F.col("p__NetHours")))
         .otherwise(F.col("camera_net_hours")).alias("net_hours"),
        "camera_net_hours",
        F.coalesce(F.when(F.col("p__MonitoredPercent").isNotNull(), parse_number(F.col("p__MonitoredPercent"))),
                   F.lit(0.0)).alias("monitored_percent"))


def with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.concat(match_key_part(F.col("store_name")), F.lit("_"),
                                         match_key_part(F.col("user_name"))))


def normalized_records(rows: DataFrame, db_files: DataFrame, portal_files: DataFrame, portal_side: bool = True) -> DataFrame:
    """Canonical records of each (run, client)'s resolved database and newest portal export.

    Without ``portal_side``, only the database records of the same pairs.
    """
    pairs = db_files.select(*KEYS, F.col("file_path").alias("db_path")) \
        .join(portal_files.select(*KEYS, F.col("file_path").alias("portal_path")), KEYS)
    rows = rows.select("file_path", "pos", "fields")
    keep = [*KEYS, "side", "pos"]
    records = normalise_db_rows(pairs.join(rows, F.col("db_path") == rows.file_path).withColumn("side", F.lit("db")), keep)
    if portal_side:
        records = records.unionByName(normalise_portal_rows(
            pairs.join(rows, F.col("portal_path") == rows.file_path).withColumn("side", F.lit("portal")), keep))
    return with_key(records.select(*keep, *RECORD_COLS))


def noise_reason(user: Column, store: Column, rm: Column, dm: Column) -> Column:
    """'empty user', 'total' or 'header' for rows that are not data, else null."""
    lowered = [F.lower(js_trim(F.coalesce(c, F.lit("")))) for c in (user, store, rm, dm)]
    header = F.lit(False)
    for c in lowered:
        header = header | c.isin(HEADER_WORDS)
    return F.when(is_blank(user), "empty user") \
            .when(lowered[0].contains("total") | lowered[1].contains("total"), "total") \
            .when(header, "header")


def with_noise(records: DataFrame) -> DataFrame:
    return records.withColumn("noise", noise_reason(F.col("user_name"), F.col("store_name"), F.col("rm"), F.col("dm")))


def noise_rows(records: DataFrame) -> DataFrame:
    return with_noise(records).where(F.col("noise").isNotNull()) \
        .select(*KEYS, "side", "pos", F.col("noise").alias("reason"))


def filter_accounting(records: DataFrame) -> DataFrame:
    """Rows before and after the noise filter per (run, client, side)."""
    g = with_noise(records).groupBy(*KEYS, "side").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(F.col("noise").isNull()).alias("rows_after"))
    return g.withColumn("all_filtered", (F.col("rows_before") > 0) & (F.col("rows_after") == 0))


def kept_records(records: DataFrame) -> DataFrame:
    return with_noise(records).where(F.col("noise").isNull()).drop("noise")


def duplicate_keys(kept: DataFrame) -> DataFrame:
    return kept.groupBy(*KEYS, "side", "key").agg(F.count(F.lit(1)).alias("occurrences"), F.min("pos").alias("first_pos")) \
               .where(F.col("occurrences") >= 2)


def dedup_first(kept: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """First record per (run, client, side, key) in file order; records of one place go by their values.

    ``keys`` replace run and client where records belong to something else.
    """
    w = Window.partitionBy(*keys, "side", "key").orderBy("pos", *RECORD_COLS)
    return kept.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).drop("rn")


def compare_sides(db: DataFrame, portal: DataFrame) -> DataFrame:
    """Full outer join on the key with status and summary; equal pairs are dropped."""
    d = db.select(*KEYS, "key", F.lit(True).alias("in_db"), "pos", *RECORD_COLS)
    p = portal.select(*KEYS, "key", F.lit(True).alias("in_portal"),
                      *[F.col(c).alias(f"portal_{c}") for c in RECORD_COLS])
    j = d.join(p, [*KEYS, "key"], "full")
    both = F.col("in_db").isNotNull() & F.col("in_portal").isNotNull()
    parts = []
    for col, label in TEXT_FIELDS:
        differs = match_key_part(F.col(col)) != match_key_part(F.col(f"portal_{col}"))
        parts.append(F.when(differs, F.concat(F.lit(f'{label}: DB="'), F.coalesce(F.col(col), F.lit("")),
                                              F.lit('" Portal="'), F.coalesce(F.col(f"portal_{col}"), F.lit("")), F.lit('"'))))
    for col, label in NUMBER_FIELDS:
        differs = F.abs(F.col(col) - F.col(f"portal_{col}")) > F.lit(0.01)
        parts.append(F.when(differs, F.concat(F.lit(f'{label}: DB="'), js_number_text(F.col(col)),
                                              F.lit('" Portal="'), js_number_text(F.col(f"portal_{col}")), F.lit('"'))))
    mismatch = F.concat_ws("; ", *parts)
    status = F.when(F.col("in_portal").isNull(), "DB_ONLY").when(F.col("in_db").isNull(), "PORTAL_ONLY") \
              .when(mismatch != "", "DIFFERENT")
    summary = F.when(F.col("in_portal").isNull(), "Record exists only in DB data") \
               .when(F.col("in_db").isNull(), "Record exists only in Portal data").otherwise(mismatch)
    store = F.when(both & (F.col("store_name") == ""), F.col("portal_store_name")).otherwise(F.col("store_name"))
    out = j.select(*KEYS, "key", status.alias("status"), "rm", "dm", store.alias("store_name"),
                   *RECORD_COLS[3:], *[f"portal_{c}" for c in RECORD_COLS], summary.alias("summary"))
    return out.where(F.col("status").isNotNull())


def reconcile_stats(pairs: DataFrame, kept: DataFrame, diffs: DataFrame) -> DataFrame:
    """Record counts per side (after filter, before dedup) and differences by kind.

    ``pairs`` lists the reconciled (run, client) pairs, so a pair whose rows
    were all filtered still gets its zero counts.
    """
    sides = kept.groupBy(*KEYS).agg(F.count_if(F.col("side") == "db").alias("total_db_records"),
                                    F.count_if(F.col("side") == "portal").alias("total_portal_records"))
    kinds = diffs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("differences"),
        F.count_if(F.col("status") == "DIFFERENT").alias("different"),
        F.count_if(F.col("status") == "DB_ONLY").alias("db_only"),
        F.count_if(F.col("status") == "PORTAL_ONLY").alias("portal_only"))
    out = pairs.select(*KEYS).distinct().join(sides, KEYS, "left").join(kinds, KEYS, "left") \
               .fillna(0, ["total_db_records", "total_portal_records", "differences", "different", "db_only", "portal_only"])
    return out.withColumn("matching", F.col("total_db_records") - (F.col("different") + F.col("db_only")))


def one_sided(first: DataFrame, side: str, other: str) -> DataFrame:
    """Records of ``side`` whose key is absent on ``other`` of the same (run, client)."""
    mine = first.where(F.col("side") == side)
    theirs = first.where(F.col("side") == other).select(*KEYS, "key")
    return mine.join(theirs, [*KEYS, "key"], "left_anti").select(*KEYS, "key", "pos", *RECORD_COLS)


def reconcile(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept records, first records, differences) of normalised records of both sides."""
    kept = kept_records(records)
    first = dedup_first(kept)
    diffs = compare_sides(first.where(F.col("side") == "db"), first.where(F.col("side") == "portal"))
    return kept, first, diffs


def newest_pages(pages: DataFrame) -> DataFrame:
    """The newest captured page per (run, company): latest captured_at, then larger page_id."""
    best = pages.groupBy("run_id", "company_id").agg(F.max(F.struct("captured_at", "page_id")).alias("b"))
    return best.select("run_id", F.col("company_id").alias("companyid"), F.col("b.page_id").alias("page_id"))


def extracted_fields() -> Column:
    """The members of a row extracted from a page, under their names in portal exports."""
    names = {"RM": "rm", "DM": "dm", "StoreName": "store_name", "UserName": "user_name", "NetHours": "net_hours",
             "CameraNetHours": "camera_net_hours", "MonitoredPercent": "monitored_percent"}
    return F.create_map(*[part for member, column in names.items() for part in (F.lit(member), F.col(column))])


def page_records(extracted: DataFrame, pages: DataFrame) -> DataFrame:
    """Portal-side records from the rows extracted off each (run, company)'s newest page."""
    newest = newest_pages(pages)
    rows = extracted.select("page_id", F.col("row_idx").alias("pos"), extracted_fields().alias("fields")).join(newest, "page_id") \
                    .withColumn("side", F.lit("portal"))
    keep = [*KEYS, "side", "pos"]
    return with_key(normalise_portal_rows(rows, keep).select(*keep, *RECORD_COLS))


def report_records(report: DataFrame, pairs: DataFrame) -> DataFrame:
    """Database-side records from the employee report, one copy per (run, company) in ``pairs``."""
    return with_key(_report_fields(report).join(pairs.select(*KEYS).distinct(), "companyid"))


def period_records(report: DataFrame, periods: list[str]) -> DataFrame:
    """Database-side records from a report made for several periods, told apart by the columns ``periods``."""
    return with_key(_report_fields(report, periods))


def _report_fields(report: DataFrame, periods: list[str] = ()) -> DataFrame:
    """Canonical fields of the employee report.

    ``pos`` orders equal keys by (store_id, employee_id, sm, am) so the smallest is kept.
    """
    pct = F.when(F.col("monitordays").isNull(), F.lit(0.0)) \
           .otherwise(_exact_percent(F.col("monitordays"), F.col("totaldays")))
    hours = F.coalesce(F.col("netcamerahours").cast("double"), F.lit(0.0))
    return report.select(
        *periods, F.col("company_id").alias("companyid"), F.lit("db").alias("side"),
        F.struct(F.col("store_id").alias("a"), F.col("employee_id").alias("b"),
                 F.col("sm").alias("c"), F.col("am").alias("d")).alias("pos"),
        js_trim(F.coalesce(F.col("rm"), F.lit(""))).alias("rm"), js_trim(F.coalesce(F.col("dm"), F.lit(""))).alias("dm"),
        js_trim(F.coalesce(F.col("store_name"), F.lit(""))).alias("store_name"),
        js_trim(F.coalesce(F.col("employeename"), F.lit(""))).alias("user_name"),
        hours.alias("net_hours"), hours.alias("camera_net_hours"), pct.alias("monitored_percent"))


def _exact_percent(num: Column, den: Column) -> Column:
    """num*100/den rounded half up to 2 decimals with exact integer arithmetic; 0 when den <= 0."""
    a = num.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)")
    hundredths = F.floor((a * F.lit(20000) + b) / (b * F.lit(2)))
    return F.when(den > 0, hundredths.cast("double") / F.lit(100.0)).otherwise(F.lit(0.0))


def _order_key(df: DataFrame) -> DataFrame:
    """Give ``pos`` one struct type on every side so both sides share one plan."""
    if df.schema["pos"].dataType.typeName() == "struct":
        return df
    return df.withColumn("pos", F.struct(
        F.col("pos").cast("bigint").alias("a"), F.lit(None).cast("bigint").alias("b"),
        F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("d")))


def reconcile_two(db: DataFrame, portal: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs, kept records, differences) for two record sets; only pairs present on both sides."""
    pairs = db.select(*KEYS).distinct().join(portal.select(*KEYS).distinct(), KEYS)
    cols = [*KEYS, "side", "pos", *RECORD_COLS, "key"]
    both = _order_key(db).select(*cols).unionByName(_order_key(portal).select(*cols)).join(pairs, KEYS, "left_semi")
    kept, first, diffs = reconcile(both)
    return pairs, kept, diffs


def audit_verdicts(took_part: DataFrame, db_files: DataFrame, portal_files: DataFrame, unreadable: DataFrame,
                   stats: DataFrame) -> DataFrame:
    """Passed, failed or skipped for every (run, client) that took part, with the reason.

    ``unreadable`` lists the paths of files that hold no valid JSON.
    """
    db = db_files.select(*KEYS, F.col("file_path").alias("db_path"))
    portal = portal_files.select(*KEYS, F.col("file_path").alias("portal_path"))
    everyone = took_part.select(*KEYS).union(db.select(*KEYS)).union(portal.select(*KEYS)).distinct()
    out = (everyone.join(db, KEYS, "left").join(portal, KEYS, "left")
           .join(unreadable.select(F.col("file_path").alias("db_path"), F.lit(True).alias("unreadable")), "db_path", "left")
           .join(stats.select(*KEYS, F.col("differences").alias("found")), KEYS, "left"))
    reason = (F.when(F.col("db_path").isNull(), "no database export").when(F.col("portal_path").isNull(), "no portal export")
              .when(F.col("unreadable"), "unreadable database export").when(F.col("found") > 0, "mismatch"))
    out = out.withColumn("reason", reason)
    verdict = F.when(F.col("reason").isNull(), "passed").when(F.col("reason").startswith("no "), "skipped").otherwise("failed")
    differences = F.when(F.col("reason").isNull(), F.lit(0)).when(F.col("reason") == "mismatch", F.col("found"))
    return out.select(*KEYS, verdict.alias("verdict"), "reason", differences.cast("bigint").alias("differences"))


def discrepancy_history(portal_files: DataFrame, pairs: DataFrame, diffs: DataFrame) -> DataFrame:
    """Each differing key of a client over its runs: since when, whether still open, and for how many runs in a row."""
    by_time = Window.partitionBy("companyid").orderBy("modified_at", "run_id")
    runs = (pairs.distinct().join(portal_files, KEYS).select(*KEYS, F.row_number().over(by_time).alias("nth")))
    latest = runs.groupBy("companyid").agg(F.max("nth").alias("latest"))
    # Runs in a row have the same distance between their number and their place among the key's runs.
    per_key = Window.partitionBy("companyid", "key").orderBy("nth")
    hits = diffs.select(*KEYS, "key", "status", "summary").join(runs, KEYS).withColumn("row", F.col("nth") - F.row_number().over(per_key))
    rows = hits.groupBy("companyid", "key", "row").agg(
        F.count("*").alias("n"), F.min(F.struct("nth", "run_id")).alias("first"),
        F.max(F.struct("nth", "run_id", "status", "summary")).alias("last"))
    return (rows.groupBy("companyid", "key").agg(
                F.sum("n").alias("runs_differing"), F.min("first").alias("first"), F.max("last").alias("last"), F.max_by("n", "row").alias("streak"))
            .join(latest, "companyid")
            .select("companyid", "key", "runs_differing", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
                    F.when(F.col("last.nth") == F.col("latest"), "open").otherwise("resolved").alias("state"), "streak",
                    F.col("last.status").alias("last_status"), F.col("last.summary").alias("last_summary")))


def near_matches(diffs: DataFrame, max_edits: int = 2) -> DataFrame:
    """One-sided differences of one store whose user names are at most ``max_edits`` edits apart."""
    db, portal = (diffs.where(F.col("status") == status) for status in ("DB_ONLY", "PORTAL_ONLY"))
    return near_names(db, portal.select(*KEYS, "key", "portal_store_name", "portal_user_name"), KEYS, max_edits) \
        .select(*KEYS, *NEAR_COLS).distinct()


NEAR_COLS = ["db_key", "portal_key", "db_user", "portal_user", "edits"]


def near_names(db: DataFrame, portal: DataFrame, keys: list[str], max_edits: int) -> DataFrame:
    """Pairs of a ``db`` and a ``portal`` row with equal ``keys`` and store whose user names are at most ``max_edits`` edits apart.

    Other columns of ``portal`` are kept.  Of a name cut into ``max_edits + 1``
    parts, at least one part stands unchanged in every name that near, at most
    ``max_edits`` places away.  Joining on such parts finds all near names
    without comparing every two names of a store.  A pair that shares several
    parts comes several times.
    """
    k = max_edits
    db = db.select(*keys, F.col("key").alias("db_key"), match_key_part(F.col("store_name")).alias("store"),
                   F.col("user_name").alias("db_user"), match_key_part(F.col("user_name")).alias("db_name"))
    portal = portal.withColumnsRenamed({"key": "portal_key", "portal_user_name": "portal_user"}) \
        .withColumns({"store": match_key_part(F.col("portal_store_name")), "portal_name": match_key_part(F.col("portal_user"))}) \
        .drop("portal_store_name")
    numbers = lambda low, high: F.array(*[F.lit(n) for n in range(low, high + 1)])
    cut = lambda length, nth: F.floor(length * nth / F.lit(k + 1)).cast("int")

    def part(name: Column, length: Column, nth: Column, shift: Column) -> Column:
        """The ``nth`` part of names of ``length``, read ``shift`` places away; null where it isn't inside ``name``."""
        start, size = cut(length, nth) + shift, cut(length, nth + 1) - cut(length, nth)
        return F.when((start >= 0) & (start + size <= F.length(name)), F.struct(
            length.alias("length"), nth.alias("nth"), name.substr(start + 1, size).alias("text")))

    name, other = F.col("db_name"), F.col("portal_name")
    own = F.transform(numbers(0, k), lambda nth: part(name, F.length(name), nth, F.lit(0)))
    near = F.flatten(F.transform(numbers(-k, k), lambda longer: F.flatten(F.transform(numbers(0, k), lambda nth: F.transform(
        numbers(-k, k), lambda shift: part(other, F.length(other) + longer, nth, shift))))))
    pairs = db.withColumn("part", F.explode(own)).join(
        portal.withColumn("part", F.explode(F.array_distinct(F.array_compact(near)))), [*keys, "store", "part"])
    return pairs.withColumn("edits", F.levenshtein("db_name", "portal_name", k)).where("edits >= 0")
