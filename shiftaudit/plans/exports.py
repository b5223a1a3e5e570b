"""Export-file jobs: scan, quarantine, resolution, run history, coverage.

Each job takes ``(spark, base_dir)``.  The ``*_SQL`` constants state the same
results in SQL over the tables (DuckDB JSON functions).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.operators import exports as X
from shiftaudit.operators.registry import client_names
from shiftaudit.session import materialize
from shiftaudit.sources import export_docs as D
from shiftaudit.sources.tables import Tables

log = logging.getLogger(__name__)


class ExportInputs:
    """Parsed export files and the client list, shared by the export jobs."""

    def __init__(self, spark: SparkSession, base_dir: str):
        t = Tables(spark, base_dir)
        self.hub_companies = t.hub_companies
        # The parsed documents feed the row scan and every resolution cascade;
        # keeping them after the first pass means each body is parsed once.
        self.parsed = materialize(D.parsed_files(t.export_files))
        self.clients = X.clients_with_keys(client_names(t.hub_companies))

    def db_exports(self) -> DataFrame:
        return X.resolve_db_exports(self.parsed, self.clients)

    def portal_candidates(self) -> DataFrame:
        return X.resolve_portal_exports(self.parsed, self.clients)

    def latest_portal(self) -> DataFrame:
        return X.latest_portal_export(self.portal_candidates())

    def history(self) -> DataFrame:
        return X.run_history(self.parsed)


def export_file_scan(spark, base_dir) -> DataFrame:
    """One row per data row of every valid database and portal export document."""
    return D.export_rows(materialize(D.parsed_files(Tables(spark, base_dir).export_files)))


def corrupt_export_files(spark, base_dir) -> DataFrame:
    """Export, portal and comparison files whose body is not valid JSON."""
    return D.corrupt_files(ExportInputs(spark, base_dir).parsed)


def resolve_db_exports(spark, base_dir) -> DataFrame:
    """Each client's database export per run by the name cascade."""
    return ExportInputs(spark, base_dir).db_exports()


def resolve_portal_exports(spark, base_dir) -> DataFrame:
    """Each client's candidate portal exports per run, newest first."""
    return ExportInputs(spark, base_dir).portal_candidates()


def latest_portal_export(spark, base_dir) -> DataFrame:
    """Newest resolved portal export per client and run."""
    return ExportInputs(spark, base_dir).latest_portal()


def run_history(spark, base_dir) -> DataFrame:
    """All comparison run records, newest first; the number of damaged ones is logged."""
    files = Tables(spark, base_dir).export_files.where("folder = 'comparisons'")
    parsed = materialize(D.parsed_files(files))
    log.info("run history: %d files skipped", parsed.where(~(F.col("doc.valid") & F.col("doc.is_object"))).count())
    return X.run_history(parsed).drop("modified_at").orderBy(F.col("run_timestamp").desc_nulls_last())


def latest_comparison(spark, base_dir) -> DataFrame:
    """Newest comparison workbook per company id."""
    x = ExportInputs(spark, base_dir)
    return X.latest_comparison(x.history(), x.hub_companies)


def run_coverage(spark, base_dir) -> DataFrame:
    """Which audit outputs exist per run and client."""
    x = ExportInputs(spark, base_dir)
    return X.run_coverage(x.db_exports(), x.latest_portal(), x.history(), x.hub_companies)


def write_export_rows(spark: SparkSession, base_dir: str, out_dir: str) -> int:
    """Write scanned export rows as Parquet and the quarantine list beside them.

    Logs how many files were skipped as invalid JSON; returns that number.
    """
    x = ExportInputs(spark, base_dir)
    parsed, obs = D.observe_skipped(x.parsed, "export scan")
    D.export_rows(parsed).write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/export_rows")
    D.log_skipped(obs, "export scan")
    D.corrupt_files(D.parsed_files(Tables(spark, base_dir).export_files)) \
        .write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/quarantine")
    return int(obs.get.get("skipped", 0))


# --------------------------------------------------------------------- equivalent SQL

_CLIENTS = """
names AS (SELECT companyid, arg_min(companyname, hub) AS client_name FROM hub_companies
          WHERE companyname IS NOT NULL GROUP BY 1),
clients AS (SELECT companyid, client_name,
                   regexp_replace(client_name, '[^A-Za-z0-9]', '', 'g') AS s1,
                   regexp_replace(client_name, '[^A-Za-z0-9]', '_', 'g') AS s2 FROM names)"""

_DB = f"""{_CLIENTS},
dbf AS (SELECT run_id, file_name, file_path,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.clientName') END AS doc_client
        FROM export_files WHERE folder = 'db'),
m AS (
  SELECT f.run_id, c.companyid, c.client_name, f.file_name, f.file_path, 1 AS r FROM dbf f JOIN clients c ON f.file_name = c.s1 || '.json'
  UNION ALL
  SELECT f.run_id, c.companyid, c.client_name, f.file_name, f.file_path, 2 FROM dbf f JOIN clients c ON f.file_name = c.s2 || '.json'
  UNION ALL
  SELECT f.run_id, c.companyid, c.client_name, f.file_name, f.file_path, 3 FROM dbf f JOIN clients c
    ON lower(f.doc_client) = lower(c.client_name)
    OR lower(regexp_replace(f.doc_client, '[^A-Za-z0-9]', '', 'g')) = lower(c.s1)),
dbres AS (SELECT run_id, companyid, client_name, arg_min(file_path, (r, file_name)) AS file_path, CAST(min(r) AS INTEGER) AS match_rank
          FROM m GROUP BY 1, 2, 3)"""

_PORTAL = f"""{_CLIENTS},
pf AS (SELECT run_id, file_name, file_path, modified_at, lower(file_name) AS lname,
              CASE WHEN json_type(body) = 'OBJECT' THEN json_extract_string(body, '$.clientName') END AS doc_client,
              CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.clientId') END AS cid_json
       FROM export_files WHERE folder = 'portal' AND json_valid(body)),
pf2 AS (SELECT *, CASE WHEN json_type(cid_json) = 'VARCHAR' THEN json_extract_string(cid_json, '$') ELSE CAST(cid_json AS VARCHAR) END AS cid FROM pf),
t AS (
  SELECT f.*, c.companyid, 1 AS tier FROM pf2 f JOIN clients c ON starts_with(f.lname, lower(c.s1) || '-')
  UNION ALL
  SELECT f.*, c.companyid, 2 FROM pf2 f JOIN clients c ON contains(f.lname, lower(c.s1)) OR contains(f.lname, lower(c.s2))
  UNION ALL
  SELECT f.*, c.companyid, 3 FROM pf2 f JOIN clients c
    ON lower(f.doc_client) = lower(c.client_name) OR lower(regexp_replace(f.doc_client, '[^A-Za-z0-9]', '', 'g')) = lower(c.s1)),
t1 AS (SELECT DISTINCT run_id, file_name, file_path, modified_at, cid, companyid, tier FROM t),
t2 AS (SELECT *, min(tier) OVER (PARTITION BY run_id, companyid) AS bt FROM t1),
t3 AS (SELECT *, coalesce(cid = CAST(companyid AS VARCHAR), false) AS id_match FROM t2 WHERE tier = bt),
t4 AS (SELECT *, max(CAST(id_match AS INTEGER)) OVER (PARTITION BY run_id, companyid) AS any_id FROM t3),
cands AS (SELECT run_id, companyid, file_path, modified_at, id_match,
                 CAST(row_number() OVER (PARTITION BY run_id, companyid ORDER BY modified_at DESC, file_name DESC) AS INTEGER) AS recency
          FROM t4 WHERE any_id = 0 OR id_match)"""

_HISTORY = """
h0 AS (SELECT file_path, run_id, modified_at, body FROM export_files
       WHERE folder = 'comparisons' AND json_valid(body) AND json_type(body) = 'OBJECT'),
hist AS (SELECT file_path, run_id,
  CASE WHEN json_type(body, '$.clientId') = 'VARCHAR' THEN json_extract_string(body, '$.clientId') ELSE CAST(json_extract(body, '$.clientId') AS VARCHAR) END AS client_id,
  json_extract_string(body, '$.clientName') AS client_name,
  TRY_CAST(json_extract_string(body, '$.runTimestamp') AS BIGINT) AS run_timestamp,
  json_extract_string(body, '$.status') AS status,
  json_extract_string(body, '$.fileName') AS file_name,
  TRY_CAST(coalesce(json_extract_string(body, '$.totalDBRecords'), json_extract_string(body, '$.stats.totalDBRecords')) AS BIGINT) AS total_db_records,
  TRY_CAST(coalesce(json_extract_string(body, '$.totalPortalRecords'), json_extract_string(body, '$.stats.totalPortalRecords')) AS BIGINT) AS total_portal_records,
  TRY_CAST(coalesce(json_extract_string(body, '$.differences'), json_extract_string(body, '$.stats.differences')) AS BIGINT) AS differences,
  TRY_CAST(coalesce(json_extract_string(body, '$.dbOnly'), json_extract_string(body, '$.stats.dbOnly')) AS BIGINT) AS db_only,
  TRY_CAST(coalesce(json_extract_string(body, '$.portalOnly'), json_extract_string(body, '$.stats.portalOnly')) AS BIGINT) AS portal_only,
  TRY_CAST(coalesce(json_extract_string(body, '$.matching'), json_extract_string(body, '$.stats.matching')) AS BIGINT) AS matching,
  modified_at
FROM h0)"""

CORRUPT_EXPORT_FILES_SQL = """SELECT file_path, run_id, folder, 'invalid json' AS reason FROM export_files WHERE NOT json_valid(body)"""
RESOLVE_DB_EXPORTS_SQL = f"WITH {_DB} SELECT * FROM dbres"
RESOLVE_PORTAL_EXPORTS_SQL = f"WITH {_PORTAL} SELECT * FROM cands"
LATEST_PORTAL_EXPORT_SQL = f"WITH {_PORTAL} SELECT run_id, companyid, file_path, modified_at FROM cands WHERE recency = 1"
RUN_HISTORY_SQL = f"WITH {_HISTORY} SELECT * EXCLUDE (modified_at) FROM hist"
LATEST_COMPARISON_SQL = f"""WITH {_HISTORY},
ids AS (SELECT DISTINCT companyid FROM hub_companies),
x AS (SELECT i.companyid, h.file_name, h.file_path, h.modified_at,
             row_number() OVER (PARTITION BY i.companyid ORDER BY h.modified_at DESC, h.file_path DESC) AS rn
      FROM hist h JOIN ids i
      ON ends_with(h.file_name, '.xlsx') AND contains(h.file_name, '-' || CAST(i.companyid AS VARCHAR) || '-'))
SELECT companyid, file_name, file_path, modified_at FROM x WHERE rn = 1"""
RUN_COVERAGE_SQL = f"""WITH {_DB}, {_PORTAL.replace(_CLIENTS + ',', '', 1)}, {_HISTORY},
ids AS (SELECT DISTINCT companyid FROM hub_companies),
d AS (SELECT DISTINCT run_id, companyid FROM dbres),
p AS (SELECT DISTINCT run_id, companyid FROM cands WHERE recency = 1),
h AS (SELECT DISTINCT hist.run_id, ids.companyid FROM hist JOIN ids ON hist.client_id = CAST(ids.companyid AS VARCHAR)),
k AS (SELECT * FROM d UNION SELECT * FROM p UNION SELECT * FROM h)
SELECT k.run_id, k.companyid,
       d.run_id IS NOT NULL AS has_db, p.run_id IS NOT NULL AS has_portal, h.run_id IS NOT NULL AS has_comparison,
       d.run_id IS NOT NULL AND p.run_id IS NOT NULL AND h.run_id IS NOT NULL AS complete
FROM k LEFT JOIN d USING (run_id, companyid) LEFT JOIN p USING (run_id, companyid) LEFT JOIN h USING (run_id, companyid)"""
