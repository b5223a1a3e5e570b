"""Tenant registry jobs: each takes ``(spark, base_dir)``.

The ``*_SQL`` constants state the same results as SQL over the tables.
"""

from __future__ import annotations

import logging
import time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.operators import hours as H
from shiftaudit.operators import registry as R
from shiftaudit.session import job_folder, materialize
from shiftaudit.sources.tables import Tables

log = logging.getLogger(__name__)


class RegistryInputs:
    def __init__(self, spark: SparkSession, base_dir: str):
        t = Tables(spark, base_dir)
        self.t = t
        self.hub_companies = t.hub_companies
        self.union = R.hub_company_union(t.hub_companies, t.hub_servers, t.hub_app_access)
        self.accounts = R.tenant_admin_accounts(t.employees)
        self.names = R.client_names(t.hub_companies)
        self.urls = R.app_urls(t.hub_app_access)

    @cached_property
    def punch_counts(self) -> DataFrame:
        """Punches per tenant, counted once for the gate and the list of rejects."""
        return materialize(H.tenant_punch_counts(self.t.punches, self.t.hub_companies))

    @property
    def gate(self) -> DataFrame:
        return R.tenant_gate(self.union, self.punch_counts)

    def registry(self) -> DataFrame:
        return R.tenant_registry(R.registry_candidates(self.union, self.gate, self.accounts, self.names, self.urls))

    def rejects(self) -> DataFrame:
        return R.tenant_registry_rejects(self.hub_companies, self.t.hub_servers, self.t.hub_app_access,
                                         self.punch_counts, self.accounts, self.names, self.urls, self.registry())


def hub_company_union(spark, base_dir) -> DataFrame:
    """Companies of both hubs that pass the activity, completeness and host rules."""
    return RegistryInputs(spark, base_dir).union


def tenant_gate(spark, base_dir) -> DataFrame:
    """Union tenants holding punch data."""
    return RegistryInputs(spark, base_dir).gate


def tenant_admin_accounts(spark, base_dir) -> DataFrame:
    """Virtual administrator logins per tenant."""
    return R.tenant_admin_accounts(Tables(spark, base_dir).employees)


def app_urls(spark, base_dir) -> DataFrame:
    """Report application paths per hub and company."""
    return R.app_urls(Tables(spark, base_dir).hub_app_access)


def tenant_registry(spark, base_dir) -> DataFrame:
    """The tenant registry, ordered by company name."""
    return RegistryInputs(spark, base_dir).registry()


def tenant_registry_rejects(spark, base_dir) -> DataFrame:
    """First failing rule of every hub company row missing from the registry."""
    return RegistryInputs(spark, base_dir).rejects()


def client_route(spark, base_dir) -> DataFrame:
    """Database route or rejection reason of each hub company row."""
    return R.client_route(Tables(spark, base_dir).hub_companies)


def client_search(spark, base_dir, term: str = "grocers") -> DataFrame:
    """Registry tenants whose name contains ``term`` ignoring case."""
    return R.client_search(RegistryInputs(spark, base_dir).registry(), term)


def client_lookup(spark, base_dir) -> DataFrame:
    """Registry tenant of each client name seen in the transfer messages."""
    msgs = Tables(spark, base_dir).chunk_messages
    names = msgs.select("client_name").where(F.col("client_name").isNotNull()).distinct()
    return R.client_lookup(names, RegistryInputs(spark, base_dir).registry())


def write_registry(spark: SparkSession, base_dir: str, registry_root: str, version: str) -> str:
    """Write the registry as a new version, then make it the current one.

    Earlier versions stay readable under ``registry_root/version=...``.  The
    versions are listed in ``registry_root/_VERSIONS``, where the last entry is
    the current one.  An entry is one new file, added after the data write
    committed, so a stop at any moment leaves a readable current version.  Rejections are written beside the version and counted
    per reason in the log.  No credential column is ever read or written.
    """
    inputs = RegistryInputs(spark, base_dir)
    target = f"{registry_root.rstrip('/')}/version={version}"
    inputs.registry().coalesce(1).write.mode("errorifexists").json(f"{target}/tenants")
    rejects = inputs.rejects()
    rejects.write.mode("errorifexists").parquet(f"{target}/rejects")
    for row in spark.read.parquet(f"{target}/rejects").groupBy("reason").count().collect():
        log.info("registry rejects: %s = %d", row["reason"], row["count"])
    spark.createDataFrame([(time.time_ns(), version)], "added_ns long, version string").coalesce(1) \
        .write.mode("append").json(f"{registry_root.rstrip('/')}/_VERSIONS")
    return target


def current_version(spark: SparkSession, registry_root: str) -> str:
    """The version of a stored registry that was written last."""
    listed = spark.read.schema("added_ns long, version string").json(f"{registry_root.rstrip('/')}/_VERSIONS")
    return listed.agg(F.max_by("version", "added_ns")).first()[0]


REGISTRY_TEXTS = ["companyname", "userid", "dbname", "liveserverip", "applandingurl", "landingurl"]


def stored_clients(spark: SparkSession, registry_root: str) -> DataFrame:
    """The audit's client list from the current version of a stored registry.

    A missing host or user is an empty text; a missing report URL is the landing URL.
    """
    root = registry_root.rstrip("/")
    version = current_version(spark, root)
    schema = ", ".join(["companyid bigint", *(f"{name} string" for name in REGISTRY_TEXTS)])
    tenants = spark.read.schema(schema).json(f"{root}/version={version}/tenants")
    url = F.when(F.col("applandingurl") != "", F.col("applandingurl")).otherwise(F.col("landingurl"))
    return tenants.select(F.col("companyid").cast("string").alias("id"), F.col("companyname").alias("name"), "dbname", "landingurl",
                          F.coalesce("liveserverip", F.lit("")).alias("liveserverip"), url.alias("applandingurl"),
                          F.coalesce("userid", F.lit("")).alias("username"))


def registry_clients(spark, base_dir, registry_root: str | None = None, version: str = "1") -> DataFrame:
    """Store the registry as a new version and read the audit's client list back from it."""
    root = registry_root or job_folder(spark, "registry")
    write_registry(spark, base_dir, root, version)
    return stored_clients(spark, root)


# --------------------------------------------------------------------- equivalent SQL

_HUB_ROWS = """
hub_rows AS (
  SELECT c.companyid, c.dbname, c.landingurl, c.liveserverip, s.linkserver, c.hub
  FROM hub_companies c JOIN hub_servers s ON s.ipaddress = c.liveserverip
  WHERE c.isactive = 1 AND c.dbname IS NOT NULL AND c.companyname IS NOT NULL AND c.liveserverip IS NOT NULL
    AND ((c.hub = 'A' AND c.liveserverip LIKE '%10.61.7.11%' AND c.companyid NOT IN (118, 263))
      OR (c.hub = 'B' AND c.liveserverip LIKE '%10.61.7.12%' AND c.companyid NOT IN (384)))
    AND EXISTS (SELECT 1 FROM hub_app_access a WHERE a.hub = c.hub AND a.companyid = c.companyid)),
uni AS (SELECT DISTINCT companyid, dbname, landingurl, liveserverip, linkserver FROM hub_rows)"""

_COUNTS = """
counts AS (SELECT t.companyid, count(p.company_id) AS n
           FROM (SELECT DISTINCT companyid FROM hub_companies) t LEFT JOIN punches p ON p.company_id = t.companyid
           GROUP BY 1),
gate AS (SELECT DISTINCT u.companyid, c.n AS rows FROM uni u JOIN counts c ON c.companyid = u.companyid WHERE c.n > 0)"""

_ACCOUNTS = """
acc AS (SELECT company_id AS companyid, userid FROM employees
        WHERE lower(userid) LIKE '%superadmin@%' AND isvirtualemployee = 1)"""

_URLS = """
urls AS (SELECT DISTINCT hub, companyid, applicationname, applicationpath FROM hub_app_access
         WHERE designationid = 100 AND applicationpath IS NOT NULL AND applicationpath <> '#'
           AND lower(rtrim(applicationname)) = 'staff camera hours'
           AND (hub <> 'B' OR companyid IN (93, 173, 345, 412, 426)))"""

_NAMES = """
names AS (SELECT companyid, arg_min(companyname, hub) AS companyname FROM hub_companies
          WHERE companyname IS NOT NULL GROUP BY 1)"""

_REGISTRY = f"""{_HUB_ROWS},{_COUNTS},{_ACCOUNTS},{_URLS},{_NAMES},
cand AS (
  SELECT DISTINCT u.companyid, n.companyname, a.userid, u.dbname, u.liveserverip,
         CASE WHEN ends_with(l.l, '/') THEN l.l || r.applicationpath ELSE l.l || '/' || r.applicationpath END AS applandingurl,
         CASE WHEN ends_with(l.l, '/') THEN l.l ELSE l.l || '/' END AS landingurl
  FROM uni u
  JOIN gate g ON g.companyid = u.companyid
  JOIN acc a ON a.companyid = u.companyid
  JOIN names n ON n.companyid = u.companyid
  JOIN urls r ON r.companyid = u.companyid
  CROSS JOIN LATERAL (SELECT regexp_replace(coalesce(u.landingurl, ''), 'http:', 'https:', 'gi') AS l) l),
reg AS (SELECT * FROM cand WHERE lower(applandingurl) LIKE '%staffcamerahours'
        AND companyname IS NOT NULL AND lower(companyname) NOT LIKE '%test%' AND lower(companyname) NOT LIKE '%demo%')"""

HUB_COMPANY_UNION_SQL = f"WITH {_HUB_ROWS} SELECT * FROM uni"
TENANT_GATE_SQL = f"WITH {_HUB_ROWS},{_COUNTS} SELECT companyid, CAST(rows AS BIGINT) AS rows FROM gate"
TENANT_ADMIN_ACCOUNTS_SQL = f"WITH {_ACCOUNTS} SELECT * FROM acc"
APP_URLS_SQL = f"WITH {_URLS} SELECT * FROM urls"
TENANT_REGISTRY_SQL = f"WITH {_REGISTRY} SELECT * FROM reg"

CLIENT_ROUTE_SQL = """
SELECT companyid, hub,
  CASE WHEN dbname IS NULL OR trim(dbname) = '' OR liveserverip IS NULL OR liveserverip = ''
         OR (liveserverip NOT LIKE '%10.61.7.11%' AND liveserverip NOT LIKE '%10.61.7.12%') THEN NULL
       WHEN liveserverip LIKE '%10.61.7.11%' THEN 'hub_a' ELSE 'hub_b' END AS route,
  CASE WHEN dbname IS NULL OR trim(dbname) = '' THEN 'missing dbname'
       WHEN liveserverip IS NULL OR liveserverip = '' THEN 'missing host'
       WHEN liveserverip NOT LIKE '%10.61.7.11%' AND liveserverip NOT LIKE '%10.61.7.12%' THEN 'unknown host' END AS reject_reason
FROM hub_companies"""

CLIENT_SEARCH_SQL = f"WITH {_REGISTRY} SELECT * FROM reg WHERE contains(lower(companyname), 'grocers')"

CLIENT_LOOKUP_SQL = f"""WITH {_REGISTRY},
nm AS (SELECT DISTINCT client_name FROM chunk_messages WHERE client_name IS NOT NULL),
c AS (SELECT nm.client_name, reg.companyid,
             row_number() OVER (PARTITION BY nm.client_name
                                ORDER BY (reg.companyname <> nm.client_name), reg.companyname, reg.companyid, reg.userid) AS rn
      FROM nm JOIN reg ON lower(reg.companyname) = lower(nm.client_name))
SELECT nm.client_name, c.companyid FROM nm LEFT JOIN c ON c.client_name = nm.client_name AND c.rn = 1"""

TENANT_REGISTRY_REJECTS_SQL = f"""WITH {_REGISTRY},
rep AS (SELECT DISTINCT h.companyid FROM hub_companies h JOIN urls r ON r.companyid = h.companyid
        CROSS JOIN LATERAL (SELECT regexp_replace(coalesce(h.landingurl, ''), 'http:', 'https:', 'gi') AS l) l
        WHERE lower(CASE WHEN ends_with(l.l, '/') THEN l.l || r.applicationpath ELSE l.l || '/' || r.applicationpath END)
              LIKE '%staffcamerahours')
SELECT h.companyid, h.hub,
  CASE WHEN coalesce(h.isactive, 0) <> 1 THEN 'inactive'
       WHEN h.dbname IS NULL THEN 'missing dbname'
       WHEN h.companyname IS NULL THEN 'missing name'
       WHEN h.liveserverip IS NULL THEN 'missing host'
       WHEN NOT ((h.hub = 'A' AND h.liveserverip LIKE '%10.61.7.11%') OR (h.hub = 'B' AND h.liveserverip LIKE '%10.61.7.12%')) THEN 'wrong host'
       WHEN (h.hub = 'A' AND h.companyid IN (118, 263)) OR (h.hub = 'B' AND h.companyid IN (384)) THEN 'excluded'
       WHEN NOT EXISTS (SELECT 1 FROM hub_servers s WHERE s.ipaddress = h.liveserverip) THEN 'no server link'
       WHEN NOT EXISTS (SELECT 1 FROM hub_app_access a WHERE a.hub = h.hub AND a.companyid = h.companyid) THEN 'no application'
       WHEN NOT EXISTS (SELECT 1 FROM counts c WHERE c.companyid = h.companyid AND c.n > 0) THEN 'no data'
       WHEN NOT EXISTS (SELECT 1 FROM acc WHERE acc.companyid = h.companyid) THEN 'no admin account'
       WHEN NOT EXISTS (SELECT 1 FROM rep WHERE rep.companyid = h.companyid) THEN 'no report url'
       WHEN (SELECT n.companyname FROM names n WHERE n.companyid = h.companyid) IS NULL
         OR lower((SELECT n.companyname FROM names n WHERE n.companyid = h.companyid)) LIKE '%test%'
         OR lower((SELECT n.companyname FROM names n WHERE n.companyid = h.companyid)) LIKE '%demo%' THEN 'test or demo'
  END AS reason
FROM hub_companies h WHERE h.companyid NOT IN (SELECT companyid FROM reg)"""
