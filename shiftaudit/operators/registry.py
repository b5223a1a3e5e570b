"""Tenant registry: which tenants to audit and how to reach their report.

The registry unites the company lists of two hub systems, keeps companies
that are active, complete, hosted on their hub's database server and granted
at least one application, gates them on holding punch data, attaches the
tenant's virtual administrator accounts and derives the report application
URL.  Rejected companies get the first rule they fail.

All inputs are small dimension tables except the punch-count probe, which is
an aggregate over the fact table (partial aggregation, one row per tenant).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Database server address of each hub; a company must live on its hub's server.
HUB_HOSTS = {"A": "10.61.7.11", "B": "10.61.7.12"}
# Company ids excluded from each hub's list.
HUB_EXCLUDED_IDS = {"A": (118, 263), "B": (384,)}
# Hub B grants the report application only to these company ids.
HUB_B_REPORT_COMPANIES = (93, 173, 345, 412, 426)
# Report application name (compared ignoring case and trailing spaces) and URL suffix.
REPORT_APP_NAME = "staff camera hours"
REPORT_PATH_SUFFIX = "StaffCameraHours"
# Designation whose grants open the report, and the administrator login marker.
ADMIN_DESIGNATION = 100
ADMIN_LOGIN_MARKER = "superadmin@"

REGISTRY_COLS = ["companyid", "companyname", "userid", "dbname", "liveserverip", "applandingurl", "landingurl"]


def client_names(hub_companies: DataFrame) -> DataFrame:
    """One name per company id: the hub A name when present, else hub B's."""
    return hub_companies.where(F.col("companyname").isNotNull()) \
        .groupBy("companyid").agg(F.min_by("companyname", "hub").alias("companyname"))


def _hub_rows(hub_companies: DataFrame, hub: str) -> DataFrame:
    return hub_companies.where(
        (F.col("hub") == hub) & (F.col("isactive") == 1)
        & F.col("dbname").isNotNull() & F.col("companyname").isNotNull() & F.col("liveserverip").isNotNull()
        & F.col("liveserverip").contains(HUB_HOSTS[hub])
        & ~F.col("companyid").isin(list(HUB_EXCLUDED_IDS[hub]))
    )


def hub_company_union(hub_companies: DataFrame, hub_servers: DataFrame, hub_app_access: DataFrame) -> DataFrame:
    """Active, complete, correctly hosted companies of both hubs with their server link."""
    servers = hub_servers.select("ipaddress", "linkserver")
    parts = []
    for hub in HUB_HOSTS:
        rows = _hub_rows(hub_companies, hub)
        linked = rows.join(servers, rows.liveserverip == servers.ipaddress)
        granted = hub_app_access.where(F.col("hub") == hub).select("companyid").distinct()
        parts.append(linked.join(granted, "companyid", "left_semi")
                     .select("companyid", "dbname", "landingurl", "liveserverip", "linkserver"))
    return parts[0].unionByName(parts[1]).distinct()


def tenant_gate(union: DataFrame, punch_counts: DataFrame) -> DataFrame:
    """Union tenants whose punch probe counted at least one row."""
    ids = union.select("companyid").distinct()
    return ids.join(punch_counts.where(F.col("punch_rows") > 0), "companyid") \
              .select("companyid", F.col("punch_rows").alias("rows"))


def tenant_admin_accounts(employees: DataFrame) -> DataFrame:
    """Virtual administrator logins per tenant (repeated rows kept)."""
    return employees.where(
        F.lower(F.col("userid")).contains(ADMIN_LOGIN_MARKER) & (F.col("isvirtualemployee") == 1)
    ).select(F.col("company_id").alias("companyid"), "userid")


def app_urls(hub_app_access: DataFrame) -> DataFrame:
    """Report application paths per hub and company for the administrator designation."""
    name_ok = F.lower(F.rtrim(F.col("applicationname"))) == REPORT_APP_NAME
    hub_ok = (F.col("hub") != "B") | F.col("companyid").isin(list(HUB_B_REPORT_COMPANIES))
    return hub_app_access.where(
        (F.col("designationid") == ADMIN_DESIGNATION) & F.col("applicationpath").isNotNull()
        & (F.col("applicationpath") != "#") & name_ok & hub_ok
    ).select("hub", "companyid", "applicationname", "applicationpath").distinct()


def https_url(url: Column) -> Column:
    """Stored landing URL with 'http:' replaced by 'https:' in any letter case."""
    return F.regexp_replace(F.coalesce(url, F.lit("")), "(?i)http:", "https:")


def join_path(base: Column, path: Column) -> Column:
    """base + path with exactly one '/' between them when base lacks a trailing '/'."""
    return F.when(base.endswith("/"), F.concat(base, F.coalesce(path, F.lit("")))) \
            .otherwise(F.concat(base, F.lit("/"), F.coalesce(path, F.lit(""))))


def with_slash(base: Column) -> Column:
    return F.when(base.endswith("/"), base).otherwise(F.concat(base, F.lit("/")))


def registry_candidates(union: DataFrame, gate: DataFrame, accounts: DataFrame,
                        names: DataFrame, urls: DataFrame) -> DataFrame:
    """All registry rows before the URL-suffix and test/demo filters."""
    base = union.join(gate.select("companyid"), "companyid", "left_semi") \
                .join(accounts, "companyid") \
                .join(names, "companyid") \
                .join(urls.select("companyid", "applicationpath"), "companyid")
    landing = https_url(F.col("landingurl"))
    return base.select(
        "companyid", "companyname", "userid", "dbname", "liveserverip",
        join_path(landing, F.col("applicationpath")).alias("applandingurl"),
        with_slash(landing).alias("landingurl"),
    ).distinct()


def is_report_url(app_url: Column) -> Column:
    return F.lower(app_url).endswith(REPORT_PATH_SUFFIX.lower())


def is_test_or_demo(name: Column) -> Column:
    lowered = F.lower(name)
    return lowered.contains("test") | lowered.contains("demo")


def tenant_registry(candidates: DataFrame) -> DataFrame:
    """Final registry rows ordered by company name."""
    name = F.col("companyname")
    return candidates.where(is_report_url(F.col("applandingurl")) & name.isNotNull() & ~is_test_or_demo(name)) \
                     .select(*REGISTRY_COLS).orderBy("companyname", "companyid", "userid", "applandingurl")


def tenant_registry_rejects(hub_companies, hub_servers, hub_app_access, punch_counts, accounts, names,
                            urls, registry) -> DataFrame:
    """First failing rule of each hub company row whose tenant is not in the registry."""
    hub = F.col("hub")
    host_ok = F.when(hub == "A", F.col("liveserverip").contains(HUB_HOSTS["A"])) \
               .when(hub == "B", F.col("liveserverip").contains(HUB_HOSTS["B"])).otherwise(F.lit(False))
    excluded = F.when(hub == "A", F.col("companyid").isin(list(HUB_EXCLUDED_IDS["A"]))) \
                .when(hub == "B", F.col("companyid").isin(list(HUB_EXCLUDED_IDS["B"]))).otherwise(F.lit(False))
    servers = hub_servers.select(F.col("ipaddress").alias("liveserverip")).distinct().withColumn("has_link", F.lit(True))
    granted = hub_app_access.select("hub", "companyid").distinct().withColumn("has_app", F.lit(True))
    data = punch_counts.where(F.col("punch_rows") > 0).select("companyid").withColumn("has_data", F.lit(True))
    admins = accounts.select("companyid").distinct().withColumn("has_admin", F.lit(True))
    landing_urls = hub_companies.select("companyid", "landingurl")
    report = landing_urls.join(urls.select("companyid", "applicationpath"), "companyid") \
        .where(is_report_url(join_path(https_url(F.col("landingurl")), F.col("applicationpath")))) \
        .select("companyid").distinct().withColumn("has_url", F.lit(True))
    named = names.select("companyid", F.col("companyname").alias("registry_name"))
    in_registry = registry.select("companyid").distinct()

    rows = hub_companies.join(in_registry, "companyid", "left_anti") \
        .join(servers, "liveserverip", "left").join(granted, ["hub", "companyid"], "left") \
        .join(data, "companyid", "left").join(admins, "companyid", "left") \
        .join(report, "companyid", "left").join(named, "companyid", "left")
    reason = (
        F.when(F.coalesce(F.col("isactive"), F.lit(0)) != 1, "inactive")
        .when(F.col("dbname").isNull(), "missing dbname")
        .when(F.col("companyname").isNull(), "missing name")
        .when(F.col("liveserverip").isNull(), "missing host")
        .when(~host_ok, "wrong host")
        .when(excluded, "excluded")
        .when(F.col("has_link").isNull(), "no server link")
        .when(F.col("has_app").isNull(), "no application")
        .when(F.col("has_data").isNull(), "no data")
        .when(F.col("has_admin").isNull(), "no admin account")
        .when(F.col("has_url").isNull(), "no report url")
        .when(F.col("registry_name").isNull() | is_test_or_demo(F.col("registry_name")), "test or demo")
    )
    return rows.select("companyid", "hub", reason.alias("reason"))


def client_route(hub_companies: DataFrame) -> DataFrame:
    """Database route of every hub company row, or the reason it cannot be routed."""
    ip = F.col("liveserverip")
    reason = (
        F.when(F.col("dbname").isNull() | (F.trim(F.col("dbname")) == ""), "missing dbname")
        .when(ip.isNull() | (ip == ""), "missing host")
        .when(~ip.contains(HUB_HOSTS["A"]) & ~ip.contains(HUB_HOSTS["B"]), "unknown host")
    )
    route = F.when(reason.isNull(), F.when(ip.contains(HUB_HOSTS["A"]), "hub_a").when(ip.contains(HUB_HOSTS["B"]), "hub_b"))
    return hub_companies.select("companyid", "hub", route.alias("route"), reason.alias("reject_reason"))


def client_search(registry: DataFrame, term: str) -> DataFrame:
    """Registry rows whose company name contains ``term`` ignoring case."""
    return registry.where(F.lower(F.col("companyname")).contains(term.lower()))


def client_lookup(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry company id of each client name: exact match first, then ignoring case."""
    from pyspark.sql import Window

    reg = registry.select("companyid", "companyname", "userid")
    cand = names.join(reg, F.lower(names.client_name) == F.lower(reg.companyname))
    w = Window.partitionBy("client_name").orderBy(
        (F.col("companyname") != F.col("client_name")).asc(), "companyname", "companyid", "userid")
    best = cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1).select("client_name", "companyid")
    return names.join(best, "client_name", "left")
