"""Tenant registry jobs against their equivalent SQL, plus URL rules on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sql_compare import compare
from shiftaudit.operators import registry as R
from shiftaudit.plans import registry

CASES = [
    ("hub_company_union", registry.HUB_COMPANY_UNION_SQL),
    ("tenant_gate", registry.TENANT_GATE_SQL),
    ("tenant_admin_accounts", registry.TENANT_ADMIN_ACCOUNTS_SQL),
    ("app_urls", registry.APP_URLS_SQL),
    ("tenant_registry", registry.TENANT_REGISTRY_SQL),
    ("tenant_registry_rejects", registry.TENANT_REGISTRY_REJECTS_SQL),
    ("client_route", registry.CLIENT_ROUTE_SQL),
    ("client_search", registry.CLIENT_SEARCH_SQL),
    ("client_lookup", registry.CLIENT_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, duck_small, name, sql):
    ok, msg = compare(getattr(registry, name)(spark, small_dir), duck_small, sql)
    assert ok, msg


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, duck_odd, name, sql):
    ok, msg = compare(getattr(registry, name)(spark, odd_dir), duck_odd, sql)
    assert ok, msg


def test_url_building(spark):
    df = spark.createDataFrame(
        [("http://a.example/", "Reports/X"), ("HTTP://b.example", "Reports/X"), ("https://c.example", None), (None, "P")],
        "url string, path string")
    landing = R.https_url(F.col("url"))
    got = df.select(R.join_path(landing, F.col("path")).alias("app"), R.with_slash(landing).alias("land")).collect()
    assert [tuple(r) for r in got] == [
        ("https://a.example/Reports/X", "https://a.example/"),
        ("https://b.example/Reports/X", "https://b.example/"),
        ("https://c.example/", "https://c.example/"),
        ("/P", "/"),
    ]


def test_registry_has_no_credentials_and_is_sorted(spark, small_dir):
    reg = registry.tenant_registry(spark, small_dir)
    assert "password" not in [c.lower() for c in reg.columns]
    names = [r["companyname"] for r in reg.collect()]
    assert names == sorted(names)


def test_every_rejected_row_has_a_reason(spark, small_dir):
    rej = registry.tenant_registry_rejects(spark, small_dir)
    assert rej.where(F.col("reason").isNull()).count() == 0
