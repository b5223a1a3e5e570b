"""Export-document parsing and file resolution."""

from __future__ import annotations

import json

import pytest

from sql_compare import compare
from shiftaudit.plans import exports
from shiftaudit.sources.export_docs import parse_document


def test_parse_keeps_number_spelling_and_member_case():
    doc = parse_document('{"clientName": "X", "clientId": 42, "data": [{"A": 1.50, "b": "t", "C": null, "D": true, '
                         '"E": [1, 2.0]}, 5, {"z": 1e3}]}')
    assert doc["valid"] and doc["is_object"]
    assert doc["top"]["clientId"] == "42"
    items = json.loads(doc["items_json"])
    assert [i["pos"] for i in items] == [0, 2]
    assert items[0]["fields"] == {"A": "1.50", "b": "t", "C": None, "D": "true", "E": "[1,2.0]"}
    assert items[1]["fields"] == {"z": "1e3"}


@pytest.mark.parametrize("body", ['{"a": 1} trailing', '{"data": [1, 2', "", "NaN", '{"a": Infinity}', None])
def test_invalid_bodies(body):
    assert parse_document(body)["valid"] is False


def test_bare_array_and_missing_data():
    assert json.loads(parse_document('[{"a": "1"}, "x"]')["items_json"]) == [{"pos": 0, "fields": {"a": "1"}}]
    doc = parse_document('{"clientName": "Y", "data": {"not": "a list"}}')
    assert doc["valid"] and json.loads(doc["items_json"]) == []


CASES = [
    ("corrupt_export_files", exports.CORRUPT_EXPORT_FILES_SQL),
    ("resolve_db_exports", exports.RESOLVE_DB_EXPORTS_SQL),
    ("resolve_portal_exports", exports.RESOLVE_PORTAL_EXPORTS_SQL),
    ("latest_portal_export", exports.LATEST_PORTAL_EXPORT_SQL),
    ("run_history", exports.RUN_HISTORY_SQL),
    ("latest_comparison", exports.LATEST_COMPARISON_SQL),
    ("run_coverage", exports.RUN_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, duck_small, name, sql):
    ok, msg = compare(getattr(exports, name)(spark, small_dir), duck_small, sql)
    assert ok, msg


def test_scan_round_trips_every_valid_document(spark, small_dir, duck_small):
    """Brute force: parse each body in Python and compare the scanned rows."""
    scanned = {(r["file_path"], r["pos"]): dict(r["fields"]) for r in exports.export_file_scan(spark, small_dir).collect()}
    expected = {}
    for path, folder, body in duck_small.execute("SELECT file_path, folder, body FROM export_files").fetchall():
        if folder not in ("db", "portal"):
            continue
        doc = parse_document(body)
        if doc["valid"]:
            for item in json.loads(doc["items_json"]):
                expected[(path, item["pos"])] = item["fields"]
    assert scanned == expected
