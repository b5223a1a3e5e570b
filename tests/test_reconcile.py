"""Reconciliation against a plain-Python version of the same rules, and metamorphic checks."""

from __future__ import annotations

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from shiftaudit.operators import reconcile as C
from shiftaudit.plans import reconcile
from shiftaudit.sources.export_docs import parse_document

SPACE = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
HEADERS = set(C.HEADER_WORDS)


def trim(s):
    return (s or "").strip(SPACE)


def blank(v):
    return v is None or trim(v) == ""


def pick(fields, names):
    for n in names:
        if not blank(fields.get(n)):
            return fields[n]
    for n in names:
        same = [v for k, v in fields.items() if k.lower() == n.lower()]
        if same and not blank(same[-1]):
            return same[-1]
    return None


def text(fields, names):
    for n in names:
        if fields.get(n):
            return trim(fields[n])
    for n in names:
        same = [v for k, v in fields.items() if k.lower() == n.lower()]
        if same and same[-1]:
            return trim(same[-1])
    return ""


def num(v):
    s = "".join(ch for ch in (v or "") if ch not in "%," + SPACE)
    m = re.match(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s)
    if not m:
        return 0.0
    x = float(m.group(0))
    return x if math.isfinite(x) else 0.0


def first_num(fields, names):
    for n in names:
        p = pick(fields, [n])
        if p is not None:
            return num(p)
    return 0.0


def key_part(s):
    s = re.sub("[\u200b-\u200d\ufeff]", "", s or "")
    return re.sub(f"[{SPACE}]+", " ", trim(s)).lower()


def normalise(fields, side):
    rec = {"rm": text(fields, ["RM"]), "dm": text(fields, ["DM"]), "store_name": text(fields, ["StoreName"])}
    if side == "db":
        rec["user_name"] = text(fields, ["UserName", "userName", "username", "User_Name", "employeename", "employeeName", "EmployeeName", "employee_name"])
        rec["net_hours"] = first_num(fields, ["NetHours", "NetCameraHours", "CameraNetHours"])
        rec["camera_net_hours"] = first_num(fields, ["CameraNetHours", "NetCameraHours", "NetHours"])
        p = pick(fields, ["MonitoredPercent"])
        if p is not None:
            rec["monitored_percent"] = num(p)
        else:
            md, td = num(pick(fields, ["MonitorDays"])), num(pick(fields, ["TotalDays"]))
            rec["monitored_percent"] = math.floor(md / td * 10000 + 0.5) / 100 if td > 0 else 0.0
    else:
        rec["user_name"] = text(fields, ["UserName", "userName", "username"])
        cam = first_num(fields, ["CameraNetHours"])
        n = pick(fields, ["NetHours"])
        rec["net_hours"] = num(n) if n is not None else cam
        rec["camera_net_hours"] = cam
        rec["monitored_percent"] = first_num(fields, ["MonitoredPercent"])
    rec["key"] = key_part(rec["store_name"]) + "_" + key_part(rec["user_name"])
    return rec


def noise(r):
    low = [r[c].lower() for c in ("user_name", "store_name", "rm", "dm")]
    if r["user_name"] == "":
        return "empty user"
    if "total" in low[0] or "total" in low[1]:
        return "total"
    if any(v in HEADERS for v in low):
        return "header"
    return None


def brute_force(pairs, bodies):
    diffs, stats = {}, {}
    for (run_id, cid), (db_path, portal_path) in pairs.items():
        sides = {}
        for side, path in (("db", db_path), ("portal", portal_path)):
            doc = parse_document(bodies[path])
            items = json.loads(doc["items_json"]) if doc["valid"] else []
            recs = [normalise(i["fields"], side) for i in items]
            kept = [r for r in recs if noise(r) is None]
            first = {}
            for r in kept:
                first.setdefault(r["key"], r)
            sides[side] = (kept, first)
        (db_kept, db), (p_kept, portal) = sides["db"], sides["portal"]
        counts = {"DIFFERENT": 0, "DB_ONLY": 0, "PORTAL_ONLY": 0}
        for key in list(db) + [k for k in portal if k not in db]:
            d, p = db.get(key), portal.get(key)
            if p is None:
                status = "DB_ONLY"
            elif d is None:
                status = "PORTAL_ONLY"
            else:
                text = any(key_part(d[f]) != key_part(p[f]) for f in ("rm", "dm", "store_name", "user_name"))
                nums = any(abs(d[f] - p[f]) > 0.01 for f in ("net_hours", "camera_net_hours", "monitored_percent"))
                if not (text or nums):
                    continue
                status = "DIFFERENT"
            counts[status] += 1
            diffs[(run_id, cid, key)] = status
        stats[(run_id, cid)] = (len(db_kept), len(p_kept), sum(counts.values()), counts["DIFFERENT"],
                                counts["DB_ONLY"], counts["PORTAL_ONLY"],
                                len(db_kept) - counts["DIFFERENT"] - counts["DB_ONLY"])
    return diffs, stats


@pytest.fixture(scope="module")
def inputs(spark, small_dir, duck_small):
    r = reconcile.ReconcileInputs(spark, small_dir)
    db = {(x["run_id"], x["companyid"]): x["file_path"] for x in r.db_files.collect()}
    portal = {(x["run_id"], x["companyid"]): x["file_path"] for x in r.portal_files.collect()}
    pairs = {k: (db[k], portal[k]) for k in db if k in portal}
    bodies = dict(duck_small.execute("SELECT file_path, body FROM export_files").fetchall())
    return r, pairs, bodies


def test_differences_match_brute_force(inputs):
    r, pairs, bodies = inputs
    expected, _ = brute_force(pairs, bodies)
    _, _, diffs = r.reconciled()
    got = {(x["run_id"], x["companyid"], x["key"]): x["status"] for x in diffs.collect()}
    assert got == expected


def test_stats_match_brute_force(inputs):
    r, pairs, bodies = inputs
    _, expected = brute_force(pairs, bodies)
    kept, _, diffs = r.reconciled()
    got = {(x["run_id"], x["companyid"]): tuple(x[c] for c in ("total_db_records", "total_portal_records", "differences",
                                                                "different", "db_only", "portal_only", "matching"))
           for x in C.reconcile_stats(r.pairs, kept, diffs).collect()}
    assert got == expected


def _records(spark, rows):
    schema = ("run_id bigint, companyid bigint, side string, pos int, rm string, dm string, store_name string, "
              "user_name string, net_hours double, camera_net_hours double, monitored_percent double")
    return C.with_key(spark.createDataFrame(rows, schema))


def test_tolerance_collision_and_duplicates(spark):
    db = [(1, 1, "db", 0, "R", "D", "S", "ann", 1.01, 10.01, 0.02),
          (1, 1, "db", 1, "R", "D", "a_b", "c", 1.0, 1.0, 1.0),
          (1, 1, "db", 2, "R", "D", "S", "ann", 9.0, 9.0, 9.0),       # repeated key: first kept
          (1, 1, "db", 3, "R", "D", "S", "Store Total", 1.0, 1.0, 1.0)]
    portal = [(1, 1, "portal", 0, "R", "D", "S", "ANN", 1.00, 10.00, 0.01),
              (1, 1, "portal", 1, "R", "D", "a", "b_c", 1.0, 1.0, 1.0)]
    recs = _records(spark, db + portal)
    kept, first, diffs = C.reconcile(recs)
    out = {x["key"]: x for x in diffs.collect()}
    assert out["s_ann"]["status"] == "DIFFERENT"
    assert out["s_ann"]["summary"] == 'NetHours: DB="1.01" Portal="1"'
    # Keys collide: store 'a_b' + user 'c' meets store 'a' + user 'b_c', and differ in store and user.
    assert out["a_b_c"]["summary"] == 'StoreName: DB="a_b" Portal="a"; UserName: DB="c" Portal="b_c"'
    stats = C.reconcile_stats(recs.select("run_id", "companyid").distinct(), kept, diffs).first()
    assert (stats["total_db_records"], stats["matching"]) == (3, 1)


def test_self_comparison_and_swap(spark, inputs):
    r, _, _ = inputs
    recs = r.records
    db_only = recs.where(F.col("side") == "db")
    mirrored = db_only.unionByName(db_only.withColumn("side", F.lit("portal")))
    _, _, diffs = C.reconcile(mirrored)
    assert diffs.count() == 0
    swapped = recs.withColumn("side", F.when(F.col("side") == "db", "portal").otherwise("db"))
    a = {(x["run_id"], x["companyid"], x["key"]): x["status"] for x in r.reconciled()[2].collect()}
    b = {(x["run_id"], x["companyid"], x["key"]): x["status"] for x in C.reconcile(swapped)[2].collect()}
    flip = {"DB_ONLY": "PORTAL_ONLY", "PORTAL_ONLY": "DB_ONLY", "DIFFERENT": "DIFFERENT"}
    assert {k: flip[v] for k, v in a.items()} == b


def test_members_are_tried_in_order_and_a_blank_one_wins(spark):
    rows = [(1, {"UserName": " ", "username": "Ann"}), (2, {"UserName": "", "employeename": "Y", "employeeName": "X"}), (3, {"EMPLOYEE_NAME": "Z", "username": None}),
            (4, {"EmployeeName": "E", "employee_name": "F"}), (5, {"userName": "G", "username": "H", "NetHours": " ", "NetCameraHours": "7"})]
    df = spark.createDataFrame(rows, "pos int, fields map<string,string>")
    got = {r.pos: (r.user_name, r.net_hours) for r in C.normalise_db_rows(df, ["pos"]).collect()}
    assert got == {1: ("", 0.0), 2: ("Y", 0.0), 3: ("Z", 0.0), 4: ("E", 0.0), 5: ("G", 7.0)}
    portal = {r.pos: r.user_name for r in C.normalise_portal_rows(df, ["pos"]).collect()}
    assert portal == {1: "", 2: "", 3: "", 4: "", 5: "G"}


def test_noise_accounting_and_repeated_keys(spark):
    sides = [("db", i, u, s) for i, (u, s) in enumerate([("ann", "S"), ("", "S"), ("bob", "Sub Total"), ("User Name", "S"), ("Ann ", "s")])]
    recs = _records(spark, [(1, 1, side, i, "R", "D", s, u, 1.0, 1.0, 1.0) for side, i, u, s in [*sides, ("portal", 0, "total", "S")]])
    assert {(r.side, r.pos): r.reason for r in C.noise_rows(recs).collect()} == {
        ("db", 1): "empty user", ("db", 2): "total", ("db", 3): "header", ("portal", 0): "total"}
    assert {tuple(r)[2:] for r in C.filter_accounting(recs).collect()} == {("db", 5, 2, False), ("portal", 1, 0, True)}
    assert [tuple(r)[2:] for r in C.duplicate_keys(C.kept_records(recs)).collect()] == [("db", "s_ann", 2, 0)]
