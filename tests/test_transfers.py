"""Transfers followed from the captured page to the database export, on made-up pages and messages."""

import datetime as dt
import json
import logging
import random

import pytest

from shiftaudit.operators import transfers as TR
from shiftaudit.plans import exports, transfers

DAY = dt.datetime(2026, 12, 10, 9, 0, tzinfo=dt.timezone.utc)
FIELDS = ["RM", "DM", "StoreName", "UserName", "NetHours", "CameraNetHours", "MonitoredPercent"]


def at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def page(*users):
    cells = lambda tag, values: "<tr>" + "".join(f"<{tag}>{v}</{tag}>" for v in values) + "</tr>"
    head = ["RM", "DM", "Store Name", "User Name", "Net Hours", "Camera Net Hours", "Monitored %"]
    return "<table id='rptGrid'>" + cells("th", head) + "".join(cells("td", ["R", "D", "S", u, 1, 1, "50%"]) for u in users) + "</table>"


def message(message_id, session, kind, minute, client=None, users=None, total=None, html=None):
    rows = None if users is None else [None if u is None else ("R", "D", "S", u, "1", "1", "50%") for u in users]
    return (message_id, at(minute), session, kind, client and f"Shop {client} & Co", client, None, FIELDS if kind == "start" else None, total, None, None, rows, html)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    from shiftaudit.sources.tables import SCHEMAS

    folder = str(tmp_path_factory.mktemp("transfers"))
    users = ["Ann", "Bob", "Bob", "Cy", "Store Total"]
    pages = [(1, 7, 500, at(-2000), "u", page("Old")), (2, 7, 500, at(0), "u", page(*users)), (3, 7, 501, at(60), "u", page("New")),
             (4, 8, 500, at(0), "u", "<p>Server error</p>"), (5, 9, 500, at(0), "u", page("Di")), (6, 10, 500, at(0), "u", page("Ed")), (7, 11, 500, at(0), "u", page("Flo"))]
    messages = [
        message(1, "a", "start", 0, "7", total=4), message(2, "a", "chunk", 1, users=[" ann ", "Bob", "Cy", "Zed", None]), message(3, "a", "finalize", 2, html="<table></table>"),
        message(4, "b", "start", 30, "7", total=4), message(5, "b", "chunk", 31, users=users), message(6, "b", "finalize", 32),
        message(7, "c", "start", 5, "8", total=0), message(8, "c", "finalize", 6),
        message(9, "d", "start", 5, "99", total=1), message(10, "d", "chunk", 6, users=["Ann"]), message(11, "d", "finalize", 7),
        message(12, "e", "start", 5, "9", total=1), message(13, "e", "chunk", 6, users=["Di"]), message(14, "e", "finalize", 7),
        message(15, "f", "start", 5, "10", total=1), message(16, "f", "chunk", 6, users=["Ed"]), message(17, "f", "finalize", 7),
        message(18, "g", "start", 5, None, total=1), message(19, "g", "finalize", 7)]
    row = lambda user, hours: {"RM": "R", "DM": "D", "StoreName": "S", "employeename": user, "NetCameraHours": hours, "MonitorDays": 1, "TotalDays": 2}
    db = {"Shop 7": [row("Ann", 1), row("Bob", 1), row("Cy", 3), row("Gus", 1)], "Shop 9": [row("di", 1)]}
    files = [(f"db/{n}", 500, "db", n.replace(" ", "") + ".json", at(0), json.dumps({"clientName": n, "data": rows})) for n, rows in db.items()]
    files.append(("db/broken", 500, "db", "Shop10.json", at(0), "{"))
    hubs = [(i, "A", f"Shop {i}", "d", "u", "h", 1) for i in (7, 8, 9, 10, 11)]
    for name, rows in (("report_pages", pages), ("chunk_messages", messages), ("export_files", files), ("hub_companies", hubs)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_rows_lost_and_added_on_the_way(spark, base, caplog):
    with caplog.at_level(logging.WARNING):
        got = {r.session_id: tuple(r)[2:] for r in transfers.transfer_page_check(spark, base).collect()}
    assert got == {"a": (2, 4, 4, 1, 1), "b": (2, 4, 4, 0, 0), "c": (4, 0, 0, 0, 0), "d": (None, None, 1, None, None),
                   "e": (5, 1, 1, 0, 0), "f": (6, 1, 1, 0, 0), "g": (None, None, 0, None, None)}
    assert "1 transfers lost rows" in caplog.text


def test_pages_are_followed_to_the_comparison(spark, base, tmp_path):
    got = {r.page_id: (r.session_id, r.outcome, r.differences) for r in transfers.transfer_audit(spark, base).collect()}
    assert got == {1: (None, "not transferred", None), 2: ("b", "mismatch", 2), 3: (None, "not transferred", None), 4: ("c", "no report table", None),
                   5: ("e", "passed", 0), 6: ("f", "no database export", None), 7: (None, "not transferred", None)}
    transfers.write_transfer_audit(spark, base, str(tmp_path), 1000)
    diffs = spark.read.parquet(f"{tmp_path}/transfer_differences").select("run_id", "companyid", "page_id", "key", "status").collect()
    assert {tuple(r) for r in diffs} == {(500, 7, 2, "s_cy", "DIFFERENT"), (500, 7, 2, "s_gus", "DB_ONLY")}


def test_documents_are_stored_once(spark, base, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        first = transfers.transfer_exports(spark, base, str(tmp_path)).orderBy("session_id").collect()
    assert "transfers brought fewer or more rows" in caplog.text
    a = first[0]
    assert (a.file_name, a.client_name, a.client_id, a.total_rows, a.transfer_method, a.transfer_time) == ("Shop7Co-report-3.json", "Shop 7 & Co", "7", 5, "chunked", "120.00s")
    assert a.headers == FIELDS and [r and r.UserName for r in a.data] == [" ann ", "Bob", "Cy", "Zed", None]
    assert (first[-1].client_name, first[-1].client_id, first[-1].data) == (None, "", [])
    files = spark.read.parquet(f"{tmp_path}/export_files.parquet")
    before = sorted(files.collect(), key=str)
    # What a stopped run leaves: a part of the documents.
    half = tmp_path / "half"
    files.where("finalize_message_id < 10").write.parquet(f"{half}/export_files.parquet")
    for folder in (tmp_path, half):
        assert transfers.transfer_exports(spark, base, str(folder)).orderBy("session_id").collect() == first
        assert sorted(spark.read.parquet(f"{folder}/export_files.parquet").collect(), key=str) == before
        assert [r.file_name for r in spark.read.parquet(f"{folder}/transfer_tables.parquet").collect()] == ["Shop7Co-report-3.json"]
    rows = exports.export_file_scan(spark, str(tmp_path)).where("file_name = 'Shop7Co-report-3.json'").orderBy("pos").collect()
    assert [(r.pos, r.fields["UserName"]) for r in rows] == [(0, " ann "), (1, "Bob"), (2, "Cy"), (3, "Zed")]


def test_newest_page_equals_a_search_through_all_pages(spark):
    rng = random.Random(3)
    pages = [(i, rng.randrange(3), at(rng.randrange(0, 9000, 7))) for i in range(120)]
    sessions = [(f"s{i}", i, rng.choice(["0", "1", "2", "x", None]), at(rng.randrange(0, 9000, 7))) for i in range(150)]
    got = TR.newest_page_before(spark.createDataFrame(sessions, "session_id string, finalize_message_id long, client_id string, started_at timestamp"),
                                spark.createDataFrame(pages, "page_id long, company_id long, captured_at timestamp")).collect()
    best = {s: max(((t, p) for p, c, t in pages if str(c) == client and t <= start), default=(None, None))[1] for s, _, client, start in sessions}
    assert {r.session_id: r.page_id for r in got} == best and len(got) == 150


def test_check_keeps_its_balance_on_the_tables(spark, small_dir):
    checked = transfers.transfer_page_check(spark, small_dir)
    assert checked.where("page_rows - missing_rows != received_rows - extra_rows").count() == 0
    assert checked.where("page_id is not null").count() > 0
