"""Requested audit runs: equal to one audit for each run, and near names equal to comparing every two."""

import datetime as dt
import random

from shiftaudit.operators import reconcile as C
from shiftaudit.plans import audit


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_a_comparison_of_every_two(spark):
    rng = random.Random(5)
    # Made-up short names over few letters, so that many are near each other.
    names = lambda: sorted({"".join(rng.choice("abé𝒳") for _ in range(rng.randint(1, 9))) for _ in range(150)})
    rows = [(1, 2, f"db{n}", "DB_ONLY", f"Store  {n % 2}", name, None, None) for n, name in enumerate(names())]
    rows += [(1, 2, f"portal{n}", "PORTAL_ONLY", None, None, f" store {n % 2}", name.upper()) for n, name in enumerate(names())]
    rows += [(1, 3, "other client", "PORTAL_ONLY", None, None, "store 0", "ab"), (1, 2, "both", "DIFFERENT", "store 0", "ab", "store 0", "ab")]
    diffs = spark.createDataFrame(rows, "run_id bigint, companyid bigint, key string, status string, store_name string, user_name string, "
                                        "portal_store_name string, portal_user_name string")
    for most in (0, 1, 2, 3):
        got = sorted((r.db_key, r.portal_key, r.edits) for r in C.near_matches(diffs, most).collect())
        want = sorted((a[2], b[2], _edits(a[5], b[7].lower())) for a in rows if a[3] == "DB_ONLY" for b in rows
                      if b[3] == "PORTAL_ONLY" and b[1] == 2 and a[4][-1] == b[6][-1] and _edits(a[5], b[7].lower()) <= most)
        assert got == want
