"""Ranked search against a plain reading of the scoring rule."""

import math
import random
import re
from collections import Counter

import pytest

from shiftaudit.llm import ranked_search
from shiftaudit.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, most=10):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    holding = Counter(term for _, own in held for term in set(own))
    rows = []
    for item, text in items:
        scored = []
        for doc_id, own in held:
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                tf = own.count(term)
                share = 100 - 75 + 75 * len(own) * n_docs // total if total else 0
                score += weight * (1000000000 * tf // (1000 * tf + 8 * share)) if tf else 0
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


def sample():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "漢字", "it's", "A-B", "x\x00y", "\xa0", "..."]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    docs = list(enumerate(texts)) + [(200 + i, texts[7]) for i in range(15)]
    docs += [(300, None), (301, ""), (302, " .\n"), (303, "w1 " * 30_000), (304, texts[3]), (304, texts[3]), (None, texts[5])]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(12)]
    return docs, items + [(20, None), (21, "nowhere"), (22, texts[7]), (None, "w1 w2 w2")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_equals_the_rule_applied_by_hand(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    docs, items = sample()
    df = spark.createDataFrame([(i, t, 1, "s") for i, t in docs], "doc_id long, text string, rank int, item string").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    key = lambda r: (r[0] is not None, r)
    found = [tuple(r) for r in search_documents(df, asked).collect()]
    hand = by_hand(docs, [i for i in items if i[0] is not None]) + by_hand(docs, [(-1, items[-1][1])])
    assert sorted(found, key=key) == sorted([(None if r[0] == -1 else r[0], *r[1:]) for r in hand], key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search_documents(docs, items).collect()] == [(1, 1, 1)]
