"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shiftaudit.llm import phrases
from shiftaudit.llm.phrases import mine_phrases


def by_hand(docs, least, most):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    dropped = set()
    for longer, a in found.items():
        for size in range(2, len(longer) - 1):
            for start in range(1, len(longer) - size + 1):
                inner = (longer[0], *longer[start:start + size])
                if 100 * a >= 80 * found[inner]:
                    dropped.add(inner)
    rows = {}
    for p, a in found.items():
        cuts = [(2000000 * a // (f[p[:k + 1]] + f[p[0], *p[k + 1:]]), k, f[p[:k + 1]], f[p[0], *p[k + 1:]]) for k in range(1, len(p) - 1)]
        if p not in dropped:
            score, _, left, right = min(cuts)
            rows.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -score)
                  for lang, own in rows.items() for rank, (score, a, p, left, right) in enumerate(sorted(own)[:most], 1))


def sample():
    rng = random.Random(2)
    words = ["the", "The", "of", "a", "new", "york", "city", "É", "é", "x\x00", "\xa0", "\x1c", "und", "it's"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "\x85"]
    text = lambda n: "".join(rng.choice([*words, "new york city"]) + rng.choice(marks) for _ in range(n))
    docs = [(rng.choice(["en", "en", "fr", None, "und"]), text(rng.randrange(80))) for _ in range(200)]
    return docs + [("en", None), ("en", ""), ("de", "..."), ("en", "a " * 20_000), ("en", docs[0][1]), ("en", docs[0][1]), ("fr", text(3000))]


@pytest.mark.parametrize("shard_bytes, pair_bits, most", [(6 << 20, 1 << 27, 2000), (500, 64, 40)])
def test_equals_a_plain_count(spark, monkeypatch, shard_bytes, pair_bits, most):
    docs = sample()
    df = spark.createDataFrame([(i, *d, 1) for i, d in enumerate(docs)], "phrase long, lang string, text string, n int").repartition(4)
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "PAIR_BITS", pair_bits)
    found = sorted(map(tuple, mine_phrases(df, least=12, most=most).collect()))
    assert found == by_hand(docs, 12, most)


def test_shards_hold_all_words_in_order(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 50)
    texts = ["one two. three" * 9, "x" * 200, None, "a b\nc"]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en", "fr", "en"], "text": texts})
    shards = list(phrases._shards(iter([batch])))
    assert len(shards) > 3
    words = [w for lang, own in shards for w in own if w != b"\xff"]
    assert b" ".join(words).decode().split() == " ".join(t.replace(".", " ") for t in texts if t).split()


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
