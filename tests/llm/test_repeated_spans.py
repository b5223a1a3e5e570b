"""Removal of repeated word sequences against a count of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shiftaudit.llm import repeated_spans
from shiftaudit.llm.repeated_spans import remove_repeated_spans, window_edges
from shiftaudit.llm.storage import stored


def brute_force(rows, window):
    split = [(text or "").encode().split() for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, split, strict=True):
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts with shared passages, copies, and periodic runs."""
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(40)}" for _ in range(rng.choice([9, 10, 11, 25, 60]))] for _ in range(6)]
    rows = []
    for i in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [f"w{rng.randrange(500)}" for _ in range(rng.randrange(30))]
            if rng.random() < 0.1:
                words += ["la", "lo"][: rng.choice([1, 2])] * rng.randrange(30)
        rows.append((i, "".join(w + rng.choice([" ", "  ", "\n", "\t"]) for w in words)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, rows[5][1]), (103, rows[5][1]), (104, "é " * 50)]
    return rows


def test_removed_words_equal_a_count_of_all_windows(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, start int, edge string")
    got = remove_repeated_spans(df, window=10, digest=True)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()), key=str) == brute_force(rows, 10)


def test_text_keeps_its_spacing_and_other_columns(spark):
    shared = " ".join(f"s{i}" for i in range(12))
    df = spark.createDataFrame([(1, f"One\n\n {shared}\ttail  end", "a"), (2, f"{shared}", "b"), (3, "left  alone\n", "c")],
                               "doc_id long, text string, source string")
    got = {r.doc_id: (r.source, r.text, r.n_removed) for r in remove_repeated_spans(df, window=10).collect()}
    assert got == {1: ("a", "One\n\n tail  end", 12), 2: ("b", "", 12), 3: ("c", "left  alone\n", 0)}


def test_texts_without_an_id_may_share_a_short_hash(spark):
    passage = " ".join(f"s{i}" for i in range(12))
    made = spark.range(400_000).select((F.col("id") % 2).alias("odd"), F.concat(F.col("id").cast("string"), F.lit(" "), F.lit(passage)).alias("text"))
    made = made.withColumn("text", F.when(F.col("odd") == 1, F.concat(F.split("text", " ")[0], F.lit(" alone"))).otherwise(F.col("text")))
    one = lambda odd: F.max(F.when(F.col("odd") == odd, F.col("text")))
    pair = made.groupBy(F.hash("text")).agg(one(0).alias("a"), one(1).alias("b")).where("a is not null and b is not null").first()
    texts = [pair.a, pair.b, passage, "x y"]
    df = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    got = sorted(tuple(r)[1:] for r in remove_repeated_spans(df, window=10, digest=True).select("doc_id", "n_words", "n_removed", "kept_sha256").collect())
    assert got == sorted(r[1:] for r in brute_force([(None, t) for t in texts], 10))


def test_the_first_copy_can_stay(spark):
    rows = made_up_rows(4)
    df = spark.createDataFrame([(d, t, "x") for d, t in rows if d != 103], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in remove_repeated_spans(df, window=10, keep_first=True).collect()}
    places = {}
    for doc_id, text in sorted((d, t or "") for d, t in rows if d != 103):
        words = text.split()
        for i in range(len(words) - 9):
            places.setdefault(tuple(words[i:i + 10]), []).append((doc_id, i))
    gone = {(d, j) for found in places.values() for d, i in found[1:] for j in range(i, i + 10)}
    for doc_id, text in rows:
        if doc_id != 103:
            assert (got[doc_id].text or "").split() == [w for j, w in enumerate((text or "").split()) if (doc_id, j) not in gone]


def test_a_text_that_repeats_a_phrase_compares_each_different_window_once(spark, monkeypatch):
    held = {}
    monkeypatch.setattr(repeated_spans, "stored", lambda df, name: held.setdefault(name, stored(df, name)))
    rows = [(i, f"a{i} b{i} " + "la lo " * (100 + i) + f"c{i}") for i in range(5)] + [(5, "x " * 300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_spans(df, window=10, digest=True)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()) == brute_force(rows, 10)
    compared = {r.doc_id: r.codes for r in held["texts-to-cut"].select("row.doc_id", "codes").collect()}
    assert len(compared[5]) == 1 and all(2 <= len(codes) <= 5 for i, codes in compared.items() if i < 5)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_window_edges_finds_the_first_smallest():
    values = np.array([5, 3, 9, 3, 7, 1, 1, 8], np.uint64) << np.uint64(40)
    assert window_edges(values, 3).tolist() == [1, 1, 3, 5, 5, 5]
