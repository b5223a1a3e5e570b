"""Stages of the corpus pipeline on small tables."""

import random
from collections import Counter

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (4, a), (9, a + " more"), (5, b), (5, c), (3, c), (None, "alone"), (None, "alone"), (7, "x y"), (7, "x y"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(4, a), (5, b), (3, c), (None, "alone"), (7, "x y"), (8, None)], key=str)


def test_the_mix_prefers_documents_with_ordinary_words(spark):
    rows = [(i, " ".join(["word" if i % 2 else "w"] * 20), "web") for i in range(400)] + [(400, " ", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    times = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect())
    again = Counter(doc_id % 2 for doc_id, n in times.items() if n == 2)
    assert len(times) == 400 and sum(again.values()) == 200 and again[1] > 1.5 * again[0]


def test_every_stage_keeps_columns_of_any_name(spark, tmp_path):
    names = ["n_words", "n_removed", "row_key", "source_key", "passes", "again", "row", "score", "size", "target"]
    rng = random.Random(4)
    # Made-up texts: good ones of plain words, bad ones of single letters, a copy, a shared passage, odd rows.
    shared = " ".join(f"shared{i}" for i in range(60))
    text = lambda i: " ".join(rng.choice(["plain", "words", "about", f"things{rng.randrange(900)}"]) if i % 2 else rng.choice("xyz?!") for _ in range(80))
    rows = [(i, text(i), f"s{i % 3}") for i in range(200)]
    rows += [(300, rows[1][1], "s1"), (301, f"{text(1)} {shared}", "s1"), (302, f"{text(3)} {shared}", None), (303, "", "s1"), (304, None, "s2"), (None, text(5), "s0")]
    docs = spark.createDataFrame([(*r, 5, *names) for r in rows], "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    labels = [(i, i % 2, 0, "l") for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    held = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        held = stage(spark, held, str(tmp_path)).checkpoint()
        assert held.columns == docs.columns
        assert held.select(*names).distinct().collect() == [tuple(names)]
    kept = {r.doc_id: r.text for r in held.collect()}
    good = {i for i in range(200) if i % 2}
    assert len(kept.keys() & good) > 90 and not kept.keys() & (set(range(0, 200, 2)) | {300})
    assert sum("shared59" in t for t in kept.values()) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept)
