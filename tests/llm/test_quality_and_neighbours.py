"""Held-out accuracy of the quality score, and recall of the neighbour search."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftaudit.llm.neighbours import nearest, similar_embeddings
from shiftaudit.llm.quality import isotonic, quality_scores, score_quality


def test_held_out_labels_are_told_apart(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = quality_scores(spark, base).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    auc = ((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean()
    kept = np.mean([r.predicted for r in rows if r.quality == 1])
    dropped = 1 - np.mean([r.predicted for r in rows if r.quality == 0])
    print("auc", auc, "good kept", kept, "bad dropped", dropped)
    assert auc > 0.97 and kept > 0.97 and dropped > 0.85


def test_odd_texts_and_missing_labels(spark):
    df = spark.createDataFrame([(1, "", 1.0), (2, None, 2.0), (2, None, 2.0), (3, "x" * 9000, 0.0), (None, "a b", 0.0)], "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in score_quality(df, none, F.lit(False)).collect()] == [0.5] * 5
    some = spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(df, some, F.lit(False)).collect())
    assert score_quality(df.limit(0), some, F.lit(False)).count() == 0


def test_isotonic_levels_rise():
    means, levels = isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([1, 0, 3, 4.0]), np.array([2, 2, 4, 4.0]))
    assert levels.tolist() == [0.25, 0.75, 1.0] and means == pytest.approx([0.15, 0.3, 0.4])


def exact(rows, k):
    valid = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in valid:
        if q % 50 == 0:
            scored = [(-(valid[q] * v).sum() / np.sqrt((valid[q] ** 2).sum()) / np.sqrt((v**2).sum()), i) for i, v in valid.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def test_small_tables_and_odd_vectors(spark):
    rows = [(i, [float(i % 7 - 3), 1.0, float(i % 3)]) for i in range(120)]
    rows += [(200, None), (250, [0.0, 0.0, 0.0]), (300, [1.0, None, 2.0]), (350, [float("nan"), 1.0, 1.0]), (400, [1.0, 2.0, float("inf")])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    for few in (df, df.where("vec_id in (0, 50, 51)"), df.limit(0)):
        got = {}
        for r in nearest(few, few.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        wanted = exact([(r.vec_id, r.embedding) for r in few.collect()], 5)
        assert {q: [s for _, s in v] for q, v in got.items()} == {q: pytest.approx([s for _, s in v]) for q, v in wanted.items() if v}


def test_recall_of_embeddings(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    wanted = exact(rows, 5)
    got = {}
    for r in similar_embeddings(spark, base).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    recall = np.mean([len(got[q] & {i for i, _ in v}) / len(v) for q, v in wanted.items()])
    print("recall", recall)
    assert recall >= 0.9


def test_each_length_is_searched_and_no_id_takes_two_ranks(spark):
    rows = [(0, [1.0, 0.0, 0.1])] * 7 + [(i, [1.0, i / 10, 0.0]) for i in range(1, 8)] + [(1, [1.0, 0.1, 0.0])] * 6
    rows += [(100, [1.0, 1.0]), (101, [1.0, 0.5]), (102, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(df, df.where("vec_id in (0, 100)"), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, i, i) for i in range(1, 6)] + [(100, 1, 101), (100, 2, 102)]
