"""Mixing to targets and shuffling into shards, on rows the tests make up."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shiftaudit.llm.mixing import mix_sources
from shiftaudit.llm.sharding import _hypergeometric, communication_matrix, shuffle_into_shards


def expected_targets(sizes, weights, share, most):
    """Targets by repeated resharing."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full, target = share * sum(sizes.values()), {}, {}
    while True:
        rest = {s: weight[s] for s in names if s not in full}
        target = {s: (budget - sum(full.values())) * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: most * sizes[s] for s, t in target.items() if t > most * sizes[s]}
        if not over:
            return target | full
        full |= over


def mixing_rows():
    rows = [(i, "w " * (i % 37), f"s{i % 7}" if i % 7 else "s0") for i in range(300)]
    rows += [(1000 + i, "a b c", None) for i in range(4)] + [(2000, None, "s1"), (2001, "", "empty"), (2002, "x " * 3000, "s2")]
    return rows + [(5000 + i, "h " * 40, "hot") for i in range(200)]


@pytest.mark.parametrize("cut", [True, False])
def test_sources_meet_their_targets(spark, cut):
    rows = mixing_rows()
    df = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, source string, size int")
    got = mix_sources(df, cut_last=cut).collect()
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.size and (r.passes > 0) == (r.taken > 0)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    wanted = expected_targets(sizes, (5, 2, 1), 1.5, 2)
    for source in sizes:
        assert target[source] == pytest.approx(wanted[source])
        assert abs(taken[source] - target[source]) <= (1 if cut else largest[source])
    again = mix_sources(df.repartition(5), cut_last=cut).collect()
    assert Counter((r.doc_id, r.taken) for r in got) == Counter((r.doc_id, r.taken) for r in again)


def test_heavier_documents_are_drawn_more_often(spark):
    from pyspark.sql import functions as F

    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), (F.col("id") % 2 + 0).cast("string").alias("source"))
    got = mix_sources(df, (1.0,), 0.3, 2, quality=F.when(F.col("doc_id") % 4 < 2, 5.0).otherwise(1.0)).where("taken > 0")
    heavy = got.where("doc_id % 4 < 2").count() / got.count()
    assert 0.68 < heavy < 0.86


def test_shards_are_exact_and_gapless(spark):
    rows = [(i, "t" * (i % 5), 1) for i in range(1003)] + [(7, "tt", 1), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shuffle_into_shards(df, 40).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = {(r.doc_id, r.text, r.shard, r.slot) for r in shuffle_into_shards(df.repartition(3), 40).collect()}
    assert again == {(r.doc_id, r.text, r.shard, r.slot) for r in got}


def test_matrix_has_the_law_of_a_random_permutation():
    counts = Counter(communication_matrix([3, 2], [2, 3], seed)[0][0] for seed in range(4000))
    assert counts[0] / 4000 == pytest.approx(0.1, abs=0.03)
    assert counts[1] / 4000 == pytest.approx(0.6, abs=0.04)
    large = communication_matrix([3 * 10**9, 10**9], [2 * 10**9, 2 * 10**9], 1)
    assert [sum(r) for r in large] == [3 * 10**9, 10**9] and [sum(c) for c in zip(*large, strict=True)] == [2 * 10**9] * 2


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(df).count() == 0
    assert shuffle_into_shards(df, 4).count() == 0


def test_draws_from_billions_of_rows_follow_the_exact_law():
    rng = np.random.default_rng(3)
    # With so many rows, 10 draws at a chance of 1 in 100 are all but binomial: 0.43 % give two or more.
    few = [_hypergeometric(rng, 4 * 10**7, 396 * 10**7, 10) for _ in range(20_000)]
    assert 50 < sum(n >= 2 for n in few) < 125
    many = [_hypergeometric(rng, 10**9, 39 * 10**9, 2 * 10**7) for _ in range(2000)]
    assert abs(np.mean(many) - 500_000) < 80 and 640 < np.std(many) < 760
