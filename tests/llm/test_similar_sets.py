"""Groups of near-identical texts against a comparison of all pairs."""

import random

from shiftaudit.llm.similar_sets import group_similar_texts, light_boundary, shared_sizes

SPACES = " \t\n\v\f\r"


def brute_force(rows, words, percent):
    """{doc_id: (n_shingles, component_id)} from all pairs of small sets."""
    sets = {}
    for doc_id, text in rows:
        tokens = "".join(c.lower() if "A" <= c <= "Z" else " " if c in SPACES else c for c in text or "").split(" ")
        tokens = [t for t in tokens if t]
        n = max(1, len(tokens) - words + 1)
        sets[doc_id] = {tuple(tokens[i:i + words]) for i in range(n)} if tokens else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            union = sets[a] | sets[b]
            if union and 100 * len(sets[a] & sets[b]) >= percent * len(union):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def rows_with_copies(seed, count=60):
    """Made-up texts of many lengths with chains of edited copies."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            tokens = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**6)}"
            if rng.random() < 0.3:
                tokens.append("Tail")
        else:
            tokens = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 2, 3, 4, 8, 12, 15, 20, 40, 120, 400]))]
        texts.append(" ".join(tokens))
    return texts


def check(spark, rows, words, percent):
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, key string, root int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(df, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_groups_equal_all_pairs(spark):
    texts = rows_with_copies(1, 150) + [None, "", " \n", "A b", "a\vB", "É é", "é É", "one", "ONE", "x " * 400, "X " * 401]
    check(spark, [(i * 3 % 1000, t) for i, t in enumerate(texts)], 3, 90)


def test_five_word_shingles_at_eighty_percent(spark):
    check(spark, list(enumerate(rows_with_copies(2, 150))), 5, 80)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert group_similar_texts(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (4, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in group_similar_texts(twice, 3, 90).collect())
    assert rows == [(0, 1, 1), (1, 1, 1), (1, 1, 1), (4, 0, 4)]


def test_subset_sizes_cover_every_partner():
    for percent in (80, 90):
        for a in range(1, 40):
            for b in range(a, 40):
                need = next((o for o in range(a + 1) if 100 * o >= percent * (a + b - o)), None)
                if need is not None:
                    assert need in shared_sizes(a, percent) and need in shared_sizes(b, percent)
        assert light_boundary(percent) >= 3
