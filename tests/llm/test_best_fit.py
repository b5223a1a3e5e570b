"""Best-fit packing: ids as the tokenizer gives them, every limit kept, few sequences."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftaudit.llm.best_fit import fill, pack_whole_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, " \n\n ", "It's  HERE now\t\n ok 's 'Sand -'s ''re 're've'll'x 'v", "naïve déjà 漢字 😀 12345 ²½ΑΣ ΑΣ.", "é \x85\xa0x\x1cy z <|endoftext|>",
         "՘new \U00033479 letters", "x" * 3000, "word " * 9000, "a", "a", "they're '", "'", "'r", "x'l"]


def packed(spark, **limits):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice(["we're", "7up", "don't,", "über", "a-b", "'Tis"]) for _ in range(rng.randrange(700))) for _ in range(80)]
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, rank string")
    return texts, pack_whole_documents(df, VOCABULARY, with_ids=True, **limits).collect()


@pytest.mark.parametrize("limits", [{}, {"tokens": 1000, "documents": 3}, {"tokens": 2000, "attention": 1_000_000}])
def test_documents_come_back_whole_and_limits_hold(spark, limits):
    texts, rows = packed(spark, **limits)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    tokens = limits.get("tokens", 4096)
    longest = min(tokens, int(limits.get("attention", tokens**2) ** 0.5))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
        assert [(r.piece, r.start) for r in own] == [(n, n * longest) for n in range(-(-len(ids) // longest))]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= tokens and len(places) <= limits.get("documents", tokens)
        assert sum(n * n for _, n in places) <= limits.get("attention", tokens**2)


def one_by_one(lengths, limits):
    """Best fit on single pieces: the number of sequences opened."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        need = (length, 1, length * length)
        fits = [r for r in rooms if all(a >= b for a, b in zip(r, need, strict=True))]
        if not fits:
            fits = [list(limits)]
            rooms.append(fits[0])
        best = min(fits, key=lambda r: sum(((a - b) / c) ** 2 for a, b, c in zip(r, need, limits, strict=True)))
        best[:] = [a - b for a, b in zip(best, need, strict=True)]
    return len(rooms)


@pytest.mark.parametrize("limits", [(100, 100, 10_000), (100, 4, 10_000), (100, 100, 4000)])
def test_groups_are_placed_as_single_pieces_would_be(limits):
    rng = random.Random(1)
    for _ in range(20):
        longest = int(min(limits[0], limits[2] ** 0.5))
        lengths = [min(longest, 1 + int(rng.expovariate(0.05))) for _ in range(rng.randrange(1, 400))]
        counts = {n: lengths.count(n) for n in lengths}
        held, ranks = {}, dict.fromkeys(counts, 0)
        for length, first, last, each, sequence in fill(counts, limits):
            assert first == ranks[length] and (last - first) % each == 0
            ranks[length] = last
            for rank in range(first, last):
                held.setdefault(sequence + (rank - first) // each, []).append(length)
        assert ranks == counts
        assert all(sum(s) <= limits[0] and len(s) <= limits[1] and sum(n * n for n in s) <= limits[2] for s in held.values())
        assert len(held) == one_by_one(lengths, limits)


def test_empty_table(spark):
    assert pack_whole_documents(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
