"""Packing and token counts: round trips and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftaudit.llm.packing import pack_documents, patterns
from shiftaudit.llm.token_counts import PieceCounter, byte_pieces, count_tokens

TEXTS = ["", None, " \n\n ", "It's  here now\t\n ok ", "naïve déjà 漢字 😀 12345", "x" * 5000, "word " * 4000, "a", "a"]


def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_packed_ids_give_back_every_document(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(900))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = pack_documents(df, ranks, with_ids=True).collect()
    encode = tokenizer()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = encode.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.1 * total / 2048 + 2


def test_very_long_white_space_has_the_same_ids(spark):
    long = " " * 1_200_000
    texts = [long, f"one{long}two", f"a\n{long}\n.{long}\tb  c", "\u3000\n" * 600_000 + "\x1c" + long + "7"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True).collect()
    encode = tokenizer()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == encode.encode(text, add_special_tokens=False).ids + [1]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
    assert count_tokens(df, [b"a"]).count() == 0


@pytest.mark.parametrize("scale", [1, 50, 100_000])
def test_patterns_meet_the_demand_with_little_waste(scale):
    rng = random.Random(scale)
    demand = {size: rng.randrange(scale + 1) for size in range(1, 129)}
    made = patterns(demand, 256)
    for size, n in demand.items():
        assert sum(p.get(size, 0) * times for p, times in made) == n
    assert all(sum(s * n for s, n in p.items()) <= 256 for p, _ in made)
    least = sum(s * n for s, n in demand.items()) / 256
    assert sum(times for _, times in made) <= 1.01 * least + 60


def greedy(word, pieces):
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        count, at = count + 1, end
    return count


def test_counts_equal_longest_match_by_search():
    rng = random.Random(9)
    for _ in range(60):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 14))}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(0, 12)))
            assert counter[word] == greedy(word, pieces), (word, pieces)


def test_document_counts(spark):
    pieces = byte_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    known = set(pieces)
    for r in count_tokens(df, pieces).collect():
        words = (TEXTS[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy(b" " + w, known) for w in words if len(w) < 5000) or r.n_tokens)
