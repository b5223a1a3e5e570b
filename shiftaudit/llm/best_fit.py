"""Packing of whole documents into as few sequences as possible, under several limits at once.

A sequence has room for tokens, for documents and for the cost of attention
(the squares of its pieces' lengths).  Pieces are placed longest first, each in
the sequence that it leaves with the least room, measured over all limits; a
new sequence is opened only when no open one takes the piece.

A piece's length decides what it needs, so the pieces of one length are placed
together, and sequences with equal contents are kept as one entry.  What is
placed centrally is therefore a histogram with one count per length, whatever
the size of the corpus.  Spark then hands every piece, by its rank among those
of its length, a place.
"""

from __future__ import annotations

import json
import math
import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftaudit.llm.running import total_before, unit_hash
from shiftaudit.llm.storage import stored

END_OF_DOCUMENT = 1
# Characters joined before they are split into words.
CHUNK_CHARS = 1 << 20
_SPACE, _LETTER, _NUMBER, _OTHER, _UNASSIGNED = range(5)


@cache
def _kinds() -> np.ndarray:
    """Per code point: white space, letter, number, anything else, or not assigned."""
    category = {"L": _LETTER, "N": _NUMBER}
    kinds = np.array([_UNASSIGNED if (c := unicodedata.category(chr(i))) == "Cn" else category.get(c[0], _OTHER) for i in range(0x110000)], np.uint8)
    kinds[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return kinds


def split_words(texts: list[str]) -> tuple[list[str], set[int]]:
    """Each text with every word followed by a space, and which texts hold unassigned characters.

    A word is a run of letters, one digit, a run of other characters, or an
    English ending such as 's.
    """
    codes = np.frombuffer(("\n".join(t.replace("\n", " ") for t in texts) + "\n").encode("utf-32-le"), np.uint32)
    kind = _kinds()[codes]
    starts = np.concatenate([[True], (kind[1:] != kind[:-1]) | (kind[1:] == _NUMBER)])
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    after = [codes[np.minimum(quotes + n, len(codes) - 1)] for n in (1, 2)]
    short = np.isin(after[0], [ord(c) for c in "stmd"])
    long = np.logical_or.reduce([(after[0] == ord(a)) & (after[1] == ord(b)) for a, b in ("re", "ve", "ll")])
    starts[quotes[short | long] + 1] = False
    ends = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    starts[ends[kind[ends] == _LETTER]] = True
    spaced = np.where((kind == _SPACE) & (codes != 10), np.uint32(32), codes)
    apart = np.insert(spaced, np.flatnonzero(starts), np.uint32(32)).tobytes().decode("utf-32-le")
    unusual = np.flatnonzero(kind == _UNASSIGNED)
    return apart.split("\n")[:-1], set(np.searchsorted(np.flatnonzero(codes == 10), unusual).tolist()) if len(unusual) else set()


@cache
def _encoder(vocabulary: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Texts -> ids, for a vocabulary of lower-case words with marked ends.

    The marked end of a word becomes a space byte, which no word holds, so that
    the vocabulary serves as plain ranks.
    """
    import tiktoken
    from tokenizers import Tokenizer

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    model = json.loads(vocabulary)
    special = {t["content"] for t in model["added_tokens"]}
    ranks = {}
    for token, rank in model["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix("</w>") or token
            ranks[bytes(byte[c] for c in body) + b" " * (body != token)] = rank
    encode = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True

    def ids(texts: list[str]) -> list[np.ndarray]:
        # Only final sigmas depend on their neighbours in str.lower.
        words, unusual = split_words([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts])
        return [np.array([*(plain.encode(t, add_special_tokens=False).ids if n in unusual else encode(w + " ")), END_OF_DOCUMENT], "<u4")
                for n, (t, w) in enumerate(zip(texts, words, strict=True))]
    return ids


def _piece_rows(vocabulary: str, longest: int, with_ids: bool) -> Callable:
    """Arrow map: documents -> pieces of at most ``longest`` tokens."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()]
            chunk = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(chunk)) + 1):
                out = [[] for _ in range(6)]
                for n, ids in zip(part, encode([texts[n] for n in part]), strict=True):
                    for piece, start in enumerate(range(0, len(ids), longest)):
                        held = ids[start:start + longest]
                        for column, value in zip(out, (doc_ids[n], piece, start, len(held), zlib.crc32(held), held.tobytes() if with_ids else None), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, [pa.int64()] * 5 + [pa.binary()], strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
    return rows


def fill(counts: dict[int, int], limits: tuple[int, int, int], weights: tuple[float, float, float] = (1, 1, 1)) -> list[tuple[int, int, int, int, int]]:
    """Best fit for ``{length: pieces}`` -> rows ``(length, first, last, each, sequence)``.

    The pieces of that length with ranks from ``first`` up to ``last`` go, ``each``
    at a time, into consecutive sequences from ``sequence`` on.  ``limits`` are
    tokens, documents and attention cost of a sequence.
    """
    full = np.array(limits, np.int64)
    room, start, size = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, placed = np.array([length, 1, length * length]), 0
        while left := counts[length] - placed:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if not len(fits):
                new = -(-left // int((full // need).min()))
                room, start, size = np.vstack([room, full]), np.append(start, opened), np.append(size, new)
                opened += new
                continue
            rest = (room[fits] - need) / full
            at = fits[(rest * rest @ np.array(weights)).argmin()]
            # A sequence just filled is the tightest fit for the next piece too, so it takes as many as it can.
            each = min(int((room[at] // need).min()), left)
            used = min(int(size[at]), left // each)
            places.append((length, placed, placed + each * used, each, int(start[at])))
            placed += each * used
            room, start, size = np.vstack([room, room[at] - each * need]), np.append(start, start[at]), np.append(size, used)
            start[at] += used
            size[at] -= used
            if not size[at]:
                room, start, size = np.delete(room, at, axis=0), np.delete(start, at), np.delete(size, at)
    return places


def pack_whole_documents(docs: DataFrame, vocabulary_file: str, tokens: int = 4096, documents: int | None = None, attention: int | None = None,
                         weights: tuple[float, float, float] = (1, 1, 1), with_ids: bool = False) -> DataFrame:
    """``doc_id, text`` -> the pieces of all documents and their places in sequences.

    A sequence holds at most ``tokens`` tokens, pieces of at most ``documents``
    documents, and squares of piece lengths up to ``attention``; what is not
    given limits nothing.  ``weights`` say how much room left under each limit
    counts when a sequence is chosen.  Only documents too long for a sequence
    are cut.  ``vocabulary_file`` (a tokenizers file of lower-case words with
    marked ends) is read on the driver.  A document's ids end with id 1; a null
    text is that id alone.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``, and with ``with_ids`` the ids themselves as
    little-endian 32-bit numbers.  Repeated rows are packed as often as they
    come; other columns are ignored.
    """
    spark = docs.sparkSession
    limits = (tokens, documents or tokens, attention or tokens * tokens)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_piece_rows(vocabulary, min(tokens, math.isqrt(limits[2])), with_ids),
                                    "doc_id long, piece long, start long, length long, ids_crc32 long, ids binary"), "whole-pieces")
    # One count per length, of which there are at most as many as a sequence has tokens.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(fill(counts, limits, weights), "held long, first long, last long, each long, sequence long")
    ranked = total_before(pieces, "length", unit_hash("doc_id", "start", "ids_crc32"), F.lit(1), "rank", ["doc_id", "start", "ids_crc32"])
    placed = (ranked.join(F.broadcast(places), (F.col("length") == F.col("held")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
              .withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), *["ids"] * with_ids)


def whole_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, whole where they fit, in sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), vocabulary)
