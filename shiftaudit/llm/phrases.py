"""Word sequences that occur together more often than their parts suggest.

Each task indexes its texts in shards of bounded size: the words' places in the
order of what follows them, and the word before each (a Burrows-Wheeler
transform over word numbers, ordered by as many words as a phrase may have).
All places of a phrase are an interval of that order.  Stepping from the
interval of a phrase to those of the words before it gives all phrases that
are one word longer, with their counts.  Spark sums the shards' counts.

Words and pairs are counted first.  A longer phrase can only be frequent if
all its pairs are, so a second pass follows frequent pairs alone, by a bit map
of them.  The map has a fixed size; where it marks too much, rare phrases are
counted in vain, and results stay the same.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftaudit.llm.storage import stored

LONGEST = 4
# Text indexed at a time; a longer document is cut between pieces.
SHARD_BYTES = 2 << 20
# Bits of the map of frequent pairs (16 MB).
PAIR_BITS = 1 << 27
_PAIR_FACTOR = 1_000_003
# Parts of a language that are ranked by themselves before its final order.
RANKING_PARTS = 256

_BREAK = b"\xff"
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256))


class PhraseIndex:
    """The places of all phrases of up to ``depth`` words in a list of words, in which ``_BREAK`` ends a piece."""

    def __init__(self, words: list[bytes], depth: int):
        coded = pa.array([_BREAK, *words], pa.binary()).dictionary_encode()
        self.names = coded.dictionary
        # Number 0 is the break.
        self.words = coded.indices.to_numpy().astype(np.int64)
        rank, width = self.words, 1
        while width < depth:
            after = np.concatenate([rank[width:], np.zeros(width, np.int64)])
            rank, width = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1], 2 * width
        self.order = np.argsort(rank, kind="stable")
        row = np.empty_like(self.order)
        row[self.order] = np.arange(len(row))
        self.before = self.words[self.order - 1]
        self.step_left = row[self.order - 1]

    def single(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Intervals of the single words; see ``longer``."""
        first = self.words[self.order]
        return self._intervals(np.flatnonzero(first), first, first)

    def longer(self, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From each row's phrase number (-1: none) to the phrases one word longer.

        Returns each row's new number, and per new phrase its first row and its
        count.  A phrase is kept if both the one without its first word and the
        one without its last word were.
        """
        rest = np.full(len(phrase), -1)
        held = (phrase >= 0) & (self.before > 0)
        rest[self.step_left[held]] = phrase[held]
        return self._intervals(np.flatnonzero((rest >= 0) & (phrase >= 0)), phrase, rest)

    @staticmethod
    def _intervals(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = np.full(len(start), -1)
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(start[rows]) != 0) | (np.diff(end[rows]) != 0)
        number[rows] = np.cumsum(new) - 1
        return number, rows[new], np.diff(np.append(np.flatnonzero(new), len(rows)))

    def texts(self, rows: np.ndarray, length: int) -> pa.Array:
        """The first ``length`` words of the given rows, joined by spaces."""
        words = [pc.take(self.names, pa.array(self.words[self.order[rows] + n])) for n in range(length)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a task's texts by language, in lists of bounded size."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            data, start = (text.as_py() or "").encode().translate(_FOLD), 0
            while start < len(data):
                end = data.find(b"\n", start + SHARD_BYTES) + 1 or len(data)
                held.setdefault(lang, []).extend(data[start:end].replace(b"\n", b" \xff ").split())
                held[lang].append(_BREAK)
                start, size = end, size + end - start
                if size >= SHARD_BYTES:
                    yield from held.items()
                    held, size = {}, 0
    yield from held.items()


def _counted(lang: str, texts: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    n = len(counts)
    return pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), n), texts, pa.repeat(pa.scalar(length, pa.int32()), n), pa.array(counts, pa.int64())],
                                      ["lang", "phrase", "length", "n"])


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map: texts -> counts of words and pairs; length 0 counts all words."""
    for lang, words in _shards(batches):
        index = PhraseIndex(words, 2)
        phrase, rows, counts = index.single()
        yield _counted(lang, pa.array([""]), 0, counts.sum(keepdims=True))
        yield _counted(lang, index.texts(rows, 1), 1, counts)
        _, rows, counts = index.longer(phrase)
        yield _counted(lang, index.texts(rows, 2), 2, counts)


def _longer_phrases(pairs) -> Callable:
    """Arrow map: texts -> counts of the phrases of three words and more whose pairs are all in the bit map."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = pairs.value
        for lang, words in _shards(batches):
            index = PhraseIndex(words, LONGEST)
            phrase, first, _ = index.longer(index.single()[0])
            codes = np.array([zlib.crc32(w) for w in index.names.to_pylist()], np.int64)
            at = index.order[first]
            place = (codes[index.words[at]] * _PAIR_FACTOR + codes[index.words[np.minimum(at + 1, len(index.words) - 1)]]) % PAIR_BITS
            kept = np.append((bits[place >> 6] >> (place & 63)) & 1 == 1, False)
            phrase = np.where(kept[phrase], phrase, -1)
            for length in range(3, LONGEST + 1):
                phrase, first, counts = index.longer(phrase)
                yield _counted(lang, index.texts(first, length), length, counts)
    return rows


def _pair_map(pairs: DataFrame) -> np.ndarray:
    """Bit map of the given pairs, put together by Spark; at most one row per 64 bits comes to the driver."""
    word = lambda n: F.crc32(F.split("phrase", " ")[n])
    place = F.pmod(word(0) * _PAIR_FACTOR + word(1), F.lit(PAIR_BITS))
    held = (pairs.select(place.alias("place")).groupBy(F.expr("place div 64").alias("slot"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits")).toArrow())
    bits = np.zeros(PAIR_BITS // 64, np.int64)
    bits[held["slot"].to_numpy()] = held["bits"].to_numpy()
    return bits


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang, text`` -> ``lang, phrase, length, n`` of the phrases of up to four words that occur ``least`` times; length 0 counts all words."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    total = lambda rows: docs.mapInArrow(rows, "lang string, phrase string, length int, n long").groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n"))
    short = stored(total(_words_and_pairs).where((F.col("n") >= least) | (F.col("length") == 0)), "short-phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(_pair_map(short.where("length = 2")))
    return short.unionByName(stored(total(_longer_phrases(pairs)).where(F.col("n") >= least), "long-phrases"))


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """``lang, text`` -> per language the ``most`` strongest phrases of two to four words.

    Words are split at spaces and tabs, only A-Z lower-cased; phrases don't run
    across line ends or any of ``.,;:!?``.  A phrase cut in two has the score
    2000000 * a / (l + r), rounded down, from its count and its parts' counts;
    its weakest cut decides.  A phrase is left out where one longer phrase
    accounts for 80 % of its occurrences or more.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the
    language's words.  A null language is ``und``; null and empty texts hold no
    words; repeated rows count as often as they come; other columns are ignored.
    """
    counts = phrase_counts(docs, least)
    found = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = lambda name, part: counts.where("length > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("tail"))
            .join(size("l", "head"), ["lang", "head"]).join(size("r", "tail"), ["lang", "tail"])
            .withColumn("score", F.expr("cast(a AS decimal(19, 0)) * 2000000 div (l + r)")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (found.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("covered")))
    kept = (weakest.join(inner, ["lang", "phrase"], "left")
            .where("covered IS NULL OR cast(covered AS decimal(19, 0)) * 100 < cast(a AS decimal(19, 0)) * 80")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = (kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
            .withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most))
    totals = counts.where("length = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
