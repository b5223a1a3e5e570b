"""Packing of tokenised documents into sequences of one length.

A document longer than a sequence gives whole sequences and a remainder, of
which half a sequence is cut off where it is longer than that: pieces over half
a length would often find no partner.  How the pieces share sequences is a cutting-stock problem: a pattern says
how many pieces of each length class fit together.  Column generation solves
its linear program over the histogram of lengths, which has a fixed number of
classes whatever the size of the corpus; a knapsack over the dual prices finds
each new pattern.  The patterns' counts are rounded down, the few pieces left
are packed first-fit, and Spark then hands every piece, by its rank within its
class, a place in one of the patterns.
"""

from __future__ import annotations

import base64
import os
import re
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
# Length classes of the histogram; a piece counts as the upper end of its class.
CLASSES = 256
# Rounds of column generation; each round's patterns pack everything, later ones with less padding.
MOST_ROUNDS = 4000
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The look-ahead of SPLIT fails on about a million white-space characters in a row, so such runs are taken out from this length on.
LONG_RUN = 500_000
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


@cache
def _encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Text -> ids."""
    import tiktoken

    pairs = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    usual, space = (tiktoken.Encoding(name, pat_str=split, mergeable_ranks=pairs, special_tokens={}).encode_ordinary
                    for name, split in (("ranks", SPLIT), ("space", r"\s+")))

    def encode(text: str) -> list[int]:
        if len(text) < LONG_RUN:
            return usual(text)
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # As in SPLIT, the last white-space character before a word isn't part of the run.
            end = run.end() - (run.end() < len(text))
            ids += usual(text[at:run.start()]) + space(text[run.start():end])
            at = end
        return ids + usual(text[at:])
    return encode


def _piece_rows(ranks: bytes, capacity: int, with_ids: bool):
    """Arrow map: documents -> pieces of at most ``capacity`` tokens."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks)
        for batch in batches:
            out = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u4")
                whole = len(ids) // capacity * capacity
                starts = [*range(0, whole, capacity), *range(whole, len(ids), capacity // 2)]
                for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                    piece = ids[start:end].tobytes()
                    for column, value in zip(out, (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in out[:5]), pa.array(out[5], pa.binary())],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
    return rows


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The dearest multiset of pieces that fits (unbounded knapsack), as its value and a count per size."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.searchsorted(sizes, room, "right")
        if fits:
            offers = value[room - sizes[:fits]] + prices[:fits]
            pick = int(offers.argmax())
            if offers[pick] > value[room] + 1e-12:
                value[room], choice[room] = offers[pick], pick
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], counts


def patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: count}`` and how often to use each, for ``demand`` pieces of each size."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], float)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    for _ in range(MOST_ROUNDS):
        value, new = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        change, used = inverse @ new, np.maximum(inverse @ wanted, 0)
        ratio = np.full(len(sizes), np.inf)
        ratio[change > 1e-9] = used[change > 1e-9] / change[change > 1e-9]
        out = int(ratio.argmin())
        columns[:, out] = new
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    times = np.floor(np.maximum(np.linalg.solve(columns, wanted), 0) + 1e-6).astype(np.int64)
    left, found = wanted.astype(np.int64), []
    for column, n in zip(columns.T.astype(np.int64), times, strict=True):
        n = min([int(n), *(left[column > 0] // column[column > 0])])
        if n > 0:
            left -= n * column
            found.append(({int(s): int(c) for s, c in zip(sizes, column, strict=True) if c}, n))
    while left.any():
        room, one = capacity, {}
        for i in range(len(sizes) - 1, -1, -1):
            n = min(int(left[i]), room // int(sizes[i]))
            if n:
                one[int(sizes[i])], left[i], room = n, left[i] - n, room - n * int(sizes[i])
        again = min(int(left[int(np.searchsorted(sizes, s))]) // n for s, n in one.items())
        for s, n in one.items():
            left[int(np.searchsorted(sizes, s))] -= again * n
        found.append((one, 1 + again))
    return found


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """``doc_id, text`` -> the pieces of all documents and their places in sequences of ``capacity`` tokens.

    ``ranks_file`` holds a byte-pair vocabulary as ranks; it is read on the
    driver.  A document's ids end with id 1; a null text is that id alone.
    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, ``offset``, and with ``with_ids`` the ids themselves as
    little-endian 32-bit numbers.  Each id is in exactly one piece.  Repeated
    rows are packed as often as they come; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_piece_rows(ranks, capacity, with_ids),
                                    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"), "pieces")
    unit = max(1, capacity // CLASSES)
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / unit).cast("int"))
    classes = {r["size"]: r["count"] for r in pieces.groupBy("size").count().collect()}
    slots, sequence, taken = [], 0, dict.fromkeys(classes, 0)
    for pattern, times in patterns(classes, capacity // unit):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + each * times, each, sequence))
            taken[size] += each * times
        sequence += times
    # At most a few thousand rows: one for each size in each pattern.
    slots = spark.createDataFrame(slots, "slot_size int, first long, last long, each long, sequence long")
    ties = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    ranked = total_before(pieces, "size", unit_hash("doc_id", "start", "ids_crc32"), F.lit(1), "rank", ties)
    placed = (ranked.join(F.broadcast(slots), (F.col("size") == F.col("slot_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
              .withColumn("sequence_id", F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return placed.select(*columns, F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), *["ids"] * with_ids)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks)
