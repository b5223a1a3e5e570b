"""The documents that best match each of many short items, found by a search turned round.

The items, not the documents, are indexed: each term leads to the items that
hold it.  The documents stream past this index.  A first pass counts how common
the items' terms are, a second one scores each document for every item that it
shares a term with and keeps the best few documents per item and task.  Spark
then merges these short lists.  Items whose texts would make the index too
large to ship go in several blocks, each with passes of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Bytes of item text indexed at a time.
BLOCK_BYTES = 8 << 20
# Scores (documents x items) held at a time in a task.
MOST_SCORES = 1 << 16

# Letters, digits and all bytes beyond ASCII belong to terms; everything else separates them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, only A-Z lower-cased; null has none."""
    return (text or "").encode().translate(_FOLD).split()


class ItemIndex:
    """Inverted index over items: for each term, the items that hold it and how often."""

    def __init__(self, texts: list[str | None]):
        held: dict[bytes, dict[int, int]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(terms(text)).items():
                held.setdefault(term, {})[item] = times
        self.size = len(texts)
        self.number = {term: n for n, term in enumerate(held)}
        self.first = np.cumsum([0, *map(len, held.values())])
        self.items = np.array([i for found in held.values() for i in found], np.int64)
        self.times = np.array([n for found in held.values() for n in found.values()], np.int64)

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Multiply the entries by their terms' weights, given how many documents hold each term."""
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(n, 0) + 1))) for n in range(len(self.number))]
        self.times *= np.repeat(np.array(weights, np.int64), np.diff(self.first))

    def scores(self, found: list[tuple[int, int, int]], rows: int) -> np.ndarray:
        """Scores (``rows`` x items) from ``(row, term number, gain)`` of the documents' terms."""
        row, term, gain = np.array(found, np.int64).reshape(-1, 3).T
        start, count = self.first[term], self.first[term + 1] - self.first[term]
        entry = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        total = np.zeros(rows * self.size, np.int64)
        np.add.at(total, np.repeat(row, count) * self.size + self.items[entry], np.repeat(gain, count) * self.times[entry])
        return total.reshape(rows, self.size)


def _count_terms(index) -> Callable:
    """Arrow map: documents -> in how many documents each item term occurs; -1: documents with terms, -2: all their terms."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, seen = index.value.number, Counter()
        for batch in batches:
            for text in batch.column("text"):
                if all_terms := terms(text.as_py()):
                    seen.update(map(number.__getitem__, number.keys() & set(all_terms)))
                    seen[-1] += 1
                    seen[-2] += len(all_terms)
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen.keys(), pa.int64()), "n": pa.array(seen.values(), pa.int64())})
    return rows


def _best_documents(index, documents: int, all_terms: int, most: int) -> Callable:
    """Arrow map: documents -> per item the ``most`` best of this task."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        number, at_once = items.number, max(1, MOST_SCORES // max(1, items.size))
        # Per item, best first; a score of 0 marks a free place.
        best = np.zeros((2, items.size, most), np.int64)

        def merge(ids: list[int], found: list[tuple[int, int, int]]) -> None:
            nonlocal best
            both = np.empty((2, items.size, most + len(ids)), np.int64)
            both[:, :, :most] = best
            both[0, :, most:], both[1, :, most:] = items.scores(found, len(ids)).T, ids
            order = np.lexsort((both[1], -both[0]))[:, :most]
            best = np.take_along_axis(both, order[None], axis=2)

        ids, found = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = terms(text.as_py())
                counts = Counter(own)
                share = 25 + 75 * len(own) * documents // max(1, all_terms)
                found += [(len(ids), number[t], 10**9 * counts[t] // (1000 * counts[t] + 8 * share)) for t in number.keys() & counts.keys()]
                ids.append(doc_id)
                if len(ids) == at_once:
                    merge(ids, found)
                    ids, found = [], []
        merge(ids, found)
        item, place = np.nonzero(best[0])
        yield pa.RecordBatch.from_pydict({"item": pa.array(item), "doc_id": pa.array(best[1, item, place]), "score": pa.array(best[0, item, place])})
    return rows


def search_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``doc_id, text`` and ``item_id, text`` -> each item's ``most`` best documents: ``item_id, rank, doc_id, score``.

    A document scores for each term of the item, repeats included: more the
    rarer the term is among the documents, the more often the document holds
    it, and the shorter the document is.  Only scores above 0 count; equal
    scores go by ``doc_id``.  Texts that are null or hold no term match nothing.
    Rows of ``docs`` with the same id are separate documents; those without an
    id count in the statistics but can't be named, so they are not listed.
    Repeated rows of ``items`` count once; an id with several texts has one
    list for each.  Ids are returned as long; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = ItemIndex([r.text for r in part])
        shipped = spark.sparkContext.broadcast(index)
        counts = dict(docs.select("text").mapInArrow(_count_terms(shipped), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents, all_terms = counts.pop(-1, 0), counts.pop(-2, 0)
        index.weigh(documents, counts)
        best = docs.where("doc_id is not null").mapInArrow(
            _best_documents(spark.sparkContext.broadcast(index), documents, all_terms, most), "item long, doc_id long, score long")
        ids = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(part)], "item long, item_id long")
        best = best.join(F.broadcast(ids), "item").withColumn("block", F.lit(block))
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to find leaked test passages."""
    return search_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
