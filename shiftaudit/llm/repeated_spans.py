"""Removal of long word sequences that occur more than once in a corpus.

An *edge* is a run of ``k`` words.  Of the edges under each window of
``window`` words, the one with the smallest hash stands for the window, so that
equal windows always have the same edge.  The windows of one text that follow
each other with equal edges form a *path* (which may pass the edge more than
once, as in "la la la").  Paths are formed within each text and compared whole,
by their hashes:

* an edge met once in the corpus needs no further look;
* where all occurrences of an edge lie on the same path (no branch), or a path
  occurs twice, the whole path is repeated and is kept as one row;
* only where paths branch, so at the ends of repeated passages, are single
  windows compared, each different one once for a text: where a text repeats
  a phrase over and over, its later places are known without the others.

The source coordinates (document, word) of all repeated windows then say
exactly which words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.llm.storage import stored
from shiftaudit.llm.words import hash_runs, hash_spans, hash_words, text_buffers, word_bounds

# Low bits of a packed value that hold a position; the rest holds the hash.
_PLACE_BITS = np.uint64(28)


def window_edges(edges: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` edges, the position of the one with the smallest hash (the first of equals)."""
    least = (edges >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(edges), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    return (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)


def _path_rows(window: int):
    """Arrow map: documents -> one row per path: where it starts, how many windows it has, its edge and its words."""
    k = (window + 1) // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, heads in hash_words(batch.column("text")):
                if len(words) < window:
                    continue
                edges = hash_runs(words, k)
                under = window_edges(edges, window - k + 1)
                owner = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
                begins = np.flatnonzero(owner[:len(under)] == owner[window - 1:])
                if not len(begins):
                    continue
                under, owner = under[begins], owner[begins]
                least = edges[under]
                new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])]))
                counts = np.diff(np.append(new, len(begins)))
                moves = np.concatenate([[0], np.cumsum(under[1:] != under[:-1])])
                places = 1 + moves[new + counts - 1] - moves[new]
                starts, docs = begins[new], owner[new]
                take = pa.array(docs + first)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(take), batch.column("text_hash").take(take),
                    pa.array((starts - heads[docs]).astype(np.int32)), pa.array(counts.astype(np.int32)),
                    pa.array(places.astype(np.int32)), pa.array(least[new].view(np.int64)),
                    pa.array(hash_spans(words, starts, counts + (window - 1)).view(np.int64)),
                ], ["doc_id", "text_hash", "start", "windows", "places", "edge", "path"])
    return rows


PATH_SCHEMA = "doc_id long, text_hash binary, start int, windows int, places int, edge long, path long"


def _covered(n_words: int, starts, counts, window: int) -> np.ndarray:
    """True for each word under one of the windows that begin at ``starts`` and the ``counts - 1`` words after."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, np.asarray(starts, np.int64), 1)
    np.add.at(change, np.asarray(starts, np.int64) + np.asarray(counts, np.int64) + (window - 1), -1)
    return np.cumsum(change[:-1]) > 0


def without_words(text: str, gone: np.ndarray) -> str:
    """``text`` without the marked words and the white space that follows each of them."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    new = np.flatnonzero(gone & ~np.concatenate([[False], gone[:-1]]))
    after = np.append(np.flatnonzero(~gone & np.concatenate([[False], gone[:-1]])), len(gone))[:len(new)]
    pieces, at, raw = [], 0, data.tobytes()
    for a, b in zip(starts[new], np.append(starts, len(raw))[after], strict=True):
        pieces.append(raw[at:a])
        at = b
    return b"".join([*pieces, raw[at:]]).decode()


def digest_of_words(text: str) -> str:
    """SHA-256 of the words of ``text``, joined by single spaces."""
    return hashlib.sha256(b" ".join(text.encode().split())).hexdigest()


def first_places(spots: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of windows at ascending ``spots``: each different one's first place, code and number of places, and all later places."""
    different, first, times = np.unique(codes, return_index=True, return_counts=True)
    return spots[first], different, times, np.delete(spots, first)


def _runs(spots: np.ndarray) -> list[dict[str, int]]:
    """Ascending places as runs of places that follow each other."""
    parts = np.split(spots, np.flatnonzero(np.diff(spots) != 1) + 1) if len(spots) else []
    return [{"start": int(p[0]), "windows": len(p)} for p in parts]


def _open_rows(window: int, digest: bool):
    """Arrow map: documents with their paths -> the finished text where nothing repeats, else the windows to compare."""
    whole_type = pa.list_(pa.struct([("start", pa.int32()), ("windows", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths = batch.column("text"), batch.column("paths")
            for first, words, heads in hash_words(texts):
                n = len(heads) - 1
                hashes = hash_runs(words, window)
                done, left, whole, at, codes, times = [], [], [], [], [], []
                for i, own in enumerate(paths.slice(first, n).to_pylist()):
                    text = texts[first + i].as_py()
                    finished = text is not None and digest and own is None
                    done.append(digest_of_words(text) if finished else digest_of_words("") if digest and text is None else None)
                    left.append(None if finished else text)
                    spots = [np.arange(p["start"], p["start"] + p["windows"]) for p in own or () if p["open"]]
                    spots = np.sort(np.concatenate([np.zeros(0, np.int64), *spots]))
                    *one_each, later = first_places(spots, hashes[heads[i] + spots])
                    for values, new in zip((at, codes, times), one_each, strict=True):
                        values.append(new)
                    whole.append(None if own is None else [p for p in own if not p["open"]] + _runs(later))
                ends = pa.array(np.cumsum([0, *map(len, at)], dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(first, n), pa.array(np.diff(heads)), pa.array(done, pa.string()), pa.array(left, pa.string()),
                    pa.array(whole, whole_type),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(at).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(codes).view(np.int64))),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int32))),
                ], ["row", "n_words", "done", "text", "whole", "at", "codes", "times"])
    return rows


def _cut_rows(window: int, digest: bool):
    """Arrow map: documents with repeated paths and windows -> number of words removed, and what is left."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, done, n, whole, at in zip(*(batch.column(c).to_pylist() for c in ("text", "done", "n_words", "whole", "repeated")), strict=True):
                runs = [(p["start"], p["windows"]) for p in whole or ()] + [(a, 1) for a in at or ()]
                if runs:
                    gone = _covered(n, *zip(*runs, strict=True), window)
                    text = without_words(text, gone)
                    removed.append(int(gone.sum()))
                else:
                    removed.append(0)
                kept.append(done or digest_of_words(text or "") if digest else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                schema=pa.schema([("row", batch.column("row").type), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))
    return rows


def text_hash() -> Column:
    """128 bits that tell texts with the same id, or without one, apart."""
    return F.unhex(F.md5("text"))


def remove_repeated_spans(docs: DataFrame, window: int = 35, digest: bool = False, keep_first: bool = False) -> DataFrame:
    """Every word under a window of ``window`` words that starts at two or more places in ``docs`` goes.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return, compared as they are.  All windows are
    judged on the input.  Returns the input's columns, with ``text`` holding
    what is left (its white space as it was), and ``n_words`` and ``n_removed``;
    with ``digest``, ``kept_sha256`` of the kept words joined by one space
    replaces ``text``.  A null text has no words and stays null.  Repeated rows
    count as places of their own.  The input must give the same rows when it is
    read again.
    """
    columns = [c for c in docs.columns if c != "text" and not digest or c == "doc_id"]
    docs = docs.select(F.struct(*columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       text_hash().alias("text_hash"))
    place = ["doc_id", "text_hash"]
    paths = stored(docs.select(*place, "text").mapInArrow(_path_rows(window), PATH_SCHEMA), "paths")
    edges = paths.groupBy("edge").agg(F.sum("places").alias("n")).where("n > 1").select("edge")
    repeated = stored(paths.join(edges, "edge"), "repeated-edges")

    known = stored(repeated.groupBy("edge", "path").agg(F.count("*").alias("n"), F.max("places").alias("places"), F.min(F.struct(*place, "start", "windows")).alias("one")), "distinct-paths")
    branching = known.groupBy("edge").agg(F.count("*").alias("paths"), F.max("places").alias("places")).where("paths > 1 or places > 1").select("edge")
    to_compare = known.join(branching, "edge").select("one.*", F.lit(True).alias("open"))
    again = F.lit(not keep_first) | ~F.struct(*place, "start", "windows").eqNullSafe(F.col("one"))
    whole = (repeated.join(known.where("n > 1").select("edge", "path", "one"), ["edge", "path"]).where(again)
             .select(*place, "start", "windows", F.lit(False).alias("open")))
    per_text = (to_compare.union(whole).distinct().groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
                .agg(F.collect_list(F.struct("start", "windows", "open")).alias("paths")))
    found = docs.join(per_text, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    row_type = docs.schema["row"].dataType.simpleString()
    texts = stored(found.select("row", "text", "paths").mapInArrow(
        _open_rows(window, digest), f"row {row_type}, n_words long, done string, text string, "
        "whole array<struct<start:int,windows:int>>, at array<int>, codes array<long>, times array<int>")
        .withColumn("text_hash", text_hash()), "texts-to-cut")

    windows = (texts.where(F.size("at") > 0)
               .select(F.col("row.doc_id").cast("long").alias("doc_id"), "text_hash", F.explode(F.arrays_zip("at", "codes", "times")).alias("w"))
               .select(*place, F.col("w.at").alias("at"), F.col("w.codes").alias("code"), F.col("w.times").alias("times")))
    twice = windows.distinct().groupBy("code").agg(F.sum("times").alias("n"), F.min(F.struct(*place, "at")).alias("one")).where("n > 1")
    again = F.lit(not keep_first) | ~F.struct(*place, "at").eqNullSafe(F.col("one"))
    spots = (windows.join(twice.select("code", "one"), "code").where(again).groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
             .agg(F.collect_set("at").alias("repeated")))
    touched = texts.where("whole is not null").join(
        spots, F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    parts = ["row", "text", "done", "n_words", "whole", "repeated"]
    rest = texts.where("whole is null").withColumn("repeated", F.lit(None).cast("array<int>"))
    out = touched.select(*parts).union(rest.select(*parts)).mapInArrow(
        _cut_rows(window, digest), f"row {row_type}, n_words long, n_removed long, kept string")
    return out.select("row.*", "n_words", "n_removed", F.col("kept").alias("kept_sha256" if digest else "text"))


def repeated_span_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated runs of 35 words leaves of each document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return remove_repeated_spans(docs.select("doc_id", "text"), window=35, digest=True)
