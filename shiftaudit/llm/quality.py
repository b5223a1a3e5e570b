"""A quality score for documents, learned from labels.

Each text is summed up in a few statistics of its characters and words.
Random Fourier features of these approximate a Gaussian kernel, so that ridge
regression on them can follow curved boundaries.  Every partition adds up its
part of the normal equations and Spark sums the parts; the driver solves one
small system.  Isotonic regression on labels set aside for it then turns the
raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.llm.storage import stored
from shiftaudit.llm.words import hash_words, text_buffers

FEATURES = 160
RIDGE = 1e-4
# The scale of the kernel, in standard deviations of the statistics.
WIDTH = 4.0
CALIBRATION_STEPS = 1000

_GROUPS = {
    "lower case": range(97, 123), "upper case": range(65, 91), "digits": range(48, 58), "white space": (9, 10, 11, 12, 13, 32), "lines": (10,),
    "sentence marks": (33, 44, 46, 63), "other marks": [b for b in range(33, 127) if not chr(b).isalnum() and b not in (33, 44, 46, 63)],
    "bars": (124,), "exclamations": (33,), "other scripts": range(128, 256),
}
_IN_GROUP = np.array([[b in own for own in _GROUPS.values()] for b in range(256)], float)
STATISTICS = len(_GROUPS) + 5


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of kinds of characters, lengths, and how often words repeat."""
    data, offsets = text_buffers(column)
    lengths = np.diff(offsets)
    counts = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], float).reshape(-1, 256)
    size = np.maximum(lengths, 1)[:, None]
    words, distinct, stutter = (np.zeros(len(column)) for _ in range(3))
    for first, hashes, heads in hash_words(column, lower=True):
        same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])[:len(hashes) + 1]
        for i, (a, b) in enumerate(zip(heads[:-1], heads[1:], strict=True), first):
            if b > a:
                words[i], distinct[i] = b - a, len(np.unique(hashes[a:b])) / (b - a)
                stutter[i] = (same[b - 1] - same[a]) / (b - a)
    return np.column_stack([np.sqrt(counts @ _IN_GROUP / size), np.log1p(lengths), np.log1p(words),
                            np.minimum(lengths / np.maximum(words, 1), 40), distinct * np.log1p(words), np.sqrt(stutter)])


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = text_statistics(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS), pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Kernel:
    """Random Fourier features of standardised statistics, beside the statistics themselves and a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        self.waves = rng.normal(size=(len(mean), FEATURES)) / WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(x)), x, np.sqrt(2 / FEATURES) * np.cos(x @ self.waves + self.phases)])


def _fit(labelled: DataFrame, kernel: Kernel) -> np.ndarray:
    """Ridge weights from the normal equations, which each partition adds up for its own rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([kernel(_matrix(batch.column("stats"))), batch.column("label").to_numpy(zero_copy_only=False)])
                total = total + z.T @ z
        if not np.isscalar(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    cells = labelled.select("stats", "label").mapInArrow(sums, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = 1 + len(kernel.mean) + FEATURES
    if not cells:
        return np.zeros(size)
    full = np.zeros((size + 1, size + 1))
    for i, j, value in cells:
        full[i, j] = full[j, i] = value
    rows = full[0, 0]
    return np.linalg.solve(full[:size, :size] + RIDGE * rows * np.eye(size), full[:size, size])


def isotonic(scores: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps closest to the shares ``good / counts``: the mean score and the level of each step."""
    steps = []
    for s, g, n in zip(scores, good, counts, strict=True):
        steps.append([s * n, g, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last, strict=True)]
    return np.array([s / n for s, _, n in steps]), np.array([g / n for _, g, n in steps])


def score_quality(docs: DataFrame, labels: DataFrame, calibrate: Column) -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier good) to ``docs``, which has ``doc_id`` and ``text``.

    ``labels``: ``doc_id`` and ``quality`` (0 or 1; others are ignored), of
    which the rows where ``calibrate`` holds fit the calibration and the rest
    the model.  Only the text is used for a score.  Null texts count as empty.
    Without labels every score is 0.5.  A column ``score`` is replaced.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = (labels.where(F.col("quality").isin(0, 1))
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("label"), calibrate.alias("aside")))
    labelled = stored(texts.mapInArrow(_statistics_rows, "doc_id long, stats array<double>").join(known, "doc_id"), "labelled-statistics")
    learn = labelled.where("not aside")
    shape = learn.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    kernel = weights = levels = None
    if shape[0] is not None:
        mean, spread = np.array(shape[:STATISTICS]), np.array(shape[STATISTICS:])
        kernel = Kernel(mean, np.where(spread > 1e-9, spread, 1.0))
        weights = _fit(learn, kernel)
        levels = _calibration(labelled.where("aside"), kernel, weights)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5)
            if kernel is not None and batch.num_rows:
                raw = kernel(text_statistics(batch.column("text"))) @ weights
                found = np.clip(np.interp(raw, *levels) if levels is not None else raw, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found)], ["row", "score"])

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "score"]).alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scores, f"row {rows.schema['row'].dataType.simpleString()}, score double").select("row.*", "score")


def _calibration(aside: DataFrame, kernel: Kernel, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Steps from raw scores to shares of good labels, fitted on counts over 1000 intervals of the raw score."""
    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = np.clip(kernel(_matrix(batch.column("stats"))) @ weights, -1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(np.floor((raw + 1) * (CALIBRATION_STEPS / 3)).astype(np.int64)), pa.array(raw), batch.column("label")],
                                                 ["step", "raw", "label"])

    found = (aside.select("stats", "label").mapInArrow(intervals, "step long, raw double, label double")
             .groupBy("step").agg(F.avg("raw"), F.sum("label"), F.count("*")).orderBy("step").collect())
    return isotonic(*np.array([r[1:] for r in found], float).T) if found else None


# A document is kept from this score on.
GOOD_FROM = 0.3


def id_remainder(doc_id: str = "doc_id") -> Column:
    """CRC-32 of the id as text, modulo 5: splits labels into folds."""
    return F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 5


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality score; labels of the fold 0 are held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(id_remainder() != 0)
    return (score_quality(docs, labels, calibrate=id_remainder() == 1)
            .select("doc_id", (id_remainder() == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))
