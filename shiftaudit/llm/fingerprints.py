"""Document fingerprints from chains of content words that follow common words.

A *spot* is a common word and the next two content words after it.  Common
words carry little meaning but occur all over running text, so spots sample a
text evenly and leave out menus and lists.  One content word in eight, chosen
by its hash, starts a spot as well, so that texts without common words have
some.  The fingerprint is the sorted set of the spots' 32-bit hashes, written
in hexadecimal; likeness is the Jaccard similarity of two such sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.llm.words import hash_words, scramble

# Common function words of English, German, French and Spanish.
COMMON_WORDS = """
the of and to in a is that it for on with as was at by this are from or an be not but which have had his they you he we
der die das und in zu den von mit ist im für auf ein eine nicht sich auch es an dem des er sie als aus bei nach wird
de la le et les des en un une du que est pour dans qui par sur pas au plus ne se ce il sont avec son ses
el los las y que por con para una no su al lo como más pero sus este ya entre cuando
""".split()
SPARE_STARTS = np.uint64(8)


def _known_hashes() -> np.ndarray:
    return np.unique(np.concatenate([h for _, h, _ in hash_words(pa.array(sorted(set(COMMON_WORDS))))]))


def spot_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct spot hashes of each text; a text without words has one of its own kind."""
    common, out = _known_hashes(), []
    for _, words, heads in hash_words(texts, lower=True):
        is_common = np.isin(words, common)
        content = np.flatnonzero(~is_common)
        starts = np.flatnonzero(is_common | (words % SPARE_STARTS == 0))
        after = np.searchsorted(content, starts, "right")
        ends = np.repeat(heads[1:], np.diff(heads))[starts]
        spots = words[starts]
        for step in range(2):
            place = np.append(content, len(words))[np.minimum(after + step, len(content))]
            spots = scramble(spots + np.where(place < ends, np.append(words, np.uint64(0))[place], np.uint64(step)))
        spots >>= np.uint64(32)
        cuts = np.searchsorted(starts, heads)
        for a, b, first, last in zip(cuts[:-1], cuts[1:], heads[:-1], heads[1:], strict=True):
            if b > a:
                out.append(np.unique(spots[a:b]))
            else:  # no spot: all words as one
                out.append(scramble(words[first:last].sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)) >> np.uint64(32))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sorted sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def written(spots: np.ndarray) -> str:
    return spots.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Replace or add ``fingerprint``; null texts count as empty, equal texts have equal fingerprints."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(map(written, spot_sets(batch.column("text"))), pa.string())],
                                             ["row", "fingerprint"])

    lean = docs.select(F.struct(*[c for c in docs.columns if c != "fingerprint"]).alias("row"), F.col("text").cast("string").alias("text"))
    return lean.mapInArrow(rows, f"row {lean.schema['row'].dataType.simpleString()}, fingerprint string").select("row.*", "fingerprint")


def matching_fingerprints(prints: DataFrame, percent: int = 80) -> DataFrame:
    """Links between different fingerprints whose likeness is ``percent`` or more: ``a, b, likeness``.

    Takes a column ``fingerprint``; equal ones count once.  Sets are put into
    classes of similar length, each also into the next class if partners may
    lie there.  Within a class, two sets are compared only if they share one of
    the first spots, of which a link allows only so many to be missing.
    """
    spots = F.transform(F.sequence(F.lit(0), (F.length("fingerprint") / 8).cast("int") - 1),
                        lambda i: F.conv(F.substring("fingerprint", i * 8 + 1, 8), 16, 10).cast("long"))
    sets = prints.select("fingerprint").where("length(fingerprint) > 0").distinct().withColumn("spots", spots).withColumn("n", F.size("spots"))
    level = lambda n: F.floor(F.log(n) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    first = F.slice("spots", 1, (F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1).cast("int"))
    keys = (sets.withColumn("length", F.explode(F.array(level(F.col("n")), level(F.col("n")) + 1)))
            .select("fingerprint", "n", "length", F.explode(first).alias("spot")))
    pairs = (keys.alias("x").join(keys.alias("y"), ["length", "spot"])
             .where((F.col("x.fingerprint") < F.col("y.fingerprint"))
                    & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")))
             .select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")).distinct())
    side = lambda name: sets.select(F.col("fingerprint").alias(name), F.col("spots").alias(f"{name}_spots"))
    shared = F.size(F.array_intersect("a_spots", "b_spots"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("likeness", shared / (F.size("a_spots") + F.size("b_spots") - shared))
            .where(F.col("likeness") >= percent / 100).select("a", "b", "likeness"))


def _with_neighbours(starts: np.ndarray):
    """Arrow map: put each document into its range of ids, and the first of each range also at the end of the range before."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy(zero_copy_only=False)
            part = np.maximum(np.searchsorted(starts, ids, "right") - 1, 0)
            first = np.flatnonzero(starts[part] == ids)
            take = pa.array(np.concatenate([np.arange(len(ids)), first]))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([part, (part[first] - 1) % len(starts)])), pa.array(np.repeat([False, True], [len(ids), len(first)])),
                *(batch.column(c).take(take) for c in ("place", "doc_id", "text"))], ["part", "is_next", "place", "doc_id", "text"])
    return rows


def _compared(pairs: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    """Result rows of documents, each given with the next one's text."""
    ids, texts, after = zip(*pairs, strict=True)
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, after, strict=True)]
    own, changed, following = (spot_sets(pa.array(x, pa.large_string())) for x in (texts, edited, after))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array(map(written, own), pa.string()), pa.array(map(written, changed), pa.string()),
        pa.array([likeness(a, b) for a, b in zip(own, changed, strict=True)]), pa.array([likeness(a, b) for a, b in zip(own, following, strict=True)]),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _neighbour_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map over sorted ranges: compare each document with its edited text and the next document."""
    last, pairs, size = None, [], 0
    for batch in batches:
        for part, is_next, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "is_next", "doc_id", "text")), strict=True):
            text = text or ""
            if last and last[0] == part:
                pairs.append((last[1], last[2], text))
                size += len(text)
            last = None if is_next else (part, doc_id, text)
            if size > 1_000_000:
                yield _compared(pairs)
                pairs, size = [], 0
    if pairs:
        yield _compared(pairs)


def fingerprints_under_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare.

    The edited text ends with the start of the next document (by ``doc_id``,
    ties by text, null first; after the last comes the first) in place of its
    own second half.  Documents travel once, into ranges of ids of about equal
    size; the first of each range is also sent to the range before.
    """
    lowest = -(2**63)
    lean = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("place"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = lean.agg(F.min("place"), F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()
    starts = np.unique(np.array([lowest if cuts[0] is None else cuts[0], *(cuts[1] or [])], np.int64))
    dealt = lean.mapInArrow(_with_neighbours(starts), "part long, is_next boolean, place long, doc_id long, text string")
    return dealt.repartition("part").sortWithinPartitions("part", "is_next", "place", "text").mapInArrow(
        _neighbour_rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they change with an edit."""
    return fingerprints_under_edits(spark.read.parquet(f"{base_dir}/documents.parquet"))
