"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

The join treats small and large sets differently:

* a *light* set (few shingles) lists all its subsets of the sizes that a
  partner must share with it; two light sets that link have a subset in common;
* a *heavy* set is looked up in inverted lists of its rarest shingles; as a
  partner lacks only a few of its shingles, one of those is in both.

The boundary between them is the largest size at which listing subsets costs
no more than scanning lists.  Before the lists are built, sets that have more
shingles of their own than a link allows are set aside: they link with nothing.
All tests are exact, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftaudit.llm.components import components
from shiftaudit.llm.storage import stored
from shiftaudit.llm.words import hash_runs, hash_words, scramble

# What one entry of an inverted list costs, in subsets listed.
LIST_ENTRY_COST = 8


def shared_sizes(size: int, percent: int) -> set[int]:
    """Numbers of shingles that a set of ``size`` shares at least with its partners, over all partner sizes."""
    partners = range(-(-size * percent // 100), size * 100 // percent + 1)
    return {-(-percent * (size + other) // (100 + percent)) for other in partners}


def light_boundary(percent: int) -> int:
    """The largest set size for which listing subsets is cheaper than scanning inverted lists."""
    size = 1
    while (sum(comb(size, c) for c in shared_sizes(size, percent))
           <= LIST_ENTRY_COST * (size * (100 - percent) // 100 + 1)):
        size += 1
    return size - 1


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each document, range by range."""
    for first, hashes, heads in hash_words(column, lower=True):
        runs = hash_runs(hashes, words)
        yield first, [np.unique(runs[a:b - words + 1]) if b - a >= words else hash_runs(hashes[a:b], max(b - a, 1))
                      for a, b in zip(heads[:-1], heads[1:], strict=True)]


def _set_rows(words: int, keep_one_in: int):
    """Arrow map: documents -> id, set id, set size, and the shingles whose hash is a multiple of ``keep_one_in``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                ids = np.array([scramble(scramble(s).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(s)))[0] for s in sets], np.uint64)
                kept = sets if keep_one_in == 1 else [s[s % np.uint64(keep_one_in) == 0] for s in sets]
                ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(sets)), pa.array(ids.view(np.int64)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*kept, np.zeros(0, np.uint64)]).view(np.int64))),
                ], ["doc_id", "set_id", "n_shingles", "shingles"])
    return rows


SET_SCHEMA = "doc_id long, set_id long, n_shingles long, shingles array<long>"


def _subset_rows(percent: int):
    """Arrow map: light sets -> a key for each subset that a partner may share."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for owner, shingles in enumerate(batch.column("shingles").to_pylist()):
                parts = scramble(np.array(shingles, np.int64).view(np.uint64))
                for size in shared_sizes(len(parts), percent):
                    if size <= len(parts):
                        picks = np.array(list(combinations(range(len(parts)), size)))
                        found = scramble(parts[picks].sum(axis=1, dtype=np.uint64) + np.uint64(size))
                        keys.append(found)
                        owners.append(np.full(len(found), owner))
            if keys:
                owners = pa.array(np.concatenate(owners))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), *(batch.column(c).take(owners) for c in ("set_id", "n", "own"))],
                    ["key", "set_id", "n", "own"])
    return rows


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to pairs ``(a, b)`` of set ids the sets' sizes and how many shingles they share."""
    side = lambda s: sets.select(F.col("set_id").alias(s), F.col("shingles").alias(f"set_{s}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("shared")))


def _links(shared, n_a, n_b, percent: int):
    """Whether sets of these sizes link if they share that many."""
    return 100 * shared >= percent * (n_a + n_b - shared)


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of the same group, enough to connect every group.

    ``sets``: ``set_id``, ``shingles`` (distinct).  Returns ``(a, b)``.  Where
    two sets link, returned pairs connect them; a pair itself may be joined
    only through other members of its group.
    """
    tokens = sets.select("set_id", F.explode("shingles").alias("key"))
    shared = F.col("lists") > 1
    # One row per shared shingle, and one per set that says how many shingles are its own alone.
    counts = stored(tokens.groupBy("key").agg(F.count("*").alias("lists"), F.min("set_id").alias("set_id"))
                    .groupBy(F.when(shared, F.col("key")).alias("key"), F.when(~shared, F.col("set_id")).alias("set_id"))
                    .agg(F.max("lists").alias("lists"), F.count("*").alias("own")), "shingle-counts")
    own = counts.where("key is null").select("set_id", "own")
    spare = F.floor(F.size("shingles") * (100 - percent) / F.lit(100))
    sized = (sets.join(own, "set_id", "left").na.fill(0, ["own"])
             .select("set_id", "shingles", F.size("shingles").cast("long").alias("n"), "own").where(F.col("own") <= spare))
    sized = stored(sized, "linkable-sets")
    boundary = light_boundary(percent)

    subsets = sized.where(F.col("n") <= boundary).mapInArrow(_subset_rows(percent), "key long, set_id long, n long, own long")
    rarest = Window.partitionBy("set_id").orderBy("lists", "key")
    lists = (sized.where(100 * F.col("n") > percent * boundary)
             .select("set_id", "n", "own", F.explode("shingles").alias("key"))
             .join(counts.where("key is not null").select("key", "lists"), "key")
             .withColumn("place", F.row_number().over(rarest))
             .where(F.col("place") + F.col("own") <= F.floor(F.col("n") * (100 - percent) / F.lit(100)) + 1)
             .select("key", "set_id", "n", "own"))
    entries = stored(subsets.union(lists), "list-entries")

    # First every set against the one of its list that has least of its own ...
    leaders = (entries.groupBy("key").agg(F.min(F.struct("own", "set_id")).alias("m"), F.count("*").alias("entries"))
               .where("entries > 1").select("key", F.col("m.set_id").alias("leader")))
    led = entries.join(leaders, "key").withColumns({"a": F.least("set_id", "leader"), "b": F.greatest("set_id", "leader")})
    compared = stored(_compared(led.where("a <> b").select("a", "b").distinct(), sized), "leader-pairs")
    links = compared.where(_links(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")

    # ... then the sets under one leader that these links leave in different groups.  What two sets share lies within
    # what both share with their leader, or else among the shingles that are neither the leader's nor a set's own.
    roots = components(links)
    rooted = lambda df, node, root: (df.join(roots.select(F.col("node").alias(node), F.col("root").alias(root)), node, "left")
                                     .withColumn(root, F.coalesce(root, node)))
    members = rooted(led.select("leader", "set_id", "n", "own", "a", "b").distinct(), "set_id", "root")
    open_lists = members.groupBy("leader").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("leader")
    rest = (members.join(open_lists, "leader").join(compared, ["a", "b"], "left")
            .join(roots.select(F.col("node").alias("leader"), F.col("root").alias("lead_root")), "leader", "left")
            .withColumns({"shared": F.coalesce("shared", F.col("n") - F.col("own")), "lead_root": F.coalesce("lead_root", "leader")}))
    rest = stored(rest.select("leader", "set_id", "root", "lead_root", "n", "shared", (F.col("n") - F.col("own") - F.col("shared")).alias("loose")), "open-lists")
    best = rest.groupBy("leader").agg(F.max("shared").alias("most_shared"), F.max("loose").alias("most_loose"), F.min("n").alias("least_n"))
    most = F.least("shared", "most_shared") + F.least("loose", "most_loose")
    seeking = rest.where("root <> lead_root").join(best, "leader").where(_links(most, F.col("n"), F.col("least_n"), percent))
    both = F.least("x.shared", "y.shared") + F.least("x.loose", "y.loose")
    more = (seeking.alias("x").join(rest.alias("y"), F.col("x.leader") == F.col("y.leader"))
            .where((F.col("x.root") != F.col("y.root")) & _links(both, F.col("x.n"), F.col("y.n"), percent))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
            .join(compared, ["a", "b"], "left_anti"))
    found = _compared(more, sized).where(_links(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
    return roots.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")).union(found)


def group_similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, n_shingles, component_id``, one row per input row.

    A document's set holds the distinct runs of ``words`` words (A-Z in lower
    case); a shorter text is one shingle; a text without words, or a null one,
    has none and links with nothing.  A row without ``doc_id`` links only with
    equal sets, and has a component only through them.  Two documents link when 100 times the
    size of the intersection is at least ``percent`` times that of the union.
    ``component_id`` is the smallest ``doc_id`` that links reach.  Equal rows
    each keep a row; other columns are ignored.

    Sets are known by a 64-bit id of their content: two different sets are
    taken for the same with a chance of 2**-64 a pair.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # One shingle hash in so many is enough to see that a set has too much of its own.
    keep_one_in = max(1, 60 // (100 - percent)) if percent < 100 else 60
    known = stored(docs.mapInArrow(_set_rows(words, keep_one_in), SET_SCHEMA), "shingle-sets")
    filled = known.where("n_shingles > 0")
    own = (filled.select("set_id", F.explode("shingles").alias("key"))
           .groupBy("key").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).where("set_id = other")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    linkable = (classes.join(own, "set_id", "left")
                .where(F.coalesce("own", F.lit(0)) <= F.floor(F.col("n") * (100 - percent) / F.lit(100))).select("doc_id"))
    texts = docs.join(linkable, "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(_set_rows(words, 1), SET_SCHEMA).where("n_shingles > 0")
                  .select("set_id", "shingles"), "full-sets").dropDuplicates(["set_id"])
    roots = components(similar_sets(sets, percent)).withColumnRenamed("node", "set_id")
    rooted = (known.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
              .join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")))
    first = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (rooted.join(first, "root", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-identical documents: three-word shingles, similarity of 0.9 or more."""
    return group_similar_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), words=3, percent=90)
