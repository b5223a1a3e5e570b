"""Mixing sources to target weights, with DataFrame functions only.

Each source gets a target in words.  It is filled with complete passes over
the source first; what a further pass would exceed is drawn without
replacement, heavier documents more likely: every document gets the key
``-ln(u) / weight`` (Efraimidis and Spirakis), and documents are taken in
order of their keys until the target is met.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftaudit.llm.running import total_before, unit_hash
from shiftaudit.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread_targets(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """``source_size, weight`` -> ``target``: ``share`` of all sizes by weight, at most ``most_passes`` times a source.

    What a source can't take goes to the others by weight, until none is over.
    A source with ratio ``most_passes * source_size / weight`` is full exactly
    if the level that the smaller ratios leave for the rest is at least its own.
    """
    ratio = Window.partitionBy(F.lit(0)).orderBy("full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    most = F.col("source_size") * most_passes
    found = (sources.withColumn("full_at", most / F.col("weight"))
             .withColumn("budget", F.sum("source_size").over(every) * share)
             .withColumn("left", F.col("budget") - F.coalesce(F.sum(most).over(ratio), F.lit(0.0)))
             .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ratio), F.lit(0.0)))
             .withColumn("is_full", F.col("left") / F.col("open") >= F.col("full_at"))
             .withColumn("level", F.min(F.when(~F.col("is_full"), F.struct("full_at", "source_key", (F.col("left") / F.col("open")).alias("level")))).over(every)))
    return found.withColumn("target", F.when(F.col("is_full"), most).otherwise(F.col("weight") * F.col("level.level")).cast("double"))


def mix_sources(docs: DataFrame, source_weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most_passes: int = 2,
                quality: Column | None = None, cut_last: bool = True, seed: int = 17) -> DataFrame:
    """Add to ``docs`` how many words the mix takes of each document.

    ``source_weights`` go round the sources in order of their names (null
    last).  ``quality`` is a positive weight of a document within its source;
    null or other values count as 1.  Adds ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``passes``, how many
    times the document begins in the mix.  The last document of a source is cut
    where the target is met, or with ``cut_last`` false is taken whole if its
    middle lies within the target.  Columns of these names are replaced.
    Documents without words are never taken.  Equal rows are taken alike, and
    reruns agree.
    """
    quality = F.lit(1.0) if quality is None else quality
    own = ["size", "source_size", "target", "taken", "passes"]
    columns = [c for c in docs.columns if c not in own]
    sized = docs.select(*columns, count_words(F.col("text")).alias("size"), quality.cast("double").alias("_quality"),
                        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t")).alias("_source"))
    names = sized.groupBy(F.col("_source").alias("source_key")).agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source_key")) - 1) % len(source_weights)
    weighted = names.withColumn("weight", F.element_at(F.array(*map(F.lit, source_weights)), (place + 1).cast("int")))
    targets = stored(spread_targets(weighted, share, most_passes).select("source_key", "source_size", "target"), "source-targets")

    weight = F.when((F.col("_quality") > 0) & (F.col("_quality") < float("inf")), F.col("_quality")).otherwise(1.0)
    key = -F.log(F.greatest(unit_hash(F.lit(seed), "doc_id", "text"), F.lit(1e-300))) / weight
    # The order of the keys as numbers from 0 to 1 that keep small weights apart.
    keyed = sized.withColumn("_draw", F.atan(F.log(key)) / math.pi + 0.5).withColumn("_text", F.xxhash64("text"))
    ordered = total_before(keyed, "_source", F.col("_draw"), F.col("size"), "_before", ["doc_id", "_text"])
    targets = targets.select(F.col("source_key").alias("_key"), "source_size", "target")
    joined = ordered.join(targets, F.col("_source") == F.col("_key"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - whole * F.col("source_size")).cast("long") - F.col("_before")
    if cut_last:
        part = F.greatest(F.lit(0), F.least(F.col("size"), left))
    else:
        part = F.when(2 * left > F.col("size"), F.col("size")).otherwise(0)
    return joined.select(*columns, "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"),
                         F.when(F.col("size") > 0, whole + (part > 0).cast("int")).otherwise(0).cast("int").alias("passes"))


def ordinary_words(text: Column) -> Column:
    """Weight of a document: 1 where its words have an ordinary length on average, else a fifth."""
    return F.when(F.try_divide(F.length(text), count_words(text)).between(3, 12), 1.0).otherwise(0.2)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, sources weighing 5, 2 and 1 in turn.

    Within a source, documents with words of ordinary length are five times as
    likely to be drawn as others.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs, quality=ordinary_words(F.col("text"))).drop("text", "source")
