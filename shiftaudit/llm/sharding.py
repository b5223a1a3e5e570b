"""A uniform shuffle of all rows into shards of exact size, with DataFrame functions only.

In a uniform random order, how many rows of a partition fall into each shard
follows a multivariate hypergeometric law.  That matrix of counts (partitions x
shards) is drawn first.  Each partition then puts its rows in random order and
deals them out by its row of the matrix, and each shard puts what it gets in
random order again.  Rows move once, and no shard's size is left to chance.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shiftaudit.llm.running import total_before, unit_hash

# Partitions that rows are dealt from, each permuted in one task.
PARTITIONS = 2048


def split_evenly(total: int, parts: int) -> list[int]:
    """``parts`` numbers that add up to ``total`` and differ by at most one."""
    return [total // parts + (i < total % parts) for i in range(parts)]


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among ``good``.

    NumPy draws up to a billion rows.  Beyond, the law is summed up from the
    ratios of neighbouring probabilities, over all counts that a double can tell
    from impossible ones.
    """
    total = good + bad
    if not drawn or not good:
        return 0
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, drawn))
    mean = drawn * (good / total)
    spread = (mean * (bad / total) * ((total - drawn) / max(1, total - 1))) ** 0.5
    low, high = max(0, drawn - bad, int(mean - 12 * spread) - 60), min(good, drawn, int(mean + 12 * spread) + 60)
    k = np.arange(low, high, dtype=float)
    logs = np.concatenate([[0.0], np.cumsum(np.log((good - k) / (k + 1) * ((drawn - k) / (bad - drawn + k + 1))))])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return min(high, low + int(np.searchsorted(chances, rng.random() * chances[-1], "right")))


def communication_matrix(partition_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Random counts with these row and column sums, as a uniform permutation of all rows gives them."""
    rng, left, matrix = np.random.default_rng(seed), list(shard_sizes), []
    for size in partition_sizes:
        others, row = sum(left), []
        for room in left:
            others -= room
            row.append(_hypergeometric(rng, room, others, size))
            size -= row[-1]
        left = [a - b for a, b in zip(left, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, key: tuple[str, ...] = ("doc_id",), seed: int = 23) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps) to each row.

    Sizes of shards differ by at most one row.  The random order depends on
    ``key`` and ``seed`` alone, so reruns agree; rows with equal keys should be
    equal.  Columns named ``shard`` and ``slot`` are replaced.  The counts
    matrix is the only thing held on the driver; it has 2048 rows at any size.
    """
    docs = docs.drop("shard", "slot")
    ties = [c for c in docs.columns if c not in key]
    partition = F.floor(unit_hash(F.lit(seed), *key) * PARTITIONS).cast("int")
    counted = {r["p"]: r["count"] for r in docs.groupBy(partition.alias("p")).count().collect()}
    sizes = [counted.get(p, 0) for p in range(PARTITIONS)]
    matrix = communication_matrix(sizes, split_evenly(sum(sizes), shards), seed)
    ends = F.from_json(F.lit(json.dumps([np.cumsum(row).tolist() for row in matrix])), "array<array<bigint>>")

    dealt = Window.partitionBy("_from").orderBy("_draw", *key, *ties)
    placed = (docs.withColumn("_from", partition).withColumn("_draw", F.xxhash64(F.lit(seed + 1), *key))
              .withColumn("_rank", F.row_number().over(dealt))
              .withColumn("_ends", F.element_at(ends, F.col("_from") + 1))
              .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
              .drop("_from", "_draw", "_ends", "_rank"))
    return total_before(placed, "shard", unit_hash(F.lit(seed + 2), *key), F.lit(1), "slot", [*key, *ties])


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by at most one."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sized = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = shuffle_into_shards(sized, 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
