"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftaudit.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links of long ids -> ``(node, root)``, one row per linked node.

    In each round every node moves to the node within two links (itself
    included) that comes first in a new random order, and the links between the
    chosen nodes go on to the next round.  A star is done in one round, and a
    long chain loses most of its nodes in each.  A node with very many links
    only adds to minima.
    """
    links = links.where("a <> b").select("a", "b")
    steps: list[DataFrame] = []
    while not steps or not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("r"), F.col(c).alias("id"))
        near = both.groupBy(F.col("a").alias("b")).agg(F.least(F.min(rank("b")), F.min(rank("a"))).alias("first"))
        # A neighbour's first includes the node itself and that neighbour, so this covers one link as well as two.
        step = stored(both.join(near, "b").groupBy(F.col("a").alias("node")).agg(F.min("first").getField("id").alias("next")), "component-step")
        steps.append(step)
        end = lambda side: step.select(F.col("node").alias(side), F.col("next").alias(f"{side}2"))
        links = stored(links.join(end("a"), "a").join(end("b"), "b")
                       .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                       .where("a <> b").distinct(), "component-links")
    roots = steps.pop().withColumnRenamed("next", "root")
    while steps:
        later = roots.withColumnRenamed("node", "next")
        roots = steps.pop().join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return stored(roots, "component-roots")
