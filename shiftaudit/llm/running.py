"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Steps that each group's order is cut into; each step is summed in a task of its own.
STEPS = 1024


def total_before(df: DataFrame, group: str, order: Column, value: Column, name: str, ties: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    Rows go by ``order``, a number from 0 up to (not including) 1 that is
    spread about evenly, then by ``ties``.  Only sums of the 1024 steps of each
    group meet in one place, so a group may hold most of the table.  ``group``
    must not be null.  ``df`` is read twice and must give the same rows.
    """
    step = F.least(F.floor(order * STEPS), F.lit(STEPS - 1)).cast("int")
    df = df.withColumn("_order", order).withColumn("_step", step)
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    steps = (df.groupBy(F.col(group).alias("_group"), F.col("_step").alias("_at")).agg(F.sum(value).alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    within = Window.partitionBy(group, "_step").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(steps, (F.col(group) == F.col("_group")) & (F.col("_step") == F.col("_at")))
            .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_order", "_step", "_group", "_at", "_base"))


def unit_hash(*columns: str | Column) -> Column:
    """A number from 0 up to 1 that depends on the columns' values only."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2**53))
