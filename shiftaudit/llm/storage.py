"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftaudit.session import checkpoint_root, job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from the written columns, and a lost executor costs
    no more than the tasks it was running.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = job_folder(spark, name) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
