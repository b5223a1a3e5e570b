"""Streaming reads of the event tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftaudit.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``base_dir`` (new files as they land).

    The table is a folder ``name.parquet`` of part files, or files whose names
    begin with ``name``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/{name}.parquet")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        base_dir = f"{base_dir}/{name}.parquet"
    else:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
