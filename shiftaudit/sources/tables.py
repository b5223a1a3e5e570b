"""Declared schemas of the audit tables and a reader that applies them.

Every table carries the tenant id (``company_id`` or ``companyid``).  Times
without zone are local wall-clock (``TIMESTAMP_NTZ``); ``TIMESTAMP`` columns
are UTC instants.  Reading with a declared schema keeps the jobs independent
of schema inference and lets the Parquet reader prune columns and push
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PORTAL_ROW = _schema(
    ("RM", _S), ("DM", _S), ("StoreName", _S), ("UserName", _S),
    ("NetHours", _S), ("CameraNetHours", _S), ("MonitoredPercent", _S),
)

REQUESTED_CLIENT = _schema(
    ("id", _S), ("name", _S), ("dbname", _S), ("landingurl", _S), ("liveserverip", _S), ("applandingurl", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "hub_companies": _schema(
        ("companyid", _L), ("hub", _S), ("companyname", _S), ("dbname", _S),
        ("landingurl", _S), ("liveserverip", _S), ("isactive", _I),
    ),
    "hub_servers": _schema(("ipaddress", _S), ("linkserver", _S), ("hub", _S)),
    "hub_app_access": _schema(
        ("appcompanymapid", _L), ("hub", _S), ("companyid", _L), ("applicationid", _L),
        ("applicationname", _S), ("applicationpath", _S), ("designationid", _I),
    ),
    "store_hierarchy": _schema(
        ("company_id", _L), ("am", _S), ("rm", _S), ("dm", _S), ("sm", _S),
        ("store_id", _L), ("store_name", _S), ("file_date", _D),
    ),
    "store_monitoring": _schema(
        ("storemonitoringid", _L), ("company_id", _L), ("monitoringfordate", _D), ("store_id", _L),
    ),
    "punches": _schema(
        ("storemonitoringid", _L), ("company_id", _L), ("employee_id", _L),
        ("punchintime", _NTZ), ("punchouttime", _NTZ),
    ),
    "employees": _schema(
        ("employee_id", _L), ("company_id", _L), ("username", _S), ("userid", _S),
        ("isvirtualemployee", _I),
    ),
    "store_calendar": _schema(
        ("store_id", _L), ("company_id", _L), ("processdate", _NTZ), ("isclosed", _I),
    ),
    "run_requests": _schema(
        ("run_id", _L), ("requested_at", _TS), ("start_date", _S), ("end_date", _S),
        ("report_type", _S), ("report_name", _S), ("clients", T.ArrayType(REQUESTED_CLIENT)),
    ),
    "export_files": _schema(
        ("file_path", _S), ("run_id", _L), ("folder", _S), ("file_name", _S),
        ("modified_at", _TS), ("body", _S),
    ),
    "report_pages": _schema(
        ("page_id", _L), ("company_id", _L), ("run_id", _L), ("captured_at", _TS),
        ("url", _S), ("html", _S),
    ),
    "log_lines": _schema(
        ("event_id", _L), ("run_id", _L), ("ts", _TS), ("type", _S), ("text", _S), ("code", _I),
    ),
    "chunk_messages": _schema(
        ("message_id", _L), ("received_at", _TS), ("session_id", _S), ("msg_type", _S),
        ("client_name", _S), ("client_id", _S), ("client_ts", _S),
        ("headers", T.ArrayType(_S)), ("total_rows", _L), ("chunk_index", _I),
        ("total_chunks", _I), ("rows", T.ArrayType(PORTAL_ROW)), ("html_table", _S),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one audit table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def append_new(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` isn't stored yet; what is stored is never changed.

    A run that was stopped halfway can be repeated: it adds what is missing.
    """
    if path_exists(df.sparkSession, path):
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
        df = df.join(stored.select(key), key, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, base).punches`` reads the punches table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        from shiftaudit.session import bound_plan_strings

        bound_plan_strings(spark)
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
