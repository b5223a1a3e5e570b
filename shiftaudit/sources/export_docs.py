"""Scan of the JSON documents written by audit runs.

Each export file holds one whole JSON document.  Parsing is strict (a body
with trailing text, a truncated body or an empty body is invalid) and keeps
numbers in their JSON spelling, which Spark's lenient JSON reader does not:
it accepts trailing garbage and re-spells ``1.50`` as ``1.5``.  The parse is
therefore a small Arrow-batched helper run inside the tasks; everything after
it (exploding rows, joins, ranking) is DataFrame work.

Parsed shape per file:

* ``valid``      - the body is exactly one JSON value, nested no deeper than the parser goes;
* ``is_object``  - the value is an object;
* ``top``        - top-level members of an object as text, without the data list;
* ``stats``      - members of a nested ``stats`` object as text;
* ``items``      - the data list (the array itself, or the object's ``data``
  member when it is an array), as ``(pos, fields)`` for elements that are
  objects, ``pos`` being the 0-based index in the list.  The helper hands
  the items over as canonical JSON text (all values already text) and Spark's
  own JSON reader expands them, which keeps the parsed files cheap to keep
  in memory.
"""

from __future__ import annotations

import json
import logging
import re

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())
PARSED = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("is_object", T.BooleanType()),
    T.StructField("top", _TEXT_MAP),
    T.StructField("stats", _TEXT_MAP),
    T.StructField("items_json", T.StringType()),
])
ITEMS = T.ArrayType(T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("fields", _TEXT_MAP),
]))


# Half of a character pair: valid in JSON, but not in UTF-8 text.
_HALF_PAIR = re.compile("[\ud800-\udfff]")


class _Num(str):
    """A JSON number kept in its original spelling."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _dump(value) -> str:
    """Compact JSON text of a parsed value, numbers in their original spelling."""
    if value is None:
        return "null"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if isinstance(value, _Num):
        return str(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_dump(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(v) for k, v in value.items()) + "}"


def member_text(value) -> str | None:
    """A member's value as text: strings as is, numbers as spelled, JSON null as null."""
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    return _dump(value)


def parse_document(body: str | None) -> dict:
    """Strictly parse one export body into the ``PARSED`` shape."""
    try:
        return _parsed(json.loads(body, parse_float=_Num, parse_int=_Num, parse_constant=_reject_constant))
    except (ValueError, TypeError, RecursionError):
        return {"valid": False, "is_object": False, "top": None, "stats": None, "items_json": "[]"}


def _members(value: dict, leave: str | None = None) -> dict:
    """Members of an object as text, half character pairs replaced."""
    whole = lambda text: None if text is None else _HALF_PAIR.sub("\ufffd", text)
    return {whole(k): whole(member_text(v)) for k, v in value.items() if k != leave}


def _parsed(doc) -> dict:
    is_object = isinstance(doc, dict)
    top = stats = None
    data = doc if isinstance(doc, list) else None
    if is_object:
        # The data list has a column of its own.
        top = _members(doc, leave="data" if isinstance(doc.get("data"), list) else None)
        if isinstance(doc.get("stats"), dict):
            stats = _members(doc["stats"])
        data = doc.get("data") if isinstance(doc.get("data"), list) else []
    items = []
    for pos, element in enumerate(data or []):
        if isinstance(element, dict):
            items.append({"pos": pos, "fields": _members(element)})
    return {"valid": True, "is_object": is_object, "top": top, "stats": stats,
            "items_json": json.dumps(items, ensure_ascii=False)}


@F.pandas_udf(PARSED)
def parse_body(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([parse_document(b) for b in bodies], columns=[f.name for f in PARSED.fields])


def parsed_files(export_files: DataFrame) -> DataFrame:
    """Export files with their parsed document (one row per file).

    Files are spread by their path first, as a few table files may hold them all.
    """
    spread = int(export_files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    export_files = export_files.repartition(spread, "file_path")
    return export_files.withColumn("doc", parse_body(F.col("body"))).drop("body")


def export_rows(parsed: DataFrame, folders=("db", "portal")) -> DataFrame:
    """One row per object element of each valid document's data list, in file order."""
    valid = parsed.where(F.col("folder").isin(list(folders)) & F.col("doc.valid"))
    return valid.select(
        "file_path", "run_id", "folder", "file_name", "modified_at",
        F.col("doc.top")["clientName"].alias("client_name"),
        F.col("doc.top")["clientId"].alias("client_id"),
        F.explode(F.from_json(F.col("doc.items_json"), ITEMS)).alias("item"),
    ).select("file_path", "run_id", "folder", "file_name", "modified_at", "client_name", "client_id",
             F.col("item.pos").alias("pos"), F.col("item.fields").alias("fields"))


def corrupt_files(parsed: DataFrame) -> DataFrame:
    """Quarantine list: files whose body is not exactly one JSON value."""
    return parsed.where(~F.col("doc.valid")).select("file_path", "run_id", "folder", F.lit("invalid json").alias("reason"))


def observe_skipped(parsed: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    """Attach a counter of invalid documents; read it after the first action."""
    obs = Observation(f"{label}_skipped")
    counted = parsed.observe(obs, F.count_if(~F.col("doc.valid")).alias("skipped"), F.count(F.lit(1)).alias("files"))
    return counted, obs


def log_skipped(obs: Observation, label: str) -> None:
    stats = obs.get
    log.warning("%s: skipped %s of %s files with invalid JSON", label, stats.get("skipped"), stats.get("files"))
