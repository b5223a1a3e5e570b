"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and ``run`` writes
them in between.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftaudit.llm.mixing import mix_sources, ordinary_words
from shiftaudit.llm.packing import pack_documents
from shiftaudit.llm.quality import GOOD_FROM, id_remainder, score_quality
from shiftaudit.llm.repeated_spans import remove_repeated_spans
from shiftaudit.llm.similar_sets import group_similar_texts
from shiftaudit.llm.storage import stored


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and all columns but the text as one, so that no step's own columns meet them."""
    return docs.select(*columns, F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from what ``_with_row`` made of it."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score doesn't reject.

    Null and empty texts have a score like others; repeated rows share theirs.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_quality(_with_row(docs, "doc_id", "text"), labels, calibrate=id_remainder() == 1)
    return scored.where(F.col("score") >= GOOD_FROM).select(_columns(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one with the smallest id.

    Rows are told apart by a 64-bit hash of id and text, as ids may be missing
    or repeated.  A row without an id stays only if no other of its group has
    one.  Repeated rows become one; null and empty texts are like no other.
    """
    keyed = _with_row(docs, "doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = group_similar_texts(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    ids = keyed.select("row_key", F.col("doc_id").alias("id")).dropDuplicates(["row_key"])
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first")
    kept = groups.withColumnRenamed("doc_id", "row_key").join(ids, "row_key").groupBy("component_id").agg(first).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(_columns(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which runs of 50 words that stand in an earlier place too are cut; emptied documents go.

    Documents without words, null or empty, stay as they are.
    """
    left = remove_repeated_spans(_with_row(docs, "doc_id", "text"), window=50, keep_first=True)
    left = left.where("n_removed = 0 or n_removed < n_words").select(_columns(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, as often as the mix of sources takes them; those with words of ordinary length are likelier drawn.

    Documents without words, null or empty, aren't drawn; repeated rows are drawn alike.
    """
    mixed = mix_sources(_with_row(docs, "doc_id", "text", "source"), quality=ordinary_words(F.col("text")), cut_last=False)
    return mixed.where("passes > 0").withColumn("again", F.explode(F.sequence(F.lit(1), F.col("passes")))).select(_columns(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in sequences of 2048 tokens.

    A null or empty text is one token; repeated rows are packed as often as they come.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
