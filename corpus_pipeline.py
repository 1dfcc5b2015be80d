"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read back as the next stage's documents, so a lost executor never costs more
than the stage at work. All stages but the last return the columns of the documents.

``docs`` has at least ``doc_id``, ``text`` and ``lang``; other columns are passed on,
whatever their names. ``folder`` holds ``labels(doc_id, toxic)``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import language_id, membership, packing, personal_data, shingle_join, toxicity
from tickerlake.session import scratch_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_BYTES = 4 << 20


def _in_small_batches(stage: Stage) -> Stage:
    """Let Spark send Python at most ``BATCH_BYTES`` of rows at once, or one row that is longer.

    By default a batch has up to 64 MB, which an executor then holds several times for each of its tasks. The
    setting stays with the session, as the stage's result is computed later.
    """

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, folder)

    return apply


def _packed(docs: DataFrame) -> DataFrame:
    """The text next to a struct of all other columns, so that no column's name can clash with a result."""
    return docs.select("text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select("text", "row.*").select(*[f"`{c}`" for c in columns])


@_in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, such as null and empty ones; fill in missing languages.

    Without a single document to learn languages from, the missing ones stay null.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_packed(docs), model, keep=("row", "text"))
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return _unpacked(kept.withColumn("row", filled), docs.columns)


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity is 0.5 or more, as learned from the labelled ones; without any of those, keep all."""
    weights = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if not weights:
        return docs
    return _unpacked(toxicity.score(_packed(docs), weights, keep=("row", "text")).where("score < 0.5"), docs.columns)


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is a near copy of one that stays, which is the one with the smallest id where it can be.

    Only texts count: rows without an id, and different texts with the same id, are documents like all others.
    """
    path = scratch_folder(spark, "numbered")
    # Written once, as the numbers would change if the rows were dealt anew.
    _packed(docs).withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    kept = shingle_join.distinct_texts(numbered, "number", "row.doc_id")
    gone = numbered.select("number").join(kept, "number", "left_anti")
    return _unpacked(membership.other_rows(numbered, "number", gone), docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _unpacked(personal_data.redact(_packed(docs)), docs.columns)


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1 to 1024 ids, each from one document; the tokenizer is in ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=("doc_id",))


STAGES = [
    ("language", identify_language),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result lies in the session's shared scratch folder.

    The last one's sequences lie in folders of equal length.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path, result = scratch_folder(spark, name.replace(" ", "-")), stage(spark, docs, folder)
        if stage is pack_sequences:
            packing.write_by_length(result, path)
        else:
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path).select(*result.columns)
    return docs
