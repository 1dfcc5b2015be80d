"""Entry points ``(spark, folder)`` that apply the corpus operations to a folder's tables.

``folder`` holds ``documents(doc_id, text, lang, source)``, ``labels(doc_id, toxic)``,
``embeddings(vec_id, embedding, label)``, ``pages(page_id, url, html)`` and
``benchmark(item_id, text)`` as ``<name>.parquet``. Every job covers its whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    decontamination, fill_in_middle, graph_search, lattice_dedup, language_id, packing, page_text, personal_data, piece_sampling,
    sharding, shingle_join, toxicity, vector_codes,
)
from tickerlake.session import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document is in, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, marked ``held_out``, is never learned from."""
    docs = _table(spark, folder, "documents")
    weights = toxicity.fit(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    return toxicity.score(docs, weights, keep=("doc_id",)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents, marked ``held_out``, is never learned from."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold(4) != 2))
    return language_id.identify(docs, model, keep=("doc_id",)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shards of nearly equal bytes over all documents; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("group"),
    )
    return sharding.assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the always reported spans, and all spans."""
    found = personal_data.find_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    always = [k.name for k in personal_data.KINDS if k.always]
    base = F.filter("spans", lambda s: s["kind"].isin(always))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in always]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_text(base), 256).alias("base_sha256"),
        personal_data.span_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document in sequences of 1 to 1024 tokens without padding; ids are given by their checksum."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, folder, "documents"), file, keep=("doc_id",)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector to those of its label at cosine 0.98 or more; one of each component is kept."""
    rows = _table(spark, folder, "embeddings")
    return lattice_dedup.near_duplicates(rows, "vec_id", "embedding", "label").withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count of every document and the smallest document that it is linked to."""
    return shingle_join.similar_texts(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return graph_search.nearest_rows(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def sampled_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as sampled SentencePiece ids, with a check that they decode to the same text."""
    vocabulary = piece_sampling.read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.crc32("text").alias("text_crc32"))
    encoded = piece_sampling.encode(docs, vocabulary, "doc_id", keep=("doc_id", "text_crc32"))
    decoded = piece_sampling.decode(encoded, vocabulary, keep=("doc_id", "text_crc32", "piece_ids"))
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "text_crc32",
                          F.crc32("text").eqNullSafe(F.col("text_crc32")).alias("lossless"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = page_text.extract(_table(spark, folder, "pages"), page_text.train(), keep=("page_id", "url"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items these are."""
    found = decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=("doc_id",))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest",
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 one-byte codes, with its error and that of all vectors of its label."""
    rows = _table(spark, folder, "embeddings")
    books = vector_codes.train(rows, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    checkpoint_root(spark)
    coded = vector_codes.encode(rows, "embedding", books, keep=("vec_id", "label")).checkpoint()
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example or plain, with a digest of the text that is restored from it."""
    made = fill_in_middle.transform(_table(spark, folder, "documents"), keep=("doc_id",))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
