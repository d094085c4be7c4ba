"""The operations of this package applied to whole tables of a folder.

Each function takes a session and a folder holding ``documents.parquet`` (doc_id, text,
lang, source, n_chars), ``labels.parquet`` (doc_id, quality, toxic), ``benchmark.parquet`` (item_id, text) and
``embeddings.parquet`` (vec_id, embedding, label), and returns a row per document, vector or
piece.  Long outputs (token ids, spans, texts) are returned as digests.

``tokenizers`` is the folder of tokenizer files, by default the one that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (contamination, languages, licenses, packing, piece_tokens, ranked_search,
                         secrets, sharding, simhash)
from paddock.llm import toxicity as tox
from paddock.llm import vector_dedup, vector_search
from paddock.llm.holdout import held_out

#: Kinds of secrets that every text's base digest covers.
BASE_KINDS = ("assign", "access", "hex")
#: Score from which a text counts as toxic.
TOXIC = 0.7
SHARDS, SEQUENCE_LENGTH = 24, 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by base kind, their digest, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, BASE_KINDS),
                        F.sha2(secrets.described(base), 256).alias("base_sha256"),
                        secrets.described(F.col("spans")).alias("spans"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Each document's shard and place there; shards have nearly equal bytes."""
    return sharding.shard(_table(spark, folder, "documents"), shards).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's subword ids and of the text that they decode to."""
    return piece_tokens.digests(_table(spark, folder, "documents"),
                                _tokenizer(tokenizers, "piece_bpe_32k.model")
                                ).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    found = vector_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near duplicates of its label, and whether it is the one kept."""
    found = vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links",
                        F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))


def toxicity_lexicon(spark: SparkSession, folder: str) -> tox.Lexicon:
    """Learned from labelled documents that aren't held out."""
    return tox.learn(_table(spark, folder, "documents"),
                     _table(spark, folder, "labels").where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity from 0 to 1."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return tox.score(docs, toxicity_lexicon(spark, folder)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.find_licenses(_table(spark, folder, "documents")).withColumnRenamed(
        "id", "doc_id")


def language_model(spark: SparkSession, folder: str) -> languages.LanguageModel:
    """Learned from documents with a known language that aren't held out."""
    return languages.learn(_table(spark, folder, "documents").where(~held_out("doc_id")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language and its share of the text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return languages.identify(docs, language_model(spark, folder)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("share").alias("score"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None,
                     length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    return pack_documents(_table(spark, folder, "documents"), tokenizers, length)


def pack_documents(docs: DataFrame, tokenizers: str | None = None,
                   length: int = SEQUENCE_LENGTH) -> DataFrame:
    found = packing.pieces(docs, _tokenizer(tokenizers, "byte_bpe_50k.tiktoken"), length)
    return packing.pack(found, length).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id",
        "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = contamination.find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                        _table(spark, folder, "benchmark"))
    n_hit = contamination.n_hit(F.col("hits"))
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    found = ranked_search.best_documents(_table(spark, folder, "documents"),
                                         _table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
