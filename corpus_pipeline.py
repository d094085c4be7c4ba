"""Turns raw documents into packed training sequences, in five stages.

Toxic documents and those in no identifiable language are dropped, near duplicates are
reduced to one document, secrets are blacked out, and the rest is tokenized and packed.
Each stage reads the documents that the one before kept, as written in Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import languages, queries, secrets, simhash, toxicity
from paddock.llm.staging import staged

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(rows: DataFrame, *others: str) -> DataFrame:
    """The columns of documents again, from rows that hold them in ``row`` and ``text``."""
    return rows.select(*("text" if c == "text" else f"row.{c}" for c in COLUMNS), *others)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that score below the toxicity limit."""
    lexicon = queries.toxicity_lexicon(spark, sf_dir)
    return _documents(toxicity.score(docs.select(*COLUMNS), lexicon)
                      .where(F.col("score") < queries.TOXIC))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with an identifiable language."""
    model = queries.language_model(spark, sf_dir)
    return _documents(languages.identify(docs.select(*COLUMNS), model)
                      .where(F.col("language") != languages.UNKNOWN))


def _row_key() -> Column:
    """Orders rows by id, null ids last, and tells apart different rows that share one."""
    # Hashes skip nulls, so it counts which columns are null too.
    parts = [*map(F.col, COLUMNS), *map(F.isnull, COLUMNS)]
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*parts).alias("h1"),
                    F.xxhash64(*reversed(parts)).alias("h2"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    keyed = docs.select(*COLUMNS, _row_key().alias("key"))
    found = simhash.near_duplicates(keyed, id_col="key")
    kept = found.where(F.col("id") == F.col("component")).select("id").distinct()
    return (keyed.join(kept, F.col("key") == F.col("id"), "left_semi")
            .dropDuplicates(["key"]).drop("key"))


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents, with a mark in place of each secret."""
    found = secrets.find_secrets(docs.select(*COLUMNS))
    clean = secrets.redacted(F.col("text"), F.col("spans"))
    return _documents(found.withColumn("text", clean)).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in training sequences of equal length."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", black_out_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
