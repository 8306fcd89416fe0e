"""Ready-made jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telestrata.llm import (
    bpe, language, mixing, near_documents as documents, near_vectors as vectors, packing, quality, repeats, sharding, topk, toxicity,
)
from telestrata.llm.samples import outside_fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards of the same source mixture, row counts at most one apart."""
    return (sharding.interleave_shards(_table(spark, root, "documents"), 16)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link embeddings of the same label whose cosine is 0.98 or more, and keep one of each group."""
    return vectors.link_near_vectors(_table(spark, root, "embeddings"), 0.98)


def closest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best matches by integer inner product for every 50th vector, among all others."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = (_table(spark, root, "embeddings").where(F.col("embedding").isNotNull() & ~F.exists("embedding", broken))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms")))
    return topk.top_matches(usable.where(F.col("vec_id") % 50 == 0), usable, 5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a third of the documents is kept out of training."""
    docs = _table(spark, root, "documents")
    learnt = outside_fold("doc_id", 3, 1)
    model = language.fit_languages(docs.where(learnt))
    return language.identify_languages(docs, model).select("doc_id", (~learnt).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with a checksum of its ids."""
    return (packing.pack_sequences(_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def with_language(docs: DataFrame, taught: DataFrame) -> DataFrame:
    """``docs`` with a column ``language``, predicted from the text by a model fitted on ``taught``."""
    return language.identify_languages(docs, language.fit_languages(taught), language="language", score="_share").drop("_share")


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link documents that share three quarters of their five-word shingles, and keep one of each group."""
    return documents.link_near_documents(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labels is kept out of training."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    learnt = outside_fold("doc_id", 5, 0)
    spoken = with_language(docs, docs.where(learnt))
    model = toxicity.fit_toxicity(spoken, labels.where(learnt))
    return (toxicity.score_toxicity(spoken, model)
            .select("doc_id", (~learnt).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the 50-byte strings that an earlier document has; a digest of what is left."""
    return (repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is kept out of training."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    learnt = outside_fold("doc_id", 5, 0)
    model = quality.fit_quality(docs, labels.where(learnt))
    return (quality.score_quality(docs, model)
            .select("doc_id", (~learnt).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return (bpe.encode_texts(docs, vocabulary("byte_bpe_50k.json"), decoded="decoded")
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents; sources in order of their names weigh 5, 2, 1, 5, 2, 1 and so on, none is taken more than 3 times."""
    docs = _table(spark, root, "documents")
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3  # one row for each source
    weights = docs.select("source").distinct().withColumn("weight", F.when(turn == 0, 5).when(turn == 1, 2).otherwise(1))
    return mixing.mix_sources(docs, weights, most_repeats=3)
