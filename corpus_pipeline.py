"""From raw documents to packed training sequences, one stored step after another.

Documents in no known language and toxic ones are dropped, one document of each group of near duplicates stays,
passages that an earlier document has are cut out, and what is left is packed into sequences of tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telestrata.llm import language, near_documents, packing, repeats, toxicity
from telestrata.llm.queries import vocabulary
from telestrata.session import fresh_folder

LEAST_CONTRAST = 0.25  # between the languages' scores; texts in a known language have about 1, at any length


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str], list[Column]]:
    """``docs`` with numbers for column names, so that no result of an operator replaces one; the numbers, and the way back."""
    names = {name: f"_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names, [F.col(number).alias(name) for name, number in names.items()]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text and those that are in none of the corpus' languages; short and mixed ones stay.

    A document whose ``lang`` is NULL gets the language that was found, for the steps after this one.
    """
    model = language.fit_languages(docs)
    plain, at, columns = _numbered(docs)
    found = language.identify_languages(plain, model, text=at["text"], language="found", contrast="contrast")
    return (found.where((F.col("found") != language.UNDETERMINED) & (F.col("contrast") >= LEAST_CONTRAST))
            .withColumn(at["lang"], F.coalesce(at["lang"], "found")).select(columns))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic, by the threshold of their language."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), language="lang")
    plain, at, columns = _numbered(docs)
    return toxicity.score_toxicity(plain, model, text=at["text"], language=at["lang"]).where("score < 0.5").select(columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_documents.keep_one(docs, near_documents.link_near_documents(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; a character that is cut in two goes too.

    A column ``n_chars``, if there is one, tells the new length.
    """
    plain, at, columns = _numbered(docs)
    left = (repeats.remove_repeats(plain, key=at["doc_id"], text=at["text"], whole_characters=True)
            .withColumn(at["text"], F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col(at["text"]))))
    if "n_chars" in at:
        left = left.withColumn(at["n_chars"], F.char_length(at["text"]).cast(docs.schema["n_chars"].dataType))
    return left.select(columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens that hold the sources in proportion."""
    return packing.pack_sequences(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("not_toxic", not_toxic),
    ("without_near_duplicates", without_near_duplicates),
    ("without_repeated_passages", without_repeated_passages),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored in the shared folder."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
