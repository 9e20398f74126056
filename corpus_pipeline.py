"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of tables), works on all rows the one before kept, and is written
as Parquet before the next one reads it, so a run can resume at any stage.  All stages but the last
return the columns of ``documents``; the last adds ``copies``, how often to use a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.chunk_dedup import remove_repeated_passages
from ladderfill.llm.decontamination import without_items
from ladderfill.llm.language_id import UNKNOWN, identify_language, train_pieces, vocabulary_path
from ladderfill.llm.queries import mix_documents
from ladderfill.llm.shingle_join import distinct_documents
from ladderfill.sources.storage import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or a clear language; ``lang`` becomes the language found."""
    model = train_pieces(spark, docs, vocabulary_path())
    found = identify_language(spark, docs, model).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word shingles, similarity 0.8 or more)."""
    return distinct_documents(spark, docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_items(spark, docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def training_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target weights of sources, languages and content forms."""
    return mix_documents(spark, docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mix", training_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
