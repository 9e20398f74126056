"""The package's jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.chunk_dedup import remove_repeated_passages
from ladderfill.llm.decontamination import contained_items
from ladderfill.llm.language_id import identify_language, train_pieces, vocabulary_path
from ladderfill.llm.page_text import extract_text
from ladderfill.llm.repeated_windows import repeated_spans
from ladderfill.llm.shingle_join import similar_documents
from ladderfill.llm.source_mixing import mix_sources
from ladderfill.llm.token_alignment import align_tokens, vocabulary_files
from ladderfill.llm.toxicity import learn_lexicon, score_toxicity
from ladderfill.llm.vector_neighbors import near_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` stable parts of the table, chosen by its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == fold, F.lit(False))


def content_form(text: str = "text") -> Column:
    """What a text looks like: ``table`` (cells between bars), ``notice`` (a license line) or ``prose``."""
    return (F.when(F.contains(text, F.lit(" | ")), "table")
            .when(F.col(text).rlike("(?i)licen[sc]e"), "notice").otherwise("prose"))


def token_count(text: str = "text") -> Column:
    """Words between spaces."""
    return F.length(text) - F.length(F.translate(text, " ", "")) + F.when(F.length(text) > 0, 1).otherwise(0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents: doc_id, item_id, shared shingles and containment."""
    return contained_items(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    model = train_pieces(spark, docs.where("not held_out"), vocabulary_path())
    return identify_language(spark, docs.select("doc_id", "text", "held_out"), model).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that small sources and languages get more weight than they have."""
    return mix_documents(spark, _table(spark, folder, "documents")).select("doc_id", "source", "lang", "copies")


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The production mix: half of all tokens, sources at the square root of their share, languages at
    the power 0.7, content forms as they are."""
    return mix_sources(spark, docs, {"source": F.col("source"), "lang": F.col("lang"), "form": content_form()},
                       {"source": 0.5, "lang": 0.7, "form": 1.0}, token_count())


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return similar_documents(spark, _table(spark, folder, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages an earlier one has: text, bytes removed and their spans."""
    return remove_repeated_passages(_table(spark, folder, "documents"), report=True)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur anywhere else: sizes, spans, digest."""
    found = repeated_spans(spark, _table(spark, folder, "documents"))
    return found.withColumn("n_spans", F.size("spans").cast("long")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a lexicon of the labelled ones outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", in_fold("doc_id", 5, 0).alias("held_out"))
    labels = _table(spark, folder, "labels").where(~in_fold("doc_id", 5, 0))
    lexicon = learn_lexicon(spark, docs.where("not held_out"), labels)
    return score_toxicity(spark, docs, lexicon).drop("text")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and survivor for every embedding: cosine 0.98 or more within a label."""
    return near_duplicates(spark, _table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document correspond between a byte-level and a piece vocabulary."""
    return align_tokens(spark, _table(spark, folder, "documents"), *vocabulary_files())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and other surroundings."""
    return extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
