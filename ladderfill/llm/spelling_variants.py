"""Groups of spelling variants: words one edit apart, and the common form each rare one stands for.

Two words are near when one inserted, deleted or replaced letter turns one into the other.  Seen as a
multiset of letters, that is a binary vector (first e, second e, first n, ...), and near words have vectors
of Hamming distance two at most: exactly two after a replacement, exactly one after an insertion.  The
letters are dealt into ``PARTS`` parts.  A word publishes one signature for every choice of parts that a
pair may differ in: the letters of all other parts.  Near words agree on at least one choice
(partition and enumerate), so an equi-join of signatures misses no pair.  A signature also holds the half
of the word that the edit leaves alone, without which anagrams would fill the groups.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.sources.storage import materialize

PARTS = 5
#: Choices of parts that a pair may differ in, for pairs with one and with two differing letters.
CHOICES = {1: [(0, 1), (2, 3), (4,)], 2: list(combinations(range(PARTS), 2))}
#: Runs of Latin letters, in the basic alphabet or the Latin-1 supplement.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"


def document_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` once for each word of their text, as column ``word`` with A-Z lower-cased.

    Null texts and texts without letters have no words.  The text itself is left out.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(F.col(text_col), upper, upper.lower()), F.lit(LATIN_WORD), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(words).alias("word"))


def signatures(words: DataFrame, longer: bool) -> DataFrame:
    """words(word) once per signature ``key``: those it shares with near words of equal length, and with longer
    near words or, if it is to be the ``longer`` one of a pair, with shorter ones."""
    letters = F.sort_array(F.regexp_extract_all("word", F.lit("."), F.lit(0)))

    def part(p: int) -> Column:
        return F.concat_ws("", F.filter(letters, lambda letter: F.ascii(letter) % PARTS == p)).alias(f"part{p}")

    def keys(base: Column, differ: int) -> list[Column]:
        """Signatures of a pair whose shorter word has ``base`` letters and that differs in ``differ`` letters."""
        half = F.floor(base / 2).cast("int")
        halves = (F.substring(F.col("word"), F.lit(1), half),
                  F.substring(F.col("word"), F.length("word") - base + half + 1, base))
        return [F.xxhash64(F.lit(f"{differ} {side} {left_out}"), base, kept, *[f"part{p}" for p in range(PARTS) if p not in left_out])
                for left_out in CHOICES[differ] for side, kept in enumerate(halves)]

    length = F.length("word")
    return words.select("word", *[part(p) for p in range(PARTS)]).select(
        "word", F.explode(F.array(*keys(length, 2), *keys(length - 1 if longer else length, 1))).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, other) for every ordered pair of near words in words(word), each pair once."""
    others = signatures(words, longer=True).withColumnRenamed("word", "other")
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    pairs = (signatures(words, longer=False).join(others, "key")
             .where(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "other").distinct())
    return pairs.union(pairs.select("other", "word"))


def group_spellings(spark: SparkSession, words: DataFrame, least_length: int = 7, least_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (column ``word``, one row per occurrence): its count ``n``, its
    ``form``, ``root``, ``n_near`` and ``form_n``.

    Only words of ``least_length`` letters and ``least_count`` occurrences count.  ``n_near`` is the number
    of near words.  The form is the near word with the largest count, of several the first in code-point
    order, if it is at least ``ratio`` times as frequent as the word; else null.  The root follows forms to
    the last one.  Null words are ignored, other columns too; an empty table gives an empty result.
    A word has at most a few thousand near words, so no group grows with the table.
    """
    counted = (words.where(F.length("word") >= least_length).groupBy("word")
               .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))
    # Every word becomes dozens of signatures, so the few words of each task are spread over many.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = materialize(spark, counted.repartition(tasks), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    counts = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(counted).join(counts, "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    found = materialize(spark, counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, form_n).alias("form_n")), "spelling-forms")
    # A form is ``ratio`` times as frequent, so a chain has fewer steps than the largest count has bits.
    steps = (found.agg(F.max("form_n")).first()[0] or 0).bit_length()
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):  # each round doubles the steps taken
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(spark, roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "spelling-roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
