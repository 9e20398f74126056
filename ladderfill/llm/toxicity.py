"""Toxicity scores from a weighted lexicon matched inside whole texts.

Texts are folded first: letters of other scripts that look Latin, digits and signs used in place of
letters, and upper case become plain letters.  The lexicon holds words and word beginnings; an
Aho-Corasick automaton finds all of them in one pass over a text.  Exception phrases are in the same
automaton and cancel the matches they cover.  The sum of weights is set against the text's length, and
a two-parameter logistic curve turns it into a probability.

Weights are learned from labelled documents: a term counts as far as toxic documents have it more often.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cyrillic and Greek letters that look like Latin ones, and the letters that digits and signs stand for.
LOOKALIKES = "аеорсухіјѕԁһкмтвнαεοριυκντ" + "013457@$"
LETTERS = "aeopcyxijsdhkmtbhaeopiukvt" + "oieastas"

#: Harmless phrases around words that insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "clownfish", "pathetic fallacy", "sore loser")

#: Lengths of the word beginnings that may enter the lexicon.
STEMS = range(4, 9)


def fold(text: str) -> Column:
    """Lower case with look-alikes replaced and every run of other signs as one space, with spaces around."""
    plain = F.translate(F.lower(text), LOOKALIKES, LETTERS)
    return F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{M}]+", " "), F.lit(" "))


@dataclass
class Lexicon:
    """Weights by term (a term starts with a space; a whole word also ends with one) and the curve's parameters."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        found.make_automaton()
        return found

    def densities(self, texts: pa.Array) -> np.ndarray:
        """Log of each folded text's weight per square root of its length; 0 without a match."""
        finder = self.automaton() if self.weights or self.exceptions else None
        out = np.zeros(len(texts))
        for k, text in enumerate(texts):
            text = text.as_py()
            if not text or finder is None:
                continue
            terms, covered = {}, []
            for end, (size, weight) in finder.iter(text):
                if weight is None:
                    covered.append((end - size + 1, end))
                else:  # the heaviest term that starts at a word counts for it
                    start = end - size + 1
                    terms[start] = max(terms.get(start, 0.0), weight)
            total = sum(w for at, w in terms.items() if not any(a <= at < b for a, b in covered))
            out[k] = math.log1p(total * 10 / math.log2(len(text) + 2))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.densities(texts) + self.offset, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge; the slope is not negative."""
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def learn_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic", sample: int = 20_000, terms: int = 5_000,
                  least: int = 4) -> Lexicon:
    """A lexicon from at most ``sample`` labelled documents (those with the smallest hashes of their ids).

    A term enters if at least ``least`` documents have it and it is far more frequent among toxic ones;
    of equal terms the shortest beginning stays.  Rows without an id, a text or a label are left out, and
    an id labelled both ways counts as toxic.  Without labelled documents the lexicon is empty.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
              .agg(F.max(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(chosen), "id").select(fold("text").alias("text"), "label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                found = set(text.split())
                own = {f" {w} " for w in found} | {f" {w[:n]}" for w in found for n in STEMS if len(w) >= n}
                (toxic if label else clean).update(own)
                (toxic if label else clean)[""] += 1
        # Terms no toxic document of this part has are still needed: another part may have one.
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
                                          pa.array([clean[n] for n in names], pa.int64())], ["term", "toxic", "clean"])

    counts = (rows.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # Log odds against the base rate, less two standard errors, with half a document added to each side.
    base = counts.where("term = ''").select(F.col("toxic").alias("all_toxic"), F.col("clean").alias("all_clean"))
    odds = (F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - F.log((F.col("all_toxic") + 1) / (F.col("all_clean") + 1))
            - 2 * F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)))
    ranked = (counts.where((F.col("term") != "") & (F.col("toxic") >= least) & (F.col("toxic") > F.col("clean")))
              .crossJoin(F.broadcast(base)).withColumn("weight", odds).where("weight > 0")
              .orderBy(F.desc("weight"), F.length("term"), "term").limit(terms).collect())
    weights: dict[str, float] = {}
    for row in sorted(ranked, key=lambda r: (len(r.term), r.term)):
        if not any(row.term[:n] in weights and weights[row.term[:n]] >= row.weight for n in range(5, len(row.term))):
            weights[row.term] = row.weight
    lexicon = Lexicon(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(lexicon.densities(batch.column("text"))), batch.column("label")],
                                             ["x", "y"])

    points = rows.mapInArrow(measure, "x double, y int").toPandas()  # as many as the sample
    if points["y"].nunique() > 1:
        lexicon.slope, lexicon.offset = _fit_curve(points["x"].to_numpy(), points["y"].to_numpy())
    else:
        lexicon.offset = -3.0 if not points["y"].any() else 3.0
    return lexicon


def score_toxicity(spark: SparkSession, docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5 on).

    Whole texts are scored; a null or empty text has no match and gets the lowest score.  Columns pass
    through; those named like the two new ones are replaced.
    """
    shared = spark.sparkContext.broadcast(lexicon)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(fold(text_col).alias("folded"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(shared.value.scores(batch.column("folded")))],
                                             ["doc", "score"])

    found = rows.mapInArrow(score, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")
    return found.select("doc.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
