"""Language identification by unigram piece models that sum over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word's probability is
the sum over all ways to spell it with pieces, found by a forward pass over its bytes; a text's is the
product over its words.  Words never share pieces, so each distinct word is scored once per chunk and
the scores are kept for the chunks that follow.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderfill.llm.hashing import PUNCTUATION, mix, text_chunks, word_hashes, words

PIECE_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Longer words are scored in parts of this many bytes.
LONGEST_WORD = 48
#: Probability of a byte that no piece spells.
STRAY_BYTE = 1e-7

_BYTE = np.random.default_rng(6).integers(1, 1 << 63, (64, 256), dtype=np.uint64)


def _read_vocabulary(path: str) -> tuple[bytes, list[bytes]]:
    """The model file and its pieces as bytes, a word start written as a space; special pieces are empty."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = [pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) for i in range(pieces.get_piece_size())]
    return model, [b"" if special[i] else pieces.id_to_piece(i).replace("▁", " ").encode()
                   for i in range(len(special))]


@dataclass
class PieceModel:
    """Piece probabilities by language, with an index from a piece's hash to its row."""

    languages: list[str]
    prior: np.ndarray
    probability: np.ndarray  # piece x language
    table: np.ndarray
    hashes: np.ndarray
    longest: int
    known: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray | None = None

    @classmethod
    def of(cls, languages: list[str], prior: np.ndarray, pieces: list[bytes], probability: np.ndarray) -> PieceModel:
        hashes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            place = np.arange(len(piece))
            hashes[i] = _BYTE[place & 63, np.frombuffer(piece, np.uint8)].sum(dtype=np.uint64)
        table = np.full(1 << 20, -1, np.int32)
        for i in np.flatnonzero([0 < len(p) <= 16 for p in pieces]):
            slot = int(hashes[i] >> np.uint64(44))
            while table[slot] >= 0:
                slot = (slot + 1) % len(table)
            table[slot] = i
        return cls(languages, prior, probability, table, hashes, 16)

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each hash, or -1."""
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        found = self.table[slot]
        open_ = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.table)
            found[open_] = self.table[slot[open_]]
            open_ = open_[(found[open_] >= 0) & (self.hashes[found[open_]] != hashes[open_])]
        return found

    def forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word (spans of ``data``, at most LONGEST_WORD bytes), by language."""
        lengths = ends - starts
        width = int(lengths.max()) + 1
        text = np.zeros((len(starts), width + self.longest), np.uint8)
        text[:, 0] = 32  # the start of a word
        for k in range(width - 1):
            rows = lengths > k
            text[rows, k + 1] = data[starts[rows] + k]
        alpha = np.zeros((width + 1, len(starts), len(self.languages)))
        alpha[0] = 1
        total, scale = lengths + 1, np.zeros(alpha.shape[1:])
        for at in range(width):  # push the mass at each position along all pieces that start there
            rows = np.flatnonzero(total > at)
            if at and at % self.longest == 0:  # start from 1 again, as many stray bytes would underflow
                mass = alpha[at, rows]
                scale[rows] += np.log(mass)
                alpha[at: at + self.longest, rows] /= mass  # no piece has reached further yet
            mass = alpha[at, rows]
            alpha[at + 1, rows] += mass * STRAY_BYTE
            rolled = np.zeros(len(rows), np.uint64)
            for size in range(1, min(self.longest, width - at) + 1):
                rolled += _BYTE[size - 1, text[rows, at + size - 1]]
                piece = self._lookup(rolled)
                hit = np.flatnonzero((piece >= 0) & (at + size <= total[rows]))
                alpha[at + size, rows[hit]] += mass[hit] * self.probability[piece[hit]]
        return np.log(alpha[total, np.arange(len(starts))]) + scale

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word by language, each distinct word scored once."""
        hashes = word_hashes(data, starts, ends)
        distinct, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.isin(distinct, self.known, invert=True)
        if new.any():
            at = index[new]
            fresh = np.concatenate([self.forward(data, starts[at[k: k + 20_000]], ends[at[k: k + 20_000]])
                                    for k in range(0, len(at), 20_000)]).astype(np.float32)
            if self.scores is None or len(self.known) > 1_000_000:  # scored anew when met again
                self.known, self.scores = distinct[:0], fresh[:0]
                if not new.all():
                    return self.word_scores(data, starts, ends)
            order = np.argsort(merged := np.concatenate([self.known, distinct[new]]), kind="stable")
            self.known, self.scores = merged[order], np.concatenate([self.scores, fresh])[order]
        return self.scores[np.searchsorted(self.known, distinct)][inverse]

    def posterior(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Probability of each language for every text of a lower-cased column."""
        for _, data, offsets in text_chunks(column, 4 << 20):
            starts, ends, _ = words(data, offsets, PUNCTUATION)
            while len(starts) and int((ends - starts).max()) > LONGEST_WORD:
                long = np.flatnonzero(ends - starts > LONGEST_WORD)
                middle = starts[long] + LONGEST_WORD
                starts, ends = np.insert(starts, long + 1, middle), np.insert(ends, long, middle)
            first = np.searchsorted(starts, offsets)
            total = np.tile(np.log(self.prior), (len(offsets) - 1, 1))
            full = np.flatnonzero(first[1:] > first[:-1])
            if len(full):
                total[full] += np.add.reduceat(self.word_scores(data, starts, ends).astype(np.float64), first[full])
            total = np.exp(total - total.max(1, keepdims=True))
            yield from total / total.sum(1, keepdims=True)


def train_pieces(spark: SparkSession, docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang", per_language: int = 1000, smoothing: float = 0.1) -> PieceModel:
    """Piece probabilities of every language, from at most ``per_language`` labelled documents of each.

    The sample takes the smallest hashes of the ids, so it does not depend on the order of the rows.
    Rows without a text or a language are left out.  The prior is the same for every language.
    """
    model, pieces = _read_vocabulary(path)
    labelled = docs.select(F.xxhash64(F.col(id_col)).alias("h"), F.col(lang_col).cast("string").alias("lang"),
                           F.lower(text_col).alias("text")).where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    sample = labelled.select("h", "lang").withColumn("k", rank).where(F.col("k") <= per_language).select("h", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = sentencepiece.SentencePieceProcessor(model_proto=model), Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts.update((lang, piece) for piece in encoder.encode(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "piece", "n"])

    counted = (labelled.join(F.broadcast(sample), ["h", "lang"]).select("lang", "text")
               .mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
               .toPandas())  # at most the vocabulary's size for each language
    languages = sorted(counted["lang"].unique())
    table = np.full((len(pieces), len(languages)), smoothing)
    table[counted["piece"], np.searchsorted(languages, counted["lang"]) if len(languages) else []] += counted["n"]
    table[[not piece for piece in pieces]] = 0
    return PieceModel.of(languages, np.full(len(languages), 1 / max(len(languages), 1)), pieces,
                         table / table.sum(0, keepdims=True))


def identify_language(spark: SparkSession, docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter gets ``und`` and 0, as does every text when the model has no
    language.  Texts are scored whole.  Columns of ``docs`` pass through; those named like the two new
    ones are replaced.  Equal probabilities go to the language first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.when(F.col(text_col).rlike(r"\p{L}"), F.lower(text_col)).alias("lowered"),
                       F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            text = batch.column("lowered")
            names, best = [None] * len(text), np.zeros(len(text))
            if known.languages:
                chances = np.stack(list(known.posterior(text))) if len(text) else np.zeros((0, 1))
                valid = np.asarray(text.is_valid())
                best = np.where(valid, chances.max(1), 0.0)
                names = [known.languages[k] if ok else None for k, ok in zip(chances.argmax(1), valid)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(names, pa.string()), pa.array(best)],
                                             ["doc", "lang_pred", "score"])

    kind = rows.schema["doc"].dataType.simpleString()
    found = rows.mapInArrow(score, f"doc {kind}, lang_pred string, score double")
    return found.select(*[F.col("doc").getField(c).alias(c) for c in kept],
                        F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"), "score")


def vocabulary_path(folder: str | None = None) -> str:
    """The piece vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)
