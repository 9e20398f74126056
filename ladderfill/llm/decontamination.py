"""Search for benchmark items inside documents, by MinHash containment.

An item of ``n`` shingles that is contained to a share ``t`` misses at most ``n - t n`` of them, so of
its ``n - t n + 1`` smallest hashes (its MinHash signature) the document has at least one.  Signatures
therefore depend on the item's size, and none is missed.  Candidates are verified by the exact share of
the item's shingles in the document.  Items shorter than a shingle are searched as they are.  Items are read in blocks of a fixed size; each block is one pass
over the documents without a shuffle, however long they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.hashing import PUNCTUATION, roll, text_chunks, text_shingles, word_hashes
from ladderfill.llm.hashing import words as word_spans

#: Scripts written without spaces between words; each of their characters is a word.
UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def spaced(text: str) -> Column:
    """The text lower-cased, with spaces for non-ASCII punctuation and around characters that are words."""
    lowered = F.lower(text)
    letters = F.regexp_replace(lowered, r"[\P{ASCII}&&[^\p{L}\p{M}\p{N}]]+", " ")
    return F.when(lowered.rlike(r"\P{ASCII}"), F.regexp_replace(letters, f"([{UNSPACED}])", " $1 ")).otherwise(lowered)


@dataclass
class Signatures:
    """Items of a block: their shingles, and an index from signature hashes to items.

    ``short`` has such an index for each number of words below that of a shingle.
    """

    ids: np.ndarray
    shingles: list[np.ndarray]
    hashes: np.ndarray
    items: np.ndarray
    words: int
    percent: int
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[int | None], texts: list[str | None], words: int, percent: int) -> Signatures:
        sets = list(text_shingles(pa.array(texts, pa.string()), words, PUNCTUATION))
        own_words = [_word_hashes(text) for text in texts]
        hashes, items, short = [], [], {}
        for size in range(2, words):
            if some := [k for k, own in enumerate(own_words) if len(own) == size]:
                whole = np.concatenate([roll(own_words[k], size) for k in some])
                order = np.argsort(whole, kind="stable")
                short[size] = whole[order], np.array(some)[order]
        for k, own in enumerate(sets):
            if len(own_words[k]) >= words:
                least = len(own) - -(-len(own) * percent // 100) + 1
                hashes.append(own[:least])
                items.append(np.full(least, k))
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(flat, kind="stable")
        return cls(np.array(ids, object), sets, flat[order],
                   np.concatenate([np.zeros(0, np.int64), *items])[order], words, percent, short)

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) for every item that a text of the column contains."""
        for row, data, offsets in text_chunks(column):
            starts, ends, first = word_spans(data, offsets, PUNCTUATION)
            hashes = word_hashes(data, starts, ends)
            for size, (whole, items) in self.short.items():
                rolled = roll(hashes, size)
                hits = np.flatnonzero(whole[np.searchsorted(whole, rolled).clip(max=len(whole) - 1)] == rolled)
                texts = np.searchsorted(first, hits, side="right") - 1
                inside = hits + size <= first[texts + 1]
                for text in np.unique(texts[inside]):
                    for item in items[np.isin(whole, rolled[hits[inside & (texts == text)]])]:
                        yield row + int(text), int(item), 1
            if not len(self.hashes):
                continue
            rolled = roll(hashes, self.words)
            place = np.searchsorted(self.hashes, rolled)
            place[place == len(self.hashes)] = 0
            hits = np.flatnonzero(self.hashes[place] == rolled)
            texts = np.searchsorted(first, hits, side="right") - 1
            inside = hits + self.words <= first[texts + 1]
            for text in np.unique(texts[inside]):
                own = rolled[first[text]: first[text + 1] - self.words + 1]
                mine = np.unique(rolled[hits[inside & (texts == text)]])
                a, b = np.searchsorted(self.hashes, mine), np.searchsorted(self.hashes, mine, side="right")
                for item in sorted({int(i) for x, y in zip(a, b) for i in self.items[x:y]}):
                    shared = int(np.isin(self.shingles[item], own).sum())
                    if 100 * shared >= self.percent * len(self.shingles[item]):
                        yield row + int(text), item, shared


def _word_hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return word_hashes(data, *word_spans(data, np.array([0, len(data)]), PUNCTUATION)[:2]) if len(data) else np.zeros(0, np.uint64)


def _blocks(spark: SparkSession, items: DataFrame, item_col: str, text_col: str, words: int, percent: int,
            block: int) -> Iterator:
    """Broadcast signatures of all items, ``block`` of them at a time."""
    items = items.select(F.col(item_col).alias("item"), spaced(text_col).alias("text")).where("text is not null")
    count = -(-items.count() // block)
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k).collect()
        yield spark.sparkContext.broadcast(Signatures.of([r.item for r in rows], [r.text for r in rows], words, percent))


def contained_items(spark: SparkSession, docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                    item_col: str = "item_id", text_col: str = "text", words: int = 5, percent: int = 80,
                    block: int = 50_000) -> DataFrame:
    """One row per document and item with at least ``percent`` / 100 of the item's shingles in the document.

    Words are runs of letters and digits, lower-cased; in scripts without spaces each character is one.
    Returns the document's and the item's id, ``n_shared`` and ``containment``.  An item with fewer than
    ``words`` words must occur as a whole.  Items of a single word are part of common speech and never
    match; null and empty texts neither.  Repeated documents and items each
    give their rows.  Other columns are ignored.  An empty table on either side gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), spaced(text_col).alias("text"))
    found = None
    for shared in _blocks(spark, items, item_col, text_col, words, percent, block):
        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                hits = list(known.search(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([h[0] for h in hits], pa.int64())),
                     pa.array([known.ids[h[1]] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int64()),
                     pa.array([h[2] / len(known.shingles[h[1]]) for h in hits], pa.float64())],
                    ["id", "item", "n_shared", "containment"])
        part = rows.mapInArrow(search, "id long, item long, n_shared long, containment double")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "id long, item long, n_shared long, containment double")
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shared", "containment")


def without_items(spark: SparkSession, docs: DataFrame, items: DataFrame, item_col: str = "item_id",
                  text_col: str = "text", words: int = 5, percent: int = 80, block: int = 50_000) -> DataFrame:
    """The rows of ``docs`` that contain no item, by the rule of ``contained_items``; columns pass through."""
    rows = docs.select(spaced(text_col).alias("lowered"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    for shared in _blocks(spark, items, item_col, text_col, words, percent, block):
        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _, _ in shared.value.search(batch.column("lowered"))]] = False
                yield batch.filter(pa.array(keep))
        rows = rows.mapInArrow(clean, rows.schema)
    return rows.select("doc.*")
