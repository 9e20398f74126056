"""Exact removal of byte strings of a fixed length that occur more than once in a corpus.

All text positions with ``length`` bytes after them are suffixes to order, but only so far as to tell
which agree on those bytes.  The order is built digit by digit, most significant first, and a suffix
that is alone in its group is finished:

1. The first digit is the smallest hash of any short gram in the window.  Neighbouring windows share it,
   so a text publishes one value for about sixty windows; most values occur once and end there.
2. The windows left are dealt into buckets by the leading digits of their 64-bit fingerprint.
3. Within a bucket the remaining digits are sorted; equal neighbours are exactly the repeated windows.

Texts travel in packs of a few megabytes, and a pack sends each fingerprint once, however often it has it.

Equal texts are one text with copies throughout.  Windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.hashing import as_lists, mix, text_chunks
from ladderfill.sources.storage import materialize

_BYTE = np.random.default_rng(200).integers(1, 1 << 63, 256, dtype=np.uint64)
_LEVEL = np.random.default_rng(201).integers(1, 1 << 63, 32, dtype=np.uint64) | np.uint64(1)


def rolling(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hash of the bytes at every position that has as many after it."""
    found: list[np.ndarray | None] = [None] * len(sizes)
    level, width, k = _BYTE[data], 1, 0
    while width <= max(sizes):
        for i, size in enumerate(sizes):
            if size & width:  # the lower bits of the size come first
                rest = size & (width - 1)
                own = level[rest:]
                found[i] = own if found[i] is None else mix(found[i][: len(own)] * _LEVEL[16 + k] + own[: len(found[i])])
        level = level[:-width] * _LEVEL[k] + level[width:] if len(level) > width else level[:0]
        level ^= level >> np.uint64(31)
        width, k = width * 2, k + 1
    return [f[: max(len(data) - size + 1, 0)] for f, size in zip(found, sizes)]


def sliding_least(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The least of every ``size`` (a power of two) neighbours, and whether two of them have it."""
    least, tied, width = values, np.zeros(len(values), bool), 1
    while width < size:
        a, b = least[:-width], least[width:]
        tied = (a == b) | np.where(a < b, tied[:-width], tied[width:])
        least, width = np.minimum(a, b), width * 2
    return least, tied


class Windows:
    """First digits and fingerprints of the windows of one text after another."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.grams = 1 << (max(length * 3 // 4, 1).bit_length() - 1)  # grams in a window
        self.gram = length - self.grams + 1

    def read(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(bytes, first digits, ties, fingerprints) of each text, empty for those shorter than a window."""
        for _, data, offsets in text_chunks(column):
            if len(data) < self.length:
                none = np.zeros(0, np.uint64)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    yield data[a:b], none, none.astype(bool), none
                continue
            grams, prints = rolling(data, (self.gram, self.length))
            least, tied = sliding_least(grams, self.grams)
            for a, b in zip(offsets[:-1], offsets[1:]):
                own = slice(a, max(b - self.length + 1, a))
                yield data[a:b], least[own], tied[own], prints[own]


def _first_digits(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    grams = Windows(length).grams
    for batch in batches:
        digits, twice = [], []
        for _, least, tied, _ in Windows(length).read(batch.column("text")):
            runs = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]])) if len(least) else np.zeros(0, np.int64)
            own, place, count = np.unique(least[runs], return_inverse=True, return_counts=True)
            # One gram is in as many windows as a window has grams; a longer run has the same gram further on.
            again = (np.add.reduceat(tied.astype(np.int64), runs) > 0) | (np.diff(runs, append=len(least)) > grams) if len(runs) else runs
            more = np.bincount(place, again, len(own))
            digits.append(own)
            twice.append(((count > 1) | (more > 0)).astype(np.uint64))
        for at in range(0, len(digits), 1000):
            yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, 1000), as_lists(digits[at: at + 1000]),
                                              as_lists(twice[at: at + 1000])], ["key", "digit", "twice"])


def _packed(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Texts put together to packs of about ``size`` bytes, each named by the key of its first text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        edges = np.unique(np.concatenate([[0], np.searchsorted(sizes, np.arange(size, sizes[-1] if len(sizes) else 0, size)), [len(sizes)]]))
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.concat_arrays([batch.column(c)])) for c in ("key", "text", "digits")]
        yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(edges[:-1])), *lists], ["pack", "key", "text", "digits"])


def _candidates(pack: dict[str, pa.Scalar], length: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """(bytes by text, starts by text, all fingerprints) of a pack's windows whose first digit is not alone."""
    texts, places, found = [], [], [np.zeros(0, np.uint64)]
    for k, (data, least, _, prints) in enumerate(Windows(length).read(pack["text"].values)):
        change = np.concatenate([[True], least[1:] != least[:-1]])[: len(least)]
        shared = np.isin(least[change], pack["digits"].values[k].values.to_numpy().view(np.uint64))
        texts.append(data)
        places.append(np.flatnonzero(shared[np.cumsum(change) - 1]) if len(least) else np.zeros(0, np.int64))
        found.append(prints[places[-1]])
    return texts, places, np.concatenate(found)


def _bucket(prints: np.ndarray, buckets: int) -> np.ndarray:
    return ((prints >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _dealt(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = np.unique(_candidates({c: batch.column(c)[row] for c in ("text", "digits")}, length)[2])
            edges = np.searchsorted(_bucket(own, buckets), np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("pack")[row].as_py()] * len(full), pa.int64()), pa.array(full, pa.int32()),
                 pa.array([own[edges[k]: edges[k + 1]].tobytes() for k in full], pa.binary())], ["pack", "bucket", "prints"])


def _repeated(table: pa.Table) -> pa.Table:
    """For every pack's part of a bucket, a bit for each fingerprint: whether another pack has it too."""
    parts = [np.frombuffer(p.as_buffer(), np.uint64) for p in table.column("prints")]
    flat = np.concatenate(parts)
    ordered = np.sort(flat)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    hit = again[np.searchsorted(again, flat).clip(max=len(again) - 1)] == flat if len(again) else np.zeros(len(flat), bool)
    masks = [np.packbits(own).tobytes() for own in np.split(hit, np.cumsum([len(p) for p in parts])[:-1])]
    found = [bool(m.strip(b"\0")) for m in masks]
    return pa.table({"pack": table.column("pack"), "bucket": table.column("bucket"), "mask": pa.array(masks, pa.binary())}).filter(pa.array(found))


def _spans(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for row in range(batch.num_rows):
            texts, places, prints = _candidates({c: batch.column(c)[row] for c in ("text", "digits")}, length)
            own, place, count = np.unique(prints, return_inverse=True, return_counts=True)
            again = count > 1
            edges = np.searchsorted(_bucket(own, buckets), np.arange(buckets + 1, dtype=np.uint64))
            for part in batch.column("masks")[row].as_py() or []:
                a, b = edges[part["bucket"]], edges[part["bucket"] + 1]
                again[a:b] |= np.unpackbits(np.frombuffer(part["mask"], np.uint8), count=b - a).astype(bool)
            hits = np.split(again[place], np.cumsum([len(p) for p in places])[:-1])
            spans, removed, digests = [], [], []
            for data, starts, repeated in zip(texts, places, hits):
                hit = starts[repeated]
                cut = np.flatnonzero(np.diff(hit) > length)  # windows that touch make one span
                first, last = (hit[np.r_[0, cut + 1]], hit[np.r_[cut, len(hit) - 1]] + length) if len(hit) else (hit, hit)
                keep = np.ones(len(data), bool)
                for a, b in zip(first, last):
                    keep[a:b] = False
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(first, last)])
                removed.append(int((~keep).sum()))
                digests.append(hashlib.sha256(data[keep].tobytes()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("key")[row].values, pa.array(spans, kind), pa.array(removed, pa.int64()),
                                              pa.array(digests, pa.string())], ["key", "spans", "removed", "digest"])


def repeated_spans(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 200, bucket: int = 4_000_000) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``spans`` and ``kept_sha256``.

    ``spans`` are the maximal runs of bytes covered by strings of ``length`` bytes that start anywhere
    else too, in the same document or another; overlaps count.  ``kept_sha256`` is the digest of the
    other bytes in order.  Strings never cross documents.  A null text is an empty one; a text shorter
    than ``length`` keeps all its bytes; one that occurs in two rows loses all of them.  Other columns
    are ignored.  About ``bucket`` windows are sorted at once.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.xxhash64(text, F.octet_length(text)).alias("key"))
    long_enough = rows.where(F.col("n_bytes") >= length).select("key", "text")
    digits = (long_enough.mapInArrow(lambda batches: _first_digits(batches, length),
                                     "key long, digit array<long>, twice array<long>")
              .select("key", F.inline(F.arrays_zip("digit", "twice"))))
    shared = (digits.groupBy("digit").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.max("twice").alias("t"))
              .where("a < b or t > 0").select("digit"))
    open_texts = digits.join(shared, "digit").groupBy("key").agg(F.collect_set("digit").alias("digits"))
    texts = materialize(spark, long_enough.join(open_texts, "key").dropDuplicates(["key"]).select("key", "text", "digits").mapInArrow(
        _packed, "pack long, key array<long>, text array<string>, digits array<array<long>>"), "open-texts")
    # A first digit stands for half as many windows as a window has grams, on average.
    windows = (texts.agg(F.sum(F.size(F.flatten("digits")))).first()[0] or 0) * Windows(length).grams // 2
    buckets = 1 + int(windows) // bucket
    masks = (texts.select("pack", "text", "digits").mapInArrow(
        lambda batches: _dealt(batches, length, buckets), "pack long, bucket int, prints binary")
        .groupBy("bucket").applyInArrow(_repeated, "pack long, bucket int, mask binary")
        .groupBy("pack").agg(F.collect_list(F.struct("bucket", "mask")).alias("masks")))  # one bit a window at most
    found = texts.join(masks, "pack", "left").mapInArrow(
        lambda batches: _spans(batches, length, buckets),
        "key long, spans array<struct<start: long, end: long>>, removed long, digest string")
    copies = rows.where(F.col("n_bytes") >= length).groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied"))
    small = rows.select("id", "key", "n_bytes", F.sha2("text", 256).alias("whole"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return (small.join(copies, "key", "left").join(found, "key", "left")
            .select(F.col("id").alias(id_col), "n_bytes",
                    F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                    F.when(F.col("copied"), whole).otherwise(F.coalesce("spans", F.slice(whole, 1, 0))).alias("spans"),
                    F.when(F.col("copied"), hashlib.sha256().hexdigest()).otherwise(F.coalesce("digest", "whole")).alias("kept_sha256")))
