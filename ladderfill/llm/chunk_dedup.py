"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over the bytes of each text and cuts a chunk wherever its leading bits are zero.
Cuts depend on the last 16 bytes only, so text inserted before a passage does not move the cuts inside
it.  Chunks are compared by digest across all documents.  Runs of chunks that an earlier document already
has are removed, widened to where the two texts begin to differ; the earliest document keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderfill.llm.hashing import as_lists, as_long, span_hashes, text_chunks
from ladderfill.sources.storage import materialize

WINDOW = 16
MARK_BITS = 27
LONG_WORD = 64
BEFORE, AFTER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BLANK = b" \t\n\v\f\r"
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def cuts(data: np.ndarray, offsets: np.ndarray, mean: int) -> np.ndarray:
    """Ends of all chunks of the given texts, in order; every text ends its last chunk."""
    rolled, step = _GEAR[data], 1
    while step < WINDOW:
        rolled[step:] += rolled[:-step] << np.uint16(step)
        step *= 2
    ends = np.flatnonzero(rolled < (1 << 16) // mean) + 1
    ends = ends[ends < len(data)]
    ends = ends[(data[ends] & 0xC0) != 0x80]  # never inside a character
    text = np.searchsorted(offsets, ends, side="right") - 1
    ends = ends[ends - offsets[text] >= WINDOW]  # the window must lie within the text
    return np.unique(np.concatenate([ends, offsets[1:][offsets[1:] > offsets[:-1]]]))


def chunked(column: pa.Array, mean: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, chunk ends, chunk digests) of every text, in row order."""
    for _, data, offsets in text_chunks(column):
        ends = cuts(data, offsets, mean)
        digests = span_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if len(ends) else ends.astype(np.uint64)
        index = np.searchsorted(ends, offsets, side="right")
        for k in range(len(offsets) - 1):
            own = slice(index[k], index[k + 1])
            yield data[offsets[k]: offsets[k + 1]], ends[own] - offsets[k], digests[own]


def whole(ends: np.ndarray) -> np.ndarray:
    """Which chunks are long enough to tell a passage from chance; shorter ones go with their neighbours."""
    return np.diff(ends, prepend=0) >= WINDOW


def _digests(batches: Iterator[pa.RecordBatch], mean: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.unique(digests[whole(ends)]) for _, ends, digests in chunked(batch.column("text"), mean)]
        for at in range(0, len(parts), 1000):
            yield pa.RecordBatch.from_arrays([batch.column("key").slice(at, 1000), as_lists(parts[at: at + 1000])],
                                             ["key", "chunks"])


def _marks(repeated: DataFrame) -> np.ndarray:
    """A bitmap of 2 ** ``MARK_BITS`` bits (16 MB, however large the table) with those of all ``chunk`` digests set."""
    spot = F.pmod("chunk", F.lit(1 << MARK_BITS)) + 1
    found = repeated.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in found.toLocalIterator():
        marks[(row.bucket - 1) * len(row.bits): row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return marks


def _marked(marks: np.ndarray, digests: np.ndarray) -> np.ndarray:
    spot = digests & np.uint64((1 << MARK_BITS) - 1)
    return (marks[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _known(digests: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which chunks of a text may occur elsewhere, and which came before in the text itself."""
    again = np.ones(len(digests), bool)
    again[np.unique(digests, return_index=True)[1]] = False
    return (_marked(marks, digests) | np.isin(digests, digests[again])) & whole(ends), again


def _edges(batches: Iterator[pa.RecordBatch], mean: int, repeated) -> Iterator[pa.RecordBatch]:
    """Digests of the repeated chunks whose neighbour occurs only here, changed by the neighbour's side."""
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for _, ends, digests in chunked(batch.column("text"), mean):
            known, _ = _known(digests, ends, repeated.value)
            found += [digests[1:][known[1:] & ~known[:-1]] ^ BEFORE, digests[:-1][known[:-1] & ~known[1:]] ^ AFTER]
        yield pa.RecordBatch.from_arrays([as_long(np.unique(np.concatenate(found)))], ["chunk"])


OCCURRENCE = "row long, key long, chunk long, start long, end long, again boolean, before binary, after binary"


def _occurrences(batches: Iterator[pa.RecordBatch], mean: int, repeated, edges) -> Iterator[pa.RecordBatch]:
    """Every chunk that may occur elsewhere, with the bytes next to it where a match with some text ends there.

    The match ends within those bytes: a neighbour that matched as a whole would be repeated too, except
    that its cut depends on the bytes of a window before it.
    """
    for batch in batches:
        rows = []
        for row, key, (data, ends, digests) in zip(batch.column("row").to_pylist(), batch.column("key").to_pylist(),
                                                   chunked(batch.column("text"), mean)):
            known, again = _known(digests, ends, repeated.value)
            to_left, to_right = (_marked(edges.value, digests ^ side) for side in (BEFORE, AFTER))
            starts, large = np.concatenate([[0], ends]), np.flatnonzero(whole(ends))
            nearest = np.searchsorted(large, np.arange(len(ends)))  # among the large chunks, for each chunk
            for i in np.flatnonzero(known).tolist():
                before = after = None
                if i and to_left[i]:
                    other = starts[large[nearest[i] - 1]] if nearest[i] else 0
                    before = data[max(other - WINDOW, 0): starts[i]].tobytes()
                if i + 1 < len(known) and to_right[i]:
                    other = ends[large[nearest[i] + 1]] if nearest[i] + 1 < len(large) else len(data)
                    after = data[ends[i]: other + WINDOW].tobytes()
                rows.append((row, key, int(digests[i].view(np.int64)), int(starts[i]), int(ends[i]), bool(again[i]), before, after))
            if len(rows) > 10_000:
                yield _occurrence_batch(rows)
                rows = []
        yield _occurrence_batch(rows)


def _occurrence_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 5 + [pa.bool_(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in OCCURRENCE.split(", ")])


def widened(data: bytes, start: int, end: int, before: bytes | None, after: bytes | None) -> tuple[int, int]:
    """A match [start, end) with the bytes on both sides that the other text has too, cut back to whole words.

    Where no word of up to ``LONG_WORD`` bytes begins or ends there, it keeps whole characters.
    """
    first, last = start, end
    for x, y in zip(reversed(data[:start][-len(before or b""):]) if before else b"", reversed(before or b"")):
        if x != y:
            break
        first -= 1
    for x, y in zip(data[end: end + len(after or b"")], after or b""):
        if x != y:
            break
        last += 1
    left = next((i for i in range(first, min(start + LONG_WORD, end)) if i == 0 or data[i - 1] in BLANK), None)
    right = next((i for i in range(last, max(end - LONG_WORD, start), -1) if i == len(data) or data[i] in BLANK), None)
    if left is None:
        left = next(i for i in range(first, start + 1) if i == start or data[i] & 0xC0 != 0x80)
    if right is None:
        right = next(i for i in range(last, end - 1, -1) if i == end or data[i] & 0xC0 != 0x80)
    return left, right


def repeated_runs(data: bytes, found: list[dict], least: int) -> list[tuple[int, int]]:
    """[start, end) of the runs of neighbouring repeated chunks, widened to their edges, from ``least`` bytes on."""
    runs: list[list] = []
    for chunk in sorted(found, key=lambda c: c["start"]):
        if runs and runs[-1][1] == chunk["start"]:
            runs[-1][1], runs[-1][3] = chunk["end"], chunk["after"]
        else:
            runs.append([chunk["start"], chunk["end"], chunk["before"], chunk["after"]])
    out: list[tuple[int, int]] = []
    for start, end in sorted(widened(data, *run) for run in runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return [(a, b) for a, b in out if b - a >= least]


def _cut_out(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed, spans = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data = (text.as_py() or "").encode() if found.is_valid else b""
            runs = repeated_runs(data, found.as_py(), least) if found.is_valid else []
            edges = [0, *[edge for run in runs for edge in run], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            texts.append(kept.decode() if runs else text.as_py())
            removed.append(sum(b - a for a, b in runs))
            spans.append([{"start": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays(
            [batch.column("rest"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["rest", "text", "n_removed", "spans"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             mean: int = 32, least: int = 128, report: bool = False) -> DataFrame:
    """The input rows with passages cut out of the text that a document with a smaller id, or the same text
    further up, already has.

    Chunks have ``mean`` bytes on average; runs of repeated chunks are widened byte by byte to where the
    texts begin to differ, and removed from ``least`` bytes on.  (Repeats within one text keep their edges up
    to the first and from the last cut.)  Rows with the same id count as one
    document: none loses text to the other.  A null id sorts first.  Null texts stay null, empty texts
    empty, and a text may become empty.  Other columns pass through, whatever their names; an empty table
    gives an empty result.  With ``report`` the result has the id, the text, ``n_removed`` bytes and the
    removed ``spans`` instead.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.xxhash64(key, F.col(text_col)).alias("row"), key.alias("key"), F.col(text_col).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("rest"))
    texts = rows.select("row", "key", "text")
    chunks = (texts.mapInArrow(lambda batches: _digests(batches, mean), "key long, chunks array<long>")
              .select("key", F.explode("chunks").alias("chunk")))
    repeated = chunks.groupBy("chunk").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    marks = spark.sparkContext.broadcast(_marks(repeated))
    edges = spark.sparkContext.broadcast(_marks(texts.mapInArrow(lambda batches: _edges(batches, mean, marks), "chunk long")))
    met = materialize(spark, texts.mapInArrow(lambda batches: _occurrences(batches, mean, marks, edges), OCCURRENCE), "repeated-chunks")
    sources = met.groupBy("chunk").agg(F.min("key").alias("first"), *[
        F.min(F.when(F.col(side).isNotNull(), F.struct("key", side))).alias(side) for side in ("before", "after")])
    later = met.drop("before", "after").join(sources, "chunk").where("again or key > first")
    found = later.groupBy("row").agg(F.collect_set(F.struct(
        "start", "end", *[F.when(F.col(f"{side}.key") < F.col("key"), F.col(f"{side}.{side}")).alias(side)
                          for side in ("before", "after")])).alias("found"))  # no more than the document has chunks
    kind = rows.schema["rest"].dataType.simpleString()
    cut = (rows.join(found, "row", "left").select("rest", "text", "found")
           .mapInArrow(lambda batches: _cut_out(batches, least),
                       f"rest {kind}, text string, n_removed long, spans array<struct<start: long, end: long>>"))
    if report:
        return cut.select(F.col("rest").getField(id_col).alias(id_col), F.col("text").alias(text_col), "n_removed", "spans")
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
                        for c in docs.columns])
