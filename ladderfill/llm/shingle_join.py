"""Similarity self-join of documents on word shingles, by parity sketches.

A document's set of shingles is dealt into parts by hash; the parity sketch holds, for each part, the
XOR of its shingles' 64-bit codes.  One differing shingle changes one part at most, so the number of
parts that differ is a lower bound of the symmetric difference.  A Jaccard similarity of ``t`` allows
a pair of a given size at most ``D`` differing shingles: of ``D + c`` parts at least ``c`` are equal.
Each document therefore publishes all parts but its ``c - 1`` emptiest, in a fixed global order, and
any pair similar enough shares a published part (the pigeonhole principle with a prefix filter).
Part counts depend on the size, so documents are joined within bands of sizes.

Documents sharing a part meet in the group of the smallest document that has it; there the whole sets
are compared.  Large groups are compared block against block, so no task holds an unbounded group.
Documents with equal sets are one class throughout and are never compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderfill.llm.components import connected_components
from ladderfill.llm.hashing import as_lists, mix, text_shingles
from ladderfill.sources.storage import materialize

#: Sizes of a band lie between its start and its start / similarity ** BAND_STEPS.
BAND_STEPS = 2


def set_class(own: np.ndarray) -> int:
    """A 64-bit fingerprint of a sorted set of hashes."""
    return int(mix((mix(own ^ np.uint64(0x5851F42D4C957F2D))).sum(keepdims=True) + np.uint64(len(own)))[0].view(np.int64))


def part_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The keys a set publishes, in its own size band and, when a partner may be smaller, in the one below."""
    t, size = percent / 100, len(own)
    step = t ** -BAND_STEPS
    band = int(math.log(size) / math.log(step) + 1e-9)
    keys = []
    for low in (band, band - 1):
        if low < 0 or (low < band and size * t > step ** band * (1 + 1e-9)):
            continue
        largest = int(step ** (low + 1) + 1e-6)  # size of the smaller set of a pair, at most
        differ = int((1 - t) / t * largest + 1e-9)
        spare = 1 + differ // 8 if differ else 0
        parts = differ + 1 + spare
        part = (own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        counts = np.bincount(part.astype(np.int64), minlength=parts)
        ends = np.cumsum(counts)
        parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(own))])
        content = parity[ends] ^ parity[ends - counts]
        key = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64((low + 1) << 32)))
        keys.append(key[np.lexsort((key, counts))[spare:]])
    return np.concatenate(keys)


def linked(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs that join similar sets, leaving out those between sets already joined.

    Compares all of ``left`` with all of ``right``, or ``left`` with itself when ``right`` is None.
    """
    sets = left + (right or [])
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    side = order >= len(left)
    label = np.arange(len(sets))
    marked = np.zeros(len(values), np.int32)
    for x in range(len(sets) - 1):
        # Partners are no smaller, and at most 100 / percent times as large.
        stop = int(np.searchsorted(sizes, sizes[x] * 100 // percent, side="right"))
        if stop <= x + 1:
            continue
        own = codes[begin[x]: begin[x + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[begin[x + 1]: begin[stop]]], begin[x + 1: stop] - begin[x + 1])
        marked[own] = 0
        total = sizes[x] + sizes[x + 1: stop] - shared
        near = 100 * shared >= percent * total
        if right is not None:
            near &= side[x + 1: stop] != side[x]
        for y in np.flatnonzero(near) + x + 1:
            if label[y] != label[x]:
                label[label == label[y]] = label[x]
                yield int(order[x]), int(order[y])


def _classes(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(text_shingles(batch.column("text"), words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_class(s) if len(s) else None for s in sets], pa.int64())], ["id", "row", "n", "class"])


def _published(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in text_shingles(batch.column("text"), words) if len(s)]
        for at in range(0, len(sets), 500):
            some = sets[at: at + 500]
            yield pa.RecordBatch.from_arrays([pa.array([set_class(s) for s in some], pa.int64()),
                                              as_lists([part_keys(s, percent) for s in some])], ["class", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in text_shingles(batch.column("text"), words)]
        for at in range(0, len(sets), 500):
            yield pa.RecordBatch.from_arrays(
                [batch.column("class").slice(at, 500), batch.column("groups").slice(at, 500),
                 pa.array(sets[at: at + 500], pa.binary())], ["class", "groups", "shingles"])


def _compared(table: pa.Table, percent: int) -> pa.Table:
    side = table.column("side").to_numpy()
    order = np.argsort(side, kind="stable")
    names = table.column("class").to_numpy()[order]
    sets = [np.frombuffer(table.column("shingles")[int(i)].as_py(), np.uint64) for i in order]
    cut = int((side == 0).sum())
    pairs = np.array(list(linked(sets[:cut], sets[cut:] or None, percent)), np.int64).reshape(-1, 2)
    return pa.table({"a": names[pairs[:, 0]], "b": names[pairs[:, 1]]})


def _maybe_among(rows: DataFrame, wanted: DataFrame, bits: int = 27) -> DataFrame:
    """The rows whose hash ``row`` may occur in ``wanted``: all that do, and a few others.

    Keeps texts that have no partner out of the next shuffle.  The hashes set bits in a bitmap of
    2 ** ``bits`` bits (16 MB by default, however large the tables), which is broadcast.
    """
    def spot(row: Column) -> Column:
        return F.pmod(row, F.lit(1 << bits)) + 1

    marks = wanted.groupBy(F.bitmap_bucket_number(spot(F.col("row"))).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot(F.col("row")))).alias("bitmap"))
    at = F.bitmap_bit_position(spot(rows["row"])).cast("int")
    byte = F.conv(F.hex(F.substr("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = (F.bitmap_bucket_number(spot(rows["row"])) == F.col("bucket")) & (F.getbit(byte, at % 8) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")


def _grouped(spark: SparkSession, docs: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """(id, row, n, component, first) per row of docs(id, row, text); first is a component's row to keep."""
    members = materialize(spark, docs.mapInArrow(
        lambda batches: _classes(batches, words), "id long, row long, n long, class long"), "shingle-classes")
    classes = (members.where("class is not null").groupBy("class")
               .agg(F.min(F.struct("id", "row")).alias("first"), F.max("n").alias("n")))
    key = Window.partitionBy("key")
    met = (docs.select("text").mapInArrow(lambda batches: _published(batches, words, percent),
                                          "class long, keys array<long>")
           .select("class", F.explode("keys").alias("key"))
           .select("class", F.min("class").over(key).alias("leader"), F.max("class").over(key).alias("last"))
           .where("leader < last").select("leader", "class").distinct())
    met = materialize(spark, met.join(classes, "class").select("leader", "class", "n", "first.row"), "shingle-groups")
    blocks = met.groupBy("leader").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    groups = met.join(blocks, "leader").groupBy("row", "class").agg(
        F.collect_list(F.struct("leader", "blocks")).alias("groups"))  # no more than the class has keys
    sets = (_maybe_among(docs.select("row", "text"), met).join(groups, "row").dropDuplicates(["row"]).select("class", "groups", "text")
            .mapInArrow(lambda batches: _sets(batches, words),
                        "class long, groups array<struct<leader: long, blocks: int>>, shingles binary"))
    links = (sets.select("class", "shingles", F.inline("groups"))
             .withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") > F.col("other")).cast("int").alias("side"), "class", "shingles")
             .groupBy("leader", "i", "j").applyInArrow(lambda table: _compared(table, percent), "a long, b long"))
    roots = connected_components(spark, links, "a", "b")
    rooted = classes.join(roots, classes["class"] == roots.node, "left").select(
        "class", "first", F.coalesce("root", "class").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return (members.join(rooted.join(least, "root").select("class", "least"), "class", "left")
            .select("id", "row", "n", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("least.id"))
                    .alias("component"), F.coalesce("least.row", "row").alias("first")))


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.select("id", F.xxhash64("id", "text").alias("row"), "text")


def similar_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80, block: int = 2_000_000) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100.  Words are runs of anything but ASCII white space, A-Z lower-cased; a
    shorter text is one shingle.  Null, empty and blank texts have no shingles and link with nothing:
    their component is their own id.  Repeated rows link with each other, and each keeps its row.  A
    null id takes part like any other and sorts first.  Other columns are ignored; an empty table
    gives an empty result.  Sets are compared by 64-bit hashes of shingles, in blocks of ``block``.
    """
    found = _grouped(spark, _rows(docs, id_col, text_col), words, percent, block)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"))


def distinct_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 80, block: int = 2_000_000) -> DataFrame:
    """The input rows, with one document left of each group that ``similar_documents`` links: its smallest id.

    Documents without words all stay.  Of rows that repeat both id and text, one stays.
    """
    kept = _grouped(spark, _rows(docs, id_col, text_col), words, percent, block).where("row = first")
    name = "row" if "row" not in docs.columns else "row_" + "_".join(docs.columns)
    rows = docs.withColumn(name, F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)))
    kept = kept.select(F.col("row").alias(name)).distinct()
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
