"""Alignment of two tokenizations of the same texts, and how often their tokens meet.

Both tokenizers cut the same bytes.  Wherever both have a token end, the text splits into independent
groups.  The shared ends are found by divide and conquer: look for one near the middle of an interval by
bisection, then do the same on both sides of it; an interval without a shared end inside is one group.
Tokens of a group are linked with each other, and a pair of ids counts the documents that link it, which
tells how well an id of one vocabulary translates into the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderfill.llm.hashing import text_chunks
from ladderfill.sources.storage import materialize

#: How byte-level BPE splits a text before it merges bytes.
BYTE_BPE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts of this many bytes share a row of the intermediate table, and with it a list of their pairs.
BLOCK_BYTES = 2 << 20
#: Such rows hold megabytes, and whoever writes or reads them has a whole row group in memory.
BLOCKS_PER_GROUP = 8
#: Groups with more links are counted by distinct ids instead of link by link.
LARGE_GROUP = 4096
#: The split's backtracking overflows on longer runs of white space; a slower encoder takes such texts.
LONG_BLANK = re.compile(r"\s{500}")


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizer.json`` whose ids follow the order of its merges."""

    def __init__(self, source: str):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        special = {t["content"] for t in json.loads(source)["added_tokens"]}
        vocabulary = {t: i for t, i in json.loads(source)["model"]["vocab"].items() if t not in special}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.steady = tokenizers.Tokenizer.from_str(source)
        self.steady.encode_special_tokens = True
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.sizes = np.array([len(p) for p in self.pieces])

    def encode(self, text: str) -> list[int]:
        if LONG_BLANK.search(text):
            return self.steady.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text by itself."""

    def __init__(self, source: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=source)
        self.encode = self.model.encode
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        self.sizes = np.array([len(p) for p in self.pieces])


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges [first, last) in a row, and where each range begins among them."""
    sizes = last - first
    begin = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(first - begin, sizes), begin


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the increasing arrays ``a`` and ``b`` of the values both hold; their last values are equal.

    All intervals of one depth are searched together.  An interval whose middle is not shared looks at
    twice as many values around it, until it finds a shared one or has seen all.
    """
    lo, hi, reach = np.array([0]), np.array([len(a) - 1]), np.array([0])
    found = [np.array([len(a) - 1])]
    while (some := lo < hi).any():
        lo, hi, reach = lo[some], hi[some], reach[some]
        middle = (lo + hi) // 2
        first, last = np.maximum(lo, middle - reach), np.minimum(hi, middle + reach + 1)
        near, begin = ranges(first, last)
        far = np.abs(near - np.repeat(middle, last - first)) * 2 + (near > np.repeat(middle, last - first))
        far[b[np.searchsorted(b, a[near])] != a[near]] = 2 * len(a)
        far = np.minimum.reduceat(far, begin)
        hit = far < 2 * len(a)
        cut = (middle + np.where(far % 2 == 1, far // 2, -(far // 2)))[hit]
        found.append(cut)
        wider = ~hit & ((first > lo) | (last < hi))
        lo, hi, reach = (np.concatenate([lo[hit], cut + 1, lo[wider]]), np.concatenate([cut, hi[hit], hi[wider]]),
                         np.concatenate([np.zeros(2 * len(cut), np.int64), 2 * reach[wider] + 1]))
    cuts = np.sort(np.concatenate(found))
    return cuts, np.searchsorted(b, a[cuts])


def digests(ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray], firsts: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; ``firsts`` are the texts' first groups."""
    (a, b), (in_a, in_b) = ids, sizes
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    merged = np.zeros(len(a) + len(b), np.int64)
    merged[np.arange(len(a)) + np.repeat(before_b, in_a)] = a
    merged[np.arange(len(b)) + np.repeat(before_a + in_a, in_b)] = b
    mark = np.full(len(merged), ord(","), np.uint8)
    mark[before_a + before_b] = ord(";")
    mark[before_a + in_a + before_b] = ord("|")
    width = 2 + sum((merged >= 10 ** k).astype(np.int64) for k in range(1, len(str(int(merged.max(initial=0))))))
    end = np.cumsum(width)
    written = np.zeros(int(width.sum()), np.uint8)
    written[end - width] = mark
    place, left = end - 1, merged
    while len(place):
        written[place] = left % 10 + ord("0")
        left = left // 10
        more = left > 0
        place, left = place[more] - 1, left[more]
    start = (end - width)[(before_a + before_b)[firsts]]
    return [sha256(written[i + 1: j]).hexdigest() for i, j in zip(start, [*start[1:], len(written)])]


def linked_pairs(ids: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray],
                 text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, links) for every distinct pair of ids that a text links; a pair is ``a << 32 | b``."""
    (a, b), (in_a, in_b) = ids, sizes
    before_a, before_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    large = np.flatnonzero(in_a * in_b > LARGE_GROUP)
    partners = in_b.copy()
    partners[large] = 0
    partners = np.repeat(partners, in_a)
    begin = np.repeat(before_b, in_a)
    other, _ = ranges(begin, begin + partners)
    texts, pairs = [np.repeat(np.repeat(text, in_a), partners)], [np.repeat(a, partners) << 32 | b[other]]
    links = [np.ones(len(other), np.int64)]
    for g in large:
        own, n_own = np.unique(a[before_a[g]: before_a[g] + in_a[g]], return_counts=True)
        its, n_its = np.unique(b[before_b[g]: before_b[g] + in_b[g]], return_counts=True)
        pairs.append((own[:, None] << 32 | its).ravel())
        links.append(np.outer(n_own, n_its).ravel())
        texts.append(np.full(len(pairs[-1]), text[g]))
    texts, pairs, links = map(np.concatenate, (texts, pairs, links))
    order = np.lexsort((pairs, texts))
    texts, pairs, links = texts[order], pairs[order], links[order]
    first = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (texts[1:] != texts[:-1])][: len(pairs)])
    return texts[first], pairs[first], np.add.reduceat(links, first) if len(first) else links


@dataclass
class Aligned:
    """Figures of some texts, and their distinct pairs with the number of links, text by text."""

    figures: np.ndarray  # text x (tokens of a, tokens of b, groups, links)
    digest: list[str]
    n_pairs: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def align(texts: list[str], a: ByteTokenizer, b: PieceTokenizer) -> Aligned:
    """Align the tokens of every text; texts that are empty or that a tokenizer alters have none."""
    found = Aligned(np.zeros((len(texts), 4), np.int64), [""] * len(texts), np.zeros(len(texts), np.int64),
                    np.zeros(0, np.int64), np.zeros(0, np.int64))
    rows, ids, ends = [], ([], []), []
    for row, (text, of_b) in enumerate(zip(texts, b.encode(texts, num_threads=1))):
        if text:
            whole = " " + text
            of_a, wanted = a.encode(whole), whole.encode()
            if all(b"".join([t.pieces[i] for i in own]) == wanted for t, own in ((a, of_a), (b, of_b))):
                rows.append(row)
                ids[0].append(np.array(of_a))
                ids[1].append(np.array(of_b))
    if not rows:
        return found
    last = [np.cumsum([len(i) for i in side]) - 1 for side in ids]
    ids = tuple(np.concatenate(side) for side in ids)
    cuts = shared_ends(np.cumsum(a.sizes[ids[0]]), np.cumsum(b.sizes[ids[1]]))
    sizes = tuple(np.diff(cut, prepend=-1) for cut in cuts)
    final = np.searchsorted(cuts[0], last[0])  # texts end at a shared end
    n_groups = np.diff(final, prepend=-1)
    text = np.repeat(np.arange(len(rows)), n_groups)
    texts_of, found.pairs, found.links = linked_pairs(ids, sizes, text)
    found.figures[rows] = np.stack([np.diff(last[0], prepend=-1), np.diff(last[1], prepend=-1), n_groups,
                                    np.add.reduceat(sizes[0] * sizes[1], final - n_groups + 1)], 1)
    found.n_pairs[rows] = np.bincount(texts_of, minlength=len(rows))
    for row, digest in zip(rows, digests(ids, sizes, final - n_groups + 1)):
        found.digest[row] = digest
    return found


@lru_cache(maxsize=1)
def _tokenizers(byte_source: str, piece_source: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(byte_source), PieceTokenizer(piece_source)


BLOCK_COLUMNS = ("n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
                 "n_pairs array<long>, entry array<int>, links array<long>, pair array<long>, held array<long>")


def _blocks(batches: Iterator[pa.RecordBatch], sources, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row per ``block_bytes`` of text, with the figures of its texts, their pairs as places in the list
    ``pair``, and by how many of the texts each of those is ``held``."""
    a, b = _tokenizers(*sources.value)
    ids, parts, size = [], [], 0

    def block() -> pa.RecordBatch:
        pairs, entry, held = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True, return_counts=True)
        figures = np.concatenate([p.figures for p in parts]).T
        columns = [*figures, [d for p in parts for d in p.digest], np.concatenate([p.n_pairs for p in parts]),
                   entry.astype(np.int32), np.concatenate([p.links for p in parts]), pairs, held]
        columns = [pa.concat_arrays(ids), *map(pa.array, columns)]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns],
                                          ["id", *[c.split()[0] for c in BLOCK_COLUMNS.split(", ")]])

    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text"), block_bytes):
            whole = data.tobytes()
            texts = [whole[i:j].decode() for i, j in zip(offsets, offsets[1:])]
            ids.append(batch.column("id").slice(row, len(texts)))
            parts.append(align(texts, a, b))
            size += len(whole)
            if size >= block_bytes:
                yield block()
                ids, parts, size = [], [], 0
    if parts:
        yield block()


def _counted(block: pa.Table, known: pa.Table, names: list[str]) -> pa.Table:
    """The figures of a block's texts, with ``n_best`` and ``count_sum`` from what is ``known`` of its pairs."""
    row = {c: block.column(c)[0].values for c in block.column_names if c != "block"}
    n_pairs, entry, links = (row[c].to_numpy() for c in ("n_pairs", "entry", "links"))
    order = np.argsort(known.column("pair").to_numpy())  # as in the block's own list
    end = np.cumsum(n_pairs)
    sums = [np.concatenate([[0], np.cumsum(links * known.column(c).to_numpy().astype(np.int64)[order][entry])]) for c in ("best", "count")]
    return pa.table([*[row[c] for c in names], *[pa.array(s[end] - s[end - n_pairs]) for s in sums]], [*names, "n_best", "count_sum"])


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The byte-level BPE and the sentencepiece model in a folder of tokenizers, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_blocks(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str,
                   id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The texts of ``docs`` tokenized and aligned, ``block_bytes`` to a row; see :func:`pair_counts` and :func:`align_tokens`."""
    with open(byte_file, encoding="utf-8") as byte_source, open(piece_file, "rb") as piece_source:
        sources = spark.sparkContext.broadcast((byte_source.read(), piece_source.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = rows.mapInArrow(lambda batches: _blocks(batches, sources, block_bytes),
                             f"id array<{rows.schema['id'].dataType.simpleString()}>, {BLOCK_COLUMNS}")
    return materialize(spark, blocks.withColumn("block", F.monotonically_increasing_id()), "token-alignment", BLOCKS_PER_GROUP)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, a_id, b_id, count, best) for every linked pair of ids: the documents that link it, and whether no
    other pair of its first id has more."""
    counts = blocks.select(F.inline(F.arrays_zip("pair", "held"))).groupBy("pair").agg(F.sum("held").alias("count"))
    counts = counts.withColumn("a_id", F.shiftright("pair", 32))
    top = counts.groupBy("a_id").agg(F.max("count").alias("top"))
    return counts.join(top, "a_id").select("pair", "a_id", F.col("pair").bitwiseAND((1 << 32) - 1).alias("b_id"), "count",
                                           (F.col("count") == F.col("top")).alias("best"))


def align_tokens(spark: SparkSession, docs: DataFrame, byte_file: str, piece_file: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and how its tokens under two tokenizers correspond.

    ``n_a`` and ``n_b`` tokens form ``n_groups`` groups between shared ends and ``n_links`` links within
    them.  ``count_sum`` adds up, over the links, how many documents link the same two ids; ``n_best`` links
    have the highest such count of their first id.  ``groups_sha256`` is the digest of all groups.  Both
    tokenizers see the text after one space.  Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have zeros and an empty digest.  Repeated rows count as documents of their
    own, other columns are ignored, and an empty table gives an empty result.
    """
    blocks = aligned_blocks(spark, docs, byte_file, piece_file, id_col, text_col)
    met = blocks.select(F.col("block").alias("of"), F.explode("pair").alias("pair")).join(pair_counts(blocks).select("pair", "count", "best"), "pair")
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kind = blocks.schema["id"].dataType.elementType.simpleString()
    found = blocks.drop("pair", "held").groupBy("block").cogroup(met.groupBy("of")).applyInArrow(
        lambda block, known: _counted(block, known, names),
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
