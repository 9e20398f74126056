"""Bit predictions of where a text repeats itself, by online logistic mixing of hashed contexts.

Reading a text word by word, two bits come before each word.  The first says whether the word is the one that
followed the previous word the last time (only asked if that word occurred before); the second, whether it is
any word the text has used already.  Only other words need a model of the language.

Every bit has five hashed contexts, which reach back over words: the place in the text, the previous word, the
previous two, the last three outcomes, and the last outcome with the previous word's number of uses.  Counts
from the training texts turn each into log odds.  The rate so far in this very text is a sixth input, so
predictions adapt as the text is read.  Weights, gated by place, are learned online in every partition of
the training texts and averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderfill.llm.hashing import LOWER, mix, span_hashes, text_chunks, words

CONTEXTS, SLOTS, GATES = 5, 1 << 15, 16
INPUTS = CONTEXTS + 2  # the contexts, the text's own rate, and a constant
FOLLOWS, USED = 0, 1
#: Outcomes of a word: new to the text, used before, or following the previous word as the last time.
NEW, AGAIN, AS_BEFORE, NONE = 0, 1, 2, 3


@dataclass
class Bits:
    """The bits of one kind for some texts: the words they belong to, contexts, own rates, gates and values."""

    at: np.ndarray
    slots: np.ndarray
    rate: np.ndarray
    gate: np.ndarray
    value: np.ndarray


def earlier_by(values: np.ndarray, place: np.ndarray, back: int, missing: int) -> np.ndarray:
    """What ``values`` were ``back`` words earlier in the same text."""
    out = np.full(len(values), missing, values.dtype)
    out[back:] = values[:-back]
    out[place < back] = missing
    return out


def reuse(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Bits]]:
    """(outcome by word, log10 probability of each reused word among those used, the bits of both kinds).

    ``first`` has the index of each text's first word, and one more entry.  There is at least one word.
    """
    n = len(hashes)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(n) - first[:-1][text]
    key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    fresh = np.r_[True, key[order[1:]] != key[order[:-1]]]
    uses, last = np.zeros(n, np.int64), np.full(n, -1)
    uses[order] = np.arange(n) - np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    last[order[1:]] = np.where(fresh[1:], -1, order[:-1])
    guess = earlier_by(last, place, 1, -1) + 1  # 0 where the previous word is new
    asked = guess > 0
    follows = asked & (hashes[guess] == hashes)
    outcome = np.where(follows, AS_BEFORE, np.where(uses > 0, AGAIN, NEW))
    chosen = np.log10(np.maximum(uses, 1) / np.maximum(place, 1))
    before = [earlier_by(outcome, place, k, NONE) for k in (1, 2, 3)]
    word = [earlier_by(hashes, place, k, 0) for k in (1, 2)]
    gate = np.minimum(np.log2(place + 1).astype(np.int64), GATES - 1)
    often = np.minimum(earlier_by(uses, place, 1, 0), 15)
    contexts = np.stack([gate.astype(np.uint64), word[0], word[0] * np.uint64(3) + mix(word[1]),
                         (before[0] * 16 + before[1] * 4 + before[2]).astype(np.uint64), (before[0] * 16 + often).astype(np.uint64)])
    found = []
    for kind, ask, value in ((FOLLOWS, asked, follows), (USED, (place > 0) & ~follows, uses > 0)):
        row = np.arange(CONTEXTS, dtype=np.uint64)[:, None] + np.uint64(kind * CONTEXTS)
        at = np.flatnonzero(ask)
        slots = (mix(contexts[:, at] + (row + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)) % np.uint64(SLOTS)).astype(np.int64)
        counts = np.stack([np.cumsum(ask & value), np.cumsum(ask & ~value)]).astype(float)
        own = counts[:, at] - np.where(first[:-1][text[at]] > 0, counts[:, first[:-1][text[at]] - 1], 0)
        own[0] -= value[at]
        own[1] -= ~value[at]
        found.append(Bits(at, slots + row.astype(np.int64) * SLOTS, np.log((own[0] + 0.4) / (own[1] + 0.4)), gate[at] + kind * GATES, value[at]))
    return outcome, chosen, found


class ReuseModel:
    """Counts by slot and bit value, and mixing weights by gate."""

    def __init__(self):
        self.counts = np.zeros((2 * CONTEXTS * SLOTS, 2))
        self.weights = np.full((2 * GATES, INPUTS), 0.2)
        self.weights[:, -1] = 0

    def inputs(self, bits: Bits) -> np.ndarray:
        seen = self.counts[bits.slots]
        return np.concatenate([np.log((seen[..., 1] + 0.4) / (seen[..., 0] + 0.4)), bits.rate[None], np.ones((1, len(bits.at)))])

    def log10(self, bits: Bits) -> np.ndarray:
        """log10 probability of every bit's value."""
        mixed = np.einsum("ij,ji->i", self.weights[bits.gate], self.inputs(bits))
        return -np.logaddexp(0, np.where(bits.value, -mixed, mixed)) / np.log(10)

    def learn(self, bits: Bits, rate: float = 0.05, batch: int = 2048) -> None:
        """Predict the bits with what is known, improve the weights step by step, then count the bits."""
        inputs = self.inputs(bits)
        for a in range(0, len(bits.at), batch):
            x, gate, value = inputs[:, a: a + batch], bits.gate[a: a + batch], bits.value[a: a + batch]
            error = value - 1 / (1 + np.exp(-np.clip(np.einsum("ij,ji->i", self.weights[gate], x), -30, 30)))
            size = np.bincount(gate, minlength=2 * GATES) + 16
            for k in range(INPUTS):
                self.weights[:, k] += rate * np.bincount(gate, error * x[k], 2 * GATES) / size
        for value in (0, 1):
            self.counts[:, value] += np.bincount(bits.slots[:, bits.value == value].ravel(), minlength=len(self.counts))


def with_ends(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text with one more for its end, which is never a word used before."""
    return np.insert(hashes, first[1:], np.uint64(0)), first + np.arange(len(first))


def choice(chance: np.ndarray, outcome: np.ndarray, among_used: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each word once its bits are known, from its ``chance`` in the language.

    A new word shares the chance that words already used leave over.  A used one has half its share of the
    text so far, and half its share of the used words' chance.  Words without a chance of their own here (0)
    add nothing to the new ones: their chance comes later.
    """
    new = np.where(outcome == NEW, chance, 0)
    total = np.cumsum(new) - new
    used = np.clip(total - np.repeat(total[first[:-1]], np.diff(first)), 0, 0.999)
    with np.errstate(divide="ignore", invalid="ignore"):
        again = np.log10((10.0 ** among_used + np.where(used > 0, np.minimum(chance / used, 1), 0)) / 2)
        fresh = np.where(chance > 0, np.log10(chance), 0) - np.log10(1 - used)
    return np.where(outcome == NEW, fresh, np.where(outcome == AGAIN, again, 0))


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model, size = ReuseModel(), 0
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text"), 1 << 20):
            starts, ends, first = words(data, offsets)
            hashes, first = with_ends(span_hashes(LOWER[data], starts, ends), first)
            for bits in reuse(hashes, first)[2]:
                model.learn(bits)
            size += len(hashes)
    used = np.flatnonzero(model.counts.any(1))
    weights = model.weights.ravel()
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[used, -1 - np.arange(len(weights))]), pa.array(np.r_[model.counts[used, 0], weights * size]),
         pa.array(np.r_[model.counts[used, 1], np.full(len(weights), float(size))])], ["slot", "zeros", "ones"])


def learn_reuse(texts: DataFrame) -> ReuseModel:
    """The model of the column ``text``.  Its size is fixed: what comes to the driver is at most one row per slot."""
    sums = (texts.select("text").mapInArrow(_learn, "slot long, zeros double, ones double")
            .groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toPandas())
    model = ReuseModel()
    slot, values = sums["slot"].to_numpy(np.int64), sums[["zeros", "ones"]].to_numpy(float)
    model.counts[slot[slot >= 0]] = values[slot >= 0]
    known = (slot < 0) & (values[:, 1] > 0)
    model.weights.ravel()[-1 - slot[known]] = values[known, 0] / values[known, 1]
    return model
