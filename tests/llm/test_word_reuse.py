"""Reuse of words within texts against a plain loop, and urls judged without any label."""

import math
import random

import numpy as np
import pytest

from ladderfill.llm.hashing import mix
from ladderfill.llm.url_filter import judge_urls, train_url_model
from ladderfill.llm.word_reuse import AGAIN, AS_BEFORE, NEW, ReuseModel, choice, reuse, with_ends


def table(texts):
    """Word hashes of texts given as lists of small numbers, each with its end."""
    flat = np.array([w for t in texts for w in t], np.uint64)
    return with_ends(mix(flat + np.uint64(1)), np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64))


def test_outcomes_and_rates_match_a_plain_loop():
    rng = random.Random(2)
    texts = [[rng.randrange(6) for _ in range(rng.randrange(25))] for _ in range(40)] + [[], [1], [1, 1, 1, 1]]
    outcome, among_used, kinds = reuse(*table(texts))
    found = [{int(at): (bool(v), float(r)) for at, v, r in zip(b.at, b.value, b.rate)} for b in kinds]
    row = 0
    for text in texts:
        tally = [[0, 0], [0, 0]]
        for i, w in enumerate([*text, None]):
            earlier = [j for j in range(i - 1) if text[j] == text[i - 1]] if i else []
            follows = bool(earlier) and text[earlier[-1] + 1] == w
            used = w in text[:i]
            assert outcome[row] == (AS_BEFORE if follows else AGAIN if used else NEW)
            if used:
                assert among_used[row] == pytest.approx(math.log10(text[:i].count(w) / i))
            for kind, asked, value in ((0, bool(earlier), follows), (1, i > 0 and not follows, used)):
                assert (row in found[kind]) == asked
                if asked:
                    no, yes = tally[kind]
                    assert found[kind][row] == (value, pytest.approx(math.log((yes + 0.4) / (no + 0.4))))
                    tally[kind][value] += 1
            row += 1


def test_probabilities_of_the_next_word_add_up_to_no_more_than_one():
    rng = random.Random(3)
    chances = np.array([0.3, 0.25, 0.2, 0.1, 0.1, 0.05])  # the last one is the end's
    model = ReuseModel()
    for bits in reuse(*table([[rng.randrange(5) for _ in range(30)] for _ in range(50)]))[2]:
        model.learn(bits)
    for size in (0, 1, 2, 5, 12):
        text = [rng.randrange(5) for _ in range(size)]
        total = 0
        for w in range(6):
            hashes, first = table([[*text, w] if w < 5 else text])
            outcome, among_used, kinds = reuse(hashes, first)
            bits = np.zeros(len(hashes))
            for b in kinds:
                bits[b.at] += model.log10(b)
            p = chances[[*text, w, 5][: len(hashes)]]
            total += 10 ** (bits + choice(p, outcome, among_used, first))[size]
        assert 0.5 < total <= 1 + 1e-9


def test_urls_without_labels(spark):
    urls = spark.createDataFrame([(1, None), (2, "nothing"), (3, "http://a.net/x"), (4, "http://b.com/")], "page_id long, url string")
    model = train_url_model(spark.createDataFrame([("http://a.com/", None)], "url string, blocked int"))
    assert model is None
    assert {(r.page_id, r.verdict, r.score) for r in judge_urls(urls, model).collect()} == {
        (1, "allow", None), (2, "allow", None), (3, "block", None), (4, "allow", None)}
    one_label = train_url_model(spark.createDataFrame([("http://a.com/", 0)], "url string, blocked int"))
    assert {r.verdict for r in judge_urls(urls, one_label).where("page_id <> 3").collect()} == {"allow"}
