"""Operators for language-model data against brute-force versions, on rows the tests make up."""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ladderfill.llm.chunk_dedup import remove_repeated_passages
from ladderfill.llm.decontamination import contained_items, without_items
from ladderfill.llm.language_id import identify_language, train_pieces, vocabulary_path
from ladderfill.llm.repeated_windows import repeated_spans
from ladderfill.llm.shingle_join import _maybe_among, distinct_documents, linked, part_keys, similar_documents
from ladderfill.llm.source_mixing import mix_sources
from ladderfill.llm.toxicity import learn_lexicon, score_toxicity
from ladderfill.llm.url_filter import features, judge_urls, train_url_model
from ladderfill.llm.vector_neighbors import border_width, both_ways, link_recall, near_duplicates, pruned_neighbours, range_search

SCHEMA = "doc_id long, text string, lang string, source string, key string, row long"


def prose(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choice("abdefgiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, a shared passage, and odd rows; two columns have clashing names."""
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 70)
    changed = base.split()
    changed[100] = "changed"
    texts = [base, base, " ".join(changed), prose(rng, 60) + " " + passage, prose(rng, 90) + " " + passage + " " + prose(rng, 9),
             None, "", " \n", "one", "One", "été " * 80, "a" * 450, prose(rng, 6000), prose(rng, 30), prose(rng, 30)]
    rows = [(i, t, "en", "s", "k", 0) for i, t in enumerate(texts)] + [(13, texts[13], "en", "s", None, None), (None, "null id here", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_match_brute_force(spark, docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            label = [label[i] if x == label[j] else x for x in label]
    expected = [(r.doc_id, len(s), min((q.doc_id for q, m in zip(rows, label) if m == own and q.doc_id is not None), default=None))
                for r, s, own in zip(rows, sets, label)]
    got = [tuple(r) for r in similar_documents(spark, docs, words=4, percent=85, block=300).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = [r.doc_id for r in distinct_documents(spark, docs).collect()]
    assert sorted(kept, key=str) == sorted([0, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, None], key=str)


def test_every_pair_above_the_threshold_shares_a_key():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 6, 13, 40, 333, 2000):
        for _ in range(20):
            own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            drop = rng.integers(0, int(len(own) * 0.15) + 1)
            other = np.unique(np.concatenate([own[drop:], rng.integers(0, 1 << 63, rng.integers(0, max(int(0.17 * len(own)) - drop, 0) + 1), dtype=np.uint64)]))
            if 100 * len(np.intersect1d(own, other)) >= 85 * len(np.union1d(own, other)):
                assert len(np.intersect1d(part_keys(own, 85), part_keys(other, 85)))
                assert list(linked([own], [other], 85))


def test_no_wanted_row_is_filtered_out(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("row"), "id")
    wanted = rows.where("id % 7 = 0").select("row")
    found = {r.id for r in _maybe_among(rows, wanted, bits=20).collect()}
    assert found >= set(range(0, 20_000, 7)) and len(found) < 3000
    assert _maybe_among(rows, wanted.limit(0)).count() == 0
    assert _maybe_among(rows, wanted, bits=3).count() == 20_000  # a full bitmap lets all pass


def test_repeated_spans_match_brute_force(spark, docs):
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = collections.Counter(t[i:i + 60] for t in texts for i in range(len(t) - 59))
    expected = []
    for r, t in zip(rows, texts):
        gone = {k for i in range(len(t) - 59) if seen[t[i:i + 60]] > 1 for k in range(i, i + 60)}
        runs = sum(k - 1 not in gone for k in gone)
        expected.append((r.doc_id, len(t), len(gone), runs, hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in repeated_spans(spark, docs, length=60, bucket=500).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_lines_of_a_fixed_width_repeat_within_one_text(spark):
    """For every width: the text repeats from one window and one line on, and not a byte earlier."""
    rng = random.Random(12)
    cases = [(length, width, more) for length, widths in ((60, (7, 31, 32, 33, 50)), (200, (127, 128, 129))) for width in widths for more in (-1, 0, 40)]
    for length in (60, 200):
        own = [(i, (prose(rng, width)[: width - 1] + "\n") * 40, length + width + more) for i, (n, width, more) in enumerate(cases) if n == length]
        table = spark.createDataFrame([(i, text[:size]) for i, text, size in own], "doc_id long, text string")
        found = {r.doc_id: r.n_removed for r in repeated_spans(spark, table, length=length).collect()}
        assert found == {i: 0 if cases[i][2] < 0 else size for i, _, size in own}


def test_passages_stay_with_the_first_document(spark, docs):
    found = {r.doc_id: r for r in remove_repeated_passages(docs, report=True).collect()}
    source = {r.doc_id: r.text for r in docs.collect()}
    assert found[0].text == source[0] and found[1].text == "" and found[3].text == source[3]
    assert 300 < found[4].n_removed < len(source[4]) - 400
    assert found[5].text is None and found[6].text == "" and found[12].text == source[12]
    assert remove_repeated_passages(docs).columns == docs.columns


def test_passages_are_removed_to_their_edges(spark):
    """Made-up texts around shared passages of just over 50 words; each text's own words are found nowhere else."""
    rng = random.Random(8)
    passages = [prose(rng, 52) for _ in range(40)] + ["é" * 200, "漢字" * 60]
    rows, expected = [], {}
    for i in range(120):
        passage = passages[i % len(passages)]
        before, after = (" ".join(f"{side}{i}x{k}" for k in range(rng.randint(0, 40))) for side in "pq")
        rows.append((i, f"{before} {passage} {after}", i))
        expected[i] = f"{before} {passage} {after}" if i < len(passages) else f"{before}  {after}"
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == ["doc_id", "text", "key"]
    spaced = [i for i in expected if i % len(passages) < 40]
    assert {i: " ".join(got[i].split()) for i in spaced} == {i: " ".join(expected[i].split()) for i in spaced}
    assert all(got[i] == expected[i] for i in range(len(passages)))
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_items_are_found_by_their_share_of_shingles(spark, docs):
    text = {r.doc_id: r.text for r in docs.collect()}
    inside = " ".join(text[12].split()[3000:3040]).upper().replace(" ", ", ", 5)
    half = " ".join(text[12].split()[100:120]) + " " + " ".join(text[14].split()[:20])
    items = spark.createDataFrame([(1, inside), (2, half), (3, "one"), (4, None), (5, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.containment) for r in contained_items(spark, docs, items, block=2).collect()] == [(12, 1, 1.0)]
    assert without_items(spark, docs, items).count() == docs.count() - 1
    assert without_items(spark, docs, items.limit(0)).count() == docs.count()


def test_short_items_and_unspaced_scripts_are_found(spark):
    items = ["3 + 4 = ?", "Capital of Peru?", "水的沸点是多少度？请回答。", "น้ำเดือดที่อุณหภูมิเท่าไร", "where «is» the—old harbour"]
    texts = ["Sum: 3 + 4 = 7", "the capital of peru, of course", "问题：水的沸点是多少度,请回答！谢谢", "ถาม น้ำเดือดที่อุณหภูมิเท่าไร ตอบ", "Where is the old harbour",
             "3 and 4", "capital of", "peru", "水是多少", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.containment) for r in contained_items(spark, table, known).collect()) == [(i, i, 1.0) for i in range(5)]
    assert sorted(r.doc_id for r in without_items(spark, table, known).collect()) == [5, 6, 7, 8, 9]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 30, "sch" if i % 2 else "qu"), "de" if i % 2 else "fr") for i in range(80)]
    table = spark.createDataFrame(rows + [(90, None, "de"), (91, "12 !", None)], "doc_id long, text string, lang string")
    model = train_pieces(spark, table.where("doc_id < 40"), vocabulary_path())
    found = {r.doc_id: r for r in identify_language(spark, table, model).collect()}
    assert all(found[i].lang_pred == ("de" if i % 2 else "fr") and found[i].score > 0.9 for i in range(40, 80))
    assert found[90].lang_pred == found[91].lang_pred == "und"
    assert {r.lang_pred for r in identify_language(spark, table, train_pieces(spark, table.limit(0), vocabulary_path())).collect()} == {"und"}


def test_runs_that_no_piece_covers_leave_the_language_clear(spark):
    """The separators are made up for the test."""
    rng = random.Random(6)
    rows = [(i, prose(rng, 30, "sch" if i % 2 else "qu"), "de" if i % 2 else "fr") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = [(k, prose(rng, 30, "sch") + " " + run + " " + prose(rng, 5, "sch")) for k, run in enumerate(("＝" * 16, "🎉" * 12, "𐎠𐎡𐎢" * 40))]
    found = identify_language(spark, spark.createDataFrame(odd, "doc_id long, text string"), train_pieces(spark, table, vocabulary_path())).collect()
    assert [r.lang_pred for r in found] == ["de"] * 3 and all(0.9 < r.score <= 1 for r in found)


def test_toxic_terms_are_learned(spark):
    """The insult is a made-up word; digits and look-alike letters hide it in some texts."""
    rng = random.Random(3)
    rows = [(i, prose(rng, 40) + (" grobnik " + prose(rng, 5) if i % 4 == 0 else "")) for i in range(200)]
    docs_ = spark.createDataFrame(rows + [(400, "you gr0bn1k"), (401, "you grоbnik"), (402, None), (403, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(spark, docs_, learn_lexicon(spark, docs_, labels)).collect()}
    assert all(found[i].predicted == int(i % 4 == 0) for i in range(120, 200))
    assert [found[i].predicted for i in (400, 401, 402, 403)] == [1, 1, 0, 0]
    assert score_toxicity(spark, docs_, learn_lexicon(spark, docs_, labels.limit(0))).where("predicted = 1").count() == 0


def test_url_rules_and_model(spark):
    labelled = spark.createDataFrame([(f"http://{a}-{i}.com/x", b) for i in range(30) for a, b in (("casino", 1), ("garden", 0))], "url string, blocked int")
    urls = spark.createDataFrame([(u, 1) for u in ("HTTP://A.Example.NET/en/1?q", "http://example.net/fr", "http://xnet/", "http://casino-77.com",
                                                   "http://garden-77.com/#a", "http://a.example.com/de/", None, "no url")], "url string, score int")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, train_url_model(labelled)).collect()}
    assert found["HTTP://A.Example.NET/en/1?q"] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found["http://example.net/fr"][2:] == ("net/", "block") and found["http://xnet/"][2] is None
    assert found["http://casino-77.com"][3] == "block" and found["http://garden-77.com/#a"] == ("garden-77.com", "/", None, "allow")
    assert found["http://a.example.com/de/"][2:] == ("example.com/de/", "block") and found[None][:3] == found["no url"][:3] == ("", "", None)



def test_url_model_computes_its_labelled_urls_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            computed.add(1)
            yield row

    # Made-up urls for the test, one of them twice and some without a label or a host.
    urls = [(f"http://{a}-{i}.com/x", b) for i in range(30) for a, b in (("casino", 1), ("garden", 0))]
    odd = [urls[0], ("http://park.com/", None), ("no url", 0), (None, 0), ("", 1)]
    labelled = spark.createDataFrame(spark.sparkContext.parallelize(urls + odd, 1).mapPartitions(count), "url string, blocked int")
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert train_url_model(labelled) is not None
    assert computed.value == len(urls + odd)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_repeated_ngrams_of_a_url_count_once(spark):
    labelled = [(f"http://{a}-{i}.com/x", b) for i in range(30) for a, b in (("casino", 1), ("garden", 0))]
    hashing = train_url_model(spark.createDataFrame(labelled, "url string, blocked int")).stages[0]
    found = features(spark.createDataFrame([("http://aaaaaaaa.com/xyxyxyxyxy",), ("http://b.org",), (None,)], "url string"))
    rows = hashing.transform(found).select("grams", "counts").collect()
    distinct = hashing.transform(found.withColumn("grams", F.array_distinct("grams"))).select("counts").collect()
    assert len(rows[0].grams) > len(set(rows[0].grams))
    assert [r.counts for r in rows] == [r.counts for r in distinct]


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(40, 16))
    x = np.repeat(centre, 10, 0) + rng.normal(size=(400, 16)) * 0.08
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, x[0].tolist(), None), (904, x[0].tolist(), 0)]
    found = {r.vec_id: r for r in near_duplicates(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), shard=60).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    true = near.sum(1) - 1 + near[:, 0]
    got = np.array([found[i].n_links for i in range(400)])
    assert (got <= true).all() and got.sum() >= 0.9 * true.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (900, 901, 902, 903)) and found[904].component_id == 0


def test_links_of_dense_groups_and_spread_pairs_are_found(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    dense = unit(unit(rng.normal(size=64)) + 0.09 * unit(rng.normal(size=(4000, 64))))
    single = unit(rng.normal(size=(4000, 64)))
    pairs = np.concatenate([single, unit(single + 0.17 * unit(rng.normal(size=single.shape)))])
    for x, shard in ((dense, 1000), (pairs, 100)):
        table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
        found = near_duplicates(spark, table, shard=shard).cache()
        assert 0.99 <= link_recall(table, found, sample=2000) <= 1


def test_few_vectors_tell_how_wide_a_border_is():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    assert border_width(x[:20], 0.98) == pytest.approx(border_width(x, 0.98), rel=0.2)
    assert border_width(x[:1], 0.98) <= border_width(x[[0, 0]], 0.98) == pytest.approx(0.1, abs=0.001)


def test_a_search_finds_all_links_in_a_small_part_of_the_graph():
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    x = unit(np.repeat(unit(rng.normal(size=(10, 64))), 300, 0) + 0.1 * unit(rng.normal(size=(3000, 64))))
    near = pruned_neighbours(x)
    row, slot = np.nonzero(near >= 0)
    links = both_ways(row, near[row, slot], len(x))
    for own in rng.integers(0, len(x), 200):
        visited, cosine = range_search(x[[own]], np.array([own]), x, links, 0.98, 8)
        assert set(visited[cosine[0] >= 0.98]) == set(np.flatnonzero(x @ x[own] >= 0.98))
        assert len(visited) == len(set(visited)) < 1000


def test_mix_follows_its_targets(spark):
    rows = [(i, "a" if i % 10 else "b", "x" if i % 3 else "y", 10) for i in range(30_000)]
    table = spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, source string, lang string, copies int")
    mixed = mix_sources(spark, table, {"source": F.col("source"), "lang": F.col("lang")}, {"source": 0.0, "lang": 1.0}, F.col("copies"), share=0.3)
    total = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert abs(total["a"] / total["b"] - 1) < 0.05 and abs(sum(total.values()) / 9000 - 1) < 0.05
    assert mix_sources(spark, table.limit(0), {"source": F.col("source")}, {"source": 1.0}, F.col("copies")).count() == 0
