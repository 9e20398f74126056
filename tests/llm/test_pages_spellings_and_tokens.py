"""Main texts of pages, groups of spellings and aligned tokens, each against a plain version of itself."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from ladderfill.llm.page_text import extract_text, main_text
from ladderfill.llm.spelling_variants import document_words, group_spellings
from ladderfill.llm.token_alignment import (BLOCKS_PER_GROUP, ByteTokenizer, align_tokens, aligned_blocks, linked_pairs, pair_counts,
                                            shared_ends, vocabulary_files)

LINE = "This is a line of the text that has many of the words which are in it for the reader, and more."


# ---------------------------------------------------------------- pages (all made up)

@pytest.mark.parametrize("html, text", [
    ("", ""), (None, ""), ("<nav>Menu</nav>", ""), ("a < b &amp; c", "a < b & c"), ("<p>Hello", "Hello"),
    ("<script>if (a<b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p>Yes", "Yes"),
    ("<article><h1>Title</h1><p>One<b>two</b>\n three&nbsp;four<br>five<p>six<footer>no</footer>", "Title\nOnetwo three four five\nsix"),
    ("<header>Site</header><main><p>Hi</p></main><p>out</p>", "Hi"),
    ("<article>Text<section id='comments'><article class='comment'>Nice!</article></section></article>", "Text"),
    ("<article><header><h1>Kept</h1></header><p><a href=x>A link</a><p>b<h2>See also</h2><ul><li><a>1</a><li><a>2</a></ul></article>",
     "Kept\nA link\nb"),
    ("<nav>No end tag <article>Still found</article>", "Still found"),
    ("<div class='with-sidebar'>Kept</div><div class='sidebar'>gone</div><form>Name</form>", "Kept"),
])
def test_main_text_of_a_page(html, text):
    assert main_text(html) == text


def test_short_blocks_follow_the_nearest_clear_block():
    links = "<div><a href=a>Some other page</a></div>" * 3
    page = f"{links}<div>Near the links.</div>{links}<div>Intro.</div><div>{LINE}</div><div>End.</div>"
    assert main_text(page) == f"Intro.\n{LINE}\nEnd."
    assert main_text("<div>xq zv kk </div><div>" + "xq zv kk " * 30 + f"</div><div>{LINE}</div>") == LINE


def test_pages_keep_their_rows_and_columns(spark):
    long = " ".join(["word"] * 200_000)
    pages = spark.createDataFrame([(1, None, "x"), (1, f"<p>{long}</p>", "x"), (None, "<p>é€😀", None), (None, "<p>é€😀", None)],
                                  "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "", 0), (1, long, len(long)), (None, "é€😀", 3), (None, "é€😀", 3)], key=str)
    assert extract_text(pages.limit(0)).count() == 0


# ---------------------------------------------------------------- spellings

def edits_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] if len(a) < len(b) else a[k + 1:] == b[k + 1:])


def test_spellings_match_all_comparisons(spark):
    random.seed(5)
    words = Counter()
    for _ in range(60):  # invented words with close relatives of very different frequency
        word = "".join(random.choices("abcdeé", k=random.randint(6, 10)))
        for k in (400, 30, 2, 1):
            words[word] += random.randint(1, k)
            at = random.randrange(len(word))
            word = random.choice([word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "e" + word[at + 1:]])
    rows = [(w, 0) for w, n in words.items() for _ in range(n)] + [(None, 1), ("", 1)]
    got = group_spellings(spark, spark.createDataFrame(rows, "word string, n long")).collect()
    known = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in known if edits_apart(w, o)] for w in known}
    form = {w: min(near[w], key=lambda o: (-known[o], o)) for w in known if near[w]}
    form = {w: f for w, f in form.items() if known[f] >= 10 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert sorted(map(tuple, got)) == sorted(
        (w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items())
    assert any(root(w) != f for w, f in form.items())  # chains of several steps occur


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Don't ÄRGER äb-12c", "x"), (2, None, "y"), (3, " 1 ", "z")], "id long, text string, word string")
    assert sorted(map(tuple, document_words(docs).collect())) == [(1, "c"), (1, "don"), (1, "t"), (1, "Ärger"), (1, "äb")]
    assert group_spellings(spark, document_words(docs.limit(0))).count() == 0


# ---------------------------------------------------------------- tokens

#: Made-up texts: none, special tokens as plain text, characters a tokenizer alters, long runs, copies.
TEXTS = [None, "", " ", "<|endoftext|> a <s> </s> <0x41> <unk>", "a▁b", " " * 3000 + "x", "a" * 5000, "日本語 ünï\n\n\t x",
         "  two  spaces ", "the the the", "the the the", "\x00 \r\n", "ab" * 3000 + " " * 700 + "~~~~~" * 900, "ﬁ Ａ",
         "Unbelievable tokenization of antidisestablishmentarianism, 1234567 times."]


def plain_alignment(texts):
    """The same figures from one merged walk over both lists of tokens."""
    byte_file, piece_file = vocabulary_files()
    a = tokenizers.Tokenizer.from_file(byte_file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    size_a = [len(p) for p in ByteTokenizer(open(byte_file, encoding="utf-8").read()).pieces]
    size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in range(b.get_piece_size())]
    groups = []
    for text in texts:
        own = []
        if text and b.decode(b.encode(text)) == text and "▁" not in text:
            left, right, ga, gb, at_a, at_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text), [], [], 0, 0
            while left or right:
                if left and at_a <= at_b:
                    ga.append(left.pop(0))
                    at_a += size_a[ga[-1]]
                else:
                    gb.append(right.pop(0))
                    at_b += size_b[gb[-1]]
                if at_a == at_b:
                    own.append((ga, gb))
                    ga, gb = [], []
        groups.append(own)
    links = [[(p, q) for g in own for p in g[0] for q in g[1]] for own in groups]
    held = Counter(pair for of_text in links for pair in set(of_text))
    top = defaultdict(int)
    for (p, _), n in held.items():
        top[p] = max(top[p], n)
    return held, [(k, sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), len(of_text),
                   sum(held[x] == top[x[0]] for x in of_text), sum(held[x] for x in of_text),
                   sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in own).encode()).hexdigest() if own else "")
                  for k, (own, of_text) in enumerate(zip(groups, links))]


def test_aligned_tokens_match_a_plain_walk(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "block")
    held, expected = plain_alignment(TEXTS)
    got = align_tokens(spark, docs, *vocabulary_files(), id_col="block")
    assert sorted(map(tuple, got.collect())) == expected
    counts = pair_counts(aligned_blocks(spark, docs, *vocabulary_files(), id_col="block")).collect()
    assert {(r.a_id, r.b_id): r["count"] for r in counts} == held
    assert align_tokens(spark, docs.limit(0), *vocabulary_files(), id_col="block").count() == 0


def test_few_blocks_of_aligned_texts_are_in_memory_at_once(spark):
    docs = spark.createDataFrame([(k, f"text number {k}") for k in range(40)], "doc_id long, text string").coalesce(1)
    blocks = aligned_blocks(spark, docs, *vocabulary_files(), block_bytes=1)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in blocks.inputFiles()]
    groups = [f.row_group(k).num_rows for f in files for k in range(f.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= BLOCKS_PER_GROUP


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(np.append(rng.integers(1, 80, rng.integers(0, 60)), 80)) for _ in range(2))
        i, j = shared_ends(a, b)
        assert (a[i] == np.intersect1d(a, b)).all() and (a[i] == b[j]).all()


def test_large_groups_count_like_small_ones():
    ids = np.array([1, 2, 1, 3] * 40), np.array([5, 6, 5] * 30)
    _, pairs, links = linked_pairs(ids, (np.array([160]), np.array([90])), np.array([0]))
    assert dict(zip(pairs.tolist(), links.tolist())) == Counter((int(p) << 32) | int(q) for p in ids[0] for q in ids[1])
