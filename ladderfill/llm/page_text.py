"""The main text of web pages, by two passes over their blocks.

A page's markup cuts it into blocks of text.  Some blocks say by their markup that they are menus, adverts,
comments and the like; they go.  The first pass decides the others that are clear: long blocks with many
stop words are text, blocks made of links and long ones without stop words are not.  Short blocks are
unclear by themselves, so in the second pass each takes the label of the nearest decided block.  Inside an
``<article>`` only lists of links are decided against, because all else there is part of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch, and
#: frequent particles of Chinese and Japanese.
STOP_WORDS = frozenset("""
the of and to in a is that for it was on are as with his they at be this from have or by not but what all were when we
there can an your which their if will each about how up out them then she many some so these would other into has more
der die das und ist in den von zu mit sich des auf für nicht ein eine als auch es an werden aus er hat dass sie nach wird
bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei
le la les de des du et un une est en que qui dans pour pas sur au aux il elle par plus ne ce se sont avec son sa ses ou mais
el los las del y en que es un una por con no para su al lo como más o pero sus le ya este sí porque esta entre cuando muy
il lo gli di che è per non si da con sono del della come più ma anche nel alla ha questo o os as do da em um uma não mais
het een van op te dat zijn voor met niet aan ook er maar om dan bij nog naar wordt
的 是 了 在 不 和 有 我 他 这 の は に を た が で て と し
""".split())
WORD = re.compile(r"[぀-ヿ㐀-鿿]|[^\W\d_぀-ヿ㐀-鿿]+")

#: Characters from which a block is long, its least share of stop words, and its largest share of link text.
LONG, STOP_SHARE, LINK_SHARE = 80, 0.2, 0.5

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
MARKUP = re.compile(rf"""<!--.*?(?:--!?>|\Z)|<[!?/](?![a-z])[^>]*+(?:>|\Z)
    |<(?P<raw>script|style|title|textarea|iframe|noframes|xmp)(?![^\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)(?![^\s/>])[^>]*+(?:>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?<![^\s"'])hidden(?=[\s/]|\Z)|display\s*:\s*none""", re.I)

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav noscript ol
optgroup option p pre search section select summary svg table tbody td template tfoot th thead tr ul""".split())
VOID = frozenset({"hr"})
#: Elements whose end tag may be left out: the next of these elements ends them.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Elements and words in names of elements that hold no main text.  An article may begin inside the first
#: kind, which often wraps or precedes it without an end tag, but not inside the second.
LOOSE = frozenset("""nav header form menu button select label search dialog noscript template svg ad ads advert adverts
advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies gdpr login modal navbar navigation newsletter
notice notices alert paywall popup promo share sharing signup social sponsor sponsored subscribe toolbar""".split())
FIRM = frozenset("""aside footer sidebar comment comments reply replies respond disqus related recommended complementary
contentinfo copyright widget""".split())


@dataclass
class Block:
    text: str
    zone: str  # article, main, loose, firm or empty
    heading: bool  # of a part of the page; a title (h1) is none
    linked: float

    @property
    def is_text(self) -> bool | None:
        """The first pass's decision, None where the block is unclear."""
        if self.linked > LINK_SHARE:
            return False
        if len(self.text) < LONG:
            return None
        words = WORD.findall(self.text.lower())
        return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * max(len(words), 1)


def zone_of(tag: str, attributes: str, outer: str) -> str:
    """The zone that an element opens inside the zone ``outer``."""
    if outer == "firm" or tag in ("html", "body"):
        return outer
    marks = {tag}
    for names in NAMES.findall(attributes) if attributes else ():
        for name in names.strip("\"'").split():
            words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
            if not words & {"has", "no", "with", "without"}:  # a layout, as in "with-sidebar"
                marks |= words
    if marks & FIRM:
        return "firm"
    if tag in ("article", "main"):
        return "article" if outer == "article" else tag
    if outer == "article" or marks & {"article", "entry", "post", "story"}:
        marks.discard("header")  # the heading of the article itself
    return "loose" if marks & LOOSE or attributes and HIDDEN.search(attributes) else outer


def blocks(html: str) -> list[Block]:
    """The blocks of text between block elements, with character references decoded and white space joined."""
    found: list[Block] = []
    open_tags: list[tuple[str, str]] = []
    count = dict.fromkeys(BLOCKS, 0)
    parts: list[str] = []
    linked, in_link, heading, at = 0, False, False, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, open_tags[-1][1] if open_tags else "", heading, linked / len(text)))
        parts.clear()
        linked = 0

    def close() -> None:
        count[open_tags.pop()[0]] -= 1

    for mark in [*MARKUP.finditer(html), None]:
        text = unescape(html[at: mark.start() if mark else len(html)])
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if mark is None:
            break
        at = mark.end()
        tag, end = (mark["tag"] or "").lower(), mark["end"]
        if tag == "a":
            in_link = not end
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            finish()
            heading = not end and re.fullmatch("h[2-6]", tag) is not None
            if end:
                in_link = False
                while count[tag]:
                    last = open_tags[-1][0]
                    close()
                    if last == tag:
                        break
            elif tag not in VOID:
                while open_tags and tag in ENDED_BY.get(open_tags[-1][0], ()):
                    close()
                open_tags.append((tag, zone_of(tag, mark["attributes"], open_tags[-1][1] if open_tags else "")))
                count[tag] += 1
    finish()
    return found


def inherited(page: list[Block], labels: list[bool | None], article: bool) -> list[bool]:
    """The second pass: unclear blocks take the label of the nearest decided block, text first at equal distance.

    A heading takes that of the next one, as it belongs to what follows.  In an article, lists of links pass
    their label on to their own heading only.  Where no block is clearly text, the unclear ones are.
    """
    after: list[int | None] = [None] * len(page)
    for i in reversed(range(len(page) - 1)):
        after[i] = i + 1 if labels[i + 1] is not None else after[i + 1]
    out, before = [], None
    for i, label in enumerate(labels):
        if label is not None:
            before = i
        elif article:
            label = not (page[i].heading and after[i] == i + 1 and labels[i + 1] is False)
        elif True not in labels:
            label = True
        else:
            near = [k for k in (before, after[i]) if k is not None]
            if page[i].heading and after[i] is not None:
                near = [after[i]]
            least = min(abs(k - i) for k in near)
            label = any(labels[k] for k in near if abs(k - i) == least)
        out.append(label)
    return out


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    page = blocks(html or "")
    zone = next((z for z in ("article", "main") if any(b.zone == z for b in page)), "")
    page = [b for b in page if b.zone == zone]
    labels = [b.is_text for b in page]
    if True not in labels:  # perhaps a language whose stop words are not known
        labels = [False if b.linked > LINK_SHARE else None for b in page]
    if zone == "article":  # a single link, or a long block without stop words, is unclear there
        links = [False, *[b.linked > LINK_SHARE for b in page], False]
        labels = [False if own and (before or after) else label or None
                  for before, own, after, label in zip(links, links[1:], links[2:], labels)]
    return "\n".join(b.text for b, keep in zip(page, inherited(page, labels, zone == "article")) if keep)


@F.pandas_udf(T.StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The input rows with the main text of their page as ``text`` and its code points as ``n_chars``.

    The page itself is left out, and so are input columns of those two names.  Null and empty pages and pages
    without main text have an empty text.  Text is whole: whatever its length, no block is cut.  Every row
    is handled by itself, so repeated rows stay and an empty table gives an empty result.
    """
    rest = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return (pages.select(*rest, _main_texts(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
