"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at the tags that start a new line. The first pass
judges each block by itself: menus, forms and other parts that are not the
article go by their tags and class names, the rest by how many words are
links, how long the block is and how many of its words are stop words. Short
and unusual blocks stay undecided. The second pass gives those the verdict of
the nearest decided block in the same part of the page.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from refinery.llm.columns import with_computed
from refinery.llm.storage import read_table

#: Frequent words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
    more not of on one or other she so than that the their there they this to was we were what when which who will with you
    aber als am auch auf aus bei das dass dem den der des die durch ein eine einen einer er es für hat ich im ist mit
    nach nicht noch nur oder sich sie sind über um und von vor war wie wird zu zum zur
    au aux avec ce ces cette comme dans de du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
    pour que qui sa se ses son sont sur un une vous
    al como con del el ella entre era esta este fue ha hay las lo los más muy no para pero por qué se ser sin sobre su sus también una uno y ya
    che di della delle gli il nel non per più sono
    ao com da do dos em foi mais não nas no os pelo são uma
    aan dat een het niet ook te van voor werd zijn
    """.split()
)

#: Elements that are never part of an article.
OUTSIDE = frozenset("aside button dialog footer form head header menu nav select".split())

#: Class names and ids of such parts.
OUTSIDE_NAMES = frozenset(
    """
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer
    header login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies
    respond share sharing sidebar signup social sponsored subscribe toolbar widget
    """.split()
)
#: Words that such names may have besides; with any other word, as in "has-sidebar", they say something else.
NAME_PARTS = frozenset(
    """
    area bar block body bottom box container content group inner item items left link links list main mobile outer page
    panel primary right row secondary section site slot text title top wrap wrapper
    """.split()
)
#: What readers wrote is never the article, though each reply may be an ``article`` element.
REPLY_NAMES = frozenset("comment comments replies respond".split())
OUTSIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())

ARTICLE = frozenset("article main".split())

#: Elements whose content is no text.
_NO_TEXT = "script|style|noscript|template|textarea|iframe|svg|object|canvas|audio|video|annotation-xml|annotation"

#: Elements within a line of text; any other tag starts a new block.
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small
    span strike strong sub sup time tt u var wbr
    math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder
    munderover semantics
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that a block-level tag closes by itself.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_NO_TEXT})\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"\w+")

#: Blocks need this many characters, and this share of stop words, to be decided as text.
LONG_BLOCK = 70
STOP_WORD_SHARE = 0.2
#: A block with more of its characters in links is a list of links.
LINK_SHARE = 0.3
#: Pages with a smaller share of stop words are in a language that the list lacks.
KNOWN_LANGUAGE_SHARE = 0.08


@dataclass
class Block:
    """Text between two block-level tags, and the part of the page it lies in.

    ``named`` is the innermost element around it whose name tells that it is not the article, 0 if there is none.
    """

    part: int
    in_article: bool
    outside: bool
    named: int = 0
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    word_beside_links: bool = False

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _is_outside(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is never part of an article, and whether only its name says so."""
    if tag in OUTSIDE:
        return True, False
    named = False
    for attribute, *values in _NAMES.findall(attributes) if tag not in ("body", "html", *ARTICLE) else ():
        for name in "".join(values).lower().split():
            if attribute.lower() == "role":
                if name in OUTSIDE_ROLES:
                    return True, False
                continue
            words = {w for w in re.split(r"[_-]+", name) if w and not w.isdigit()}
            if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | NAME_PARTS:
                if words & REPLY_NAMES:
                    return True, False
                named = True
    return named, named


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, empty ones left out."""
    found, around, in_article, holds_article = _parsed(html)
    _judge_names(found, around, in_article, holds_article)
    return found


def _judge_names(found: list[Block], around: list[int], in_article: list[bool], holds_article: list[bool]) -> None:
    """Put blocks outside by the names around them, unless the named element holds the article itself.

    It does if it has an ``article`` or ``main`` and the page has none
    elsewhere, or if it has most of the page's text and is not just beside an
    article. ``around`` is the next named element around each one, and the
    first stands for the whole page.
    """
    if len(around) == 1:
        return
    chars = [0] * len(around)
    known = in_known_language(found)
    for block in found:
        verdict = first_verdict(block, known)
        if verdict or (verdict is None and block.in_article):
            chars[block.named] += len(block.text)
    elsewhere = holds_article[0]
    for i in range(len(around) - 1, 0, -1):
        chars[around[i]] += chars[i]
        holds_article[around[i]] |= holds_article[i]
    outside = [False] * len(around)
    for i in range(1, len(around)):
        most, holds = 2 * chars[i] > chars[0], holds_article[i]
        own = (most or holds) if not elsewhere else most and (holds or in_article[i])
        outside[i] = outside[around[i]] or not own
    for block in found:
        block.outside |= outside[block.named]


def _parsed(html: str) -> tuple[list[Block], list[int], list[bool], list[bool]]:
    """Blocks, and for every named element the one around it, whether it is in an article and whether one begins in it."""
    around, inside, holds_article = [0], [False], [False]
    found: list[Block] = []
    # Open elements as (tag, part, in an article, outside any, named); parts are numbered as they begin.
    stack = [("", 0, False, False, 0)]
    open_tags: dict[str, int] = {}
    current, parts, links, after = Block(0, False, False), 0, 0, 0

    def close(tag: str) -> None:
        while stack[-1][0] != tag:
            open_tags[stack.pop()[0]] -= 1
        open_tags[stack.pop()[0]] -= 1

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            current.pieces.append(text)
            current.link_chars += len(text) if links else 0
            current.word_beside_links |= not links and bool(_WORD.search(text))

    for match in _TAG.finditer(html):
        add(html[after : match.start()])
        after = match.end()
        _, slash, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if not tag:
            continue
        # An inline element named as an advert or the like is a part of its own.
        if tag in INLINE and not open_tags.get(tag) and (slash or tag in VOID or not _is_outside(tag, attributes)[0]):
            if tag == "a":
                links = 0 if slash else 1
            elif tag == "br":
                current.pieces.append(" ")
            continue
        found.append(current)
        links = 0
        if slash:
            if open_tags.get(tag):
                close(tag)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in SELF_CLOSING and stack[-1][0] == tag:
                close(tag)
            _, part, in_article, outside, named = stack[-1]
            not_article, by_name = _is_outside(tag, attributes)
            if tag == "header" and stack[-1][0] == "article":
                not_article = by_name = False  # an article's own headline
            if tag in ARTICLE or not_article:
                parts += 1
                part, in_article, outside = parts, in_article or tag in ARTICLE, outside or (not_article and not by_name)
            if by_name:
                around.append(named)
                inside.append(in_article)
                holds_article.append(False)
                named = len(around) - 1
            elif tag in ARTICLE and not outside:
                holds_article[named] = True
            stack.append((tag, part, in_article, outside, named))
            open_tags[tag] = open_tags.get(tag, 0) + 1
        current = Block(*stack[-1][1:])
    add(html[after:])
    return [b for b in (*found, current) if b.text], around, inside, holds_article


def _stop_words(text: str) -> tuple[int, int]:
    """How many stop words a text has, and how many words."""
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def in_known_language(found: list[Block]) -> bool:
    """Whether the longer texts of a page have stop words at all."""
    texts = [b.text for b in found if not b.outside]
    counts = [_stop_words(t) for t in texts if len(t) >= LONG_BLOCK]
    return sum(c[0] for c in counts) >= KNOWN_LANGUAGE_SHARE * sum(c[1] for c in counts)


def first_verdict(block: Block, known_language: bool = True) -> bool | None:
    """Whether a block is main text, judged by itself; None if undecided.

    Inside an article, sources, lists, names and foreign words are as good as their surroundings. So is a short line
    anywhere that has words beside its links.
    """
    text = block.text
    if block.outside:
        return False
    if block.link_chars > LINK_SHARE * len(text):
        short = len(text) < LONG_BLOCK and block.word_beside_links
        return None if block.in_article or short else False
    if len(text) < LONG_BLOCK:
        return None
    stop_words, words = _stop_words(text)
    if not known_language or stop_words >= STOP_WORD_SHARE * words:
        return True
    return None if block.in_article else False


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if there is none."""
    found = blocks(html or "")
    known = in_known_language(found)
    verdicts = [first_verdict(b, known) for b in found]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in found]
    for order in (range(len(found)), reversed(range(len(found)))):
        last: dict[int, int] = {}
        for i in order:
            part = found[i].part
            if verdicts[i] is not None:
                last[part] = i
            elif part in last:
                nearest[i].append((abs(i - last[part]), not verdicts[last[part]]))
    kept = []
    for block, verdict, near in zip(found, verdicts, nearest):
        if verdict is None:
            # Of two neighbours equally near, text wins; an article without any is all text.
            verdict = not min(near)[1] if near else block.in_article
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def page_texts(pages: DataFrame, keep: list[str], html_col: str = "html", name: str = "text") -> DataFrame:
    """The columns ``keep`` of every page and its main text."""
    return with_computed(pages, html_col, name, StringType(), lambda rows: [main_text(h) for h in rows], keep=keep)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    found = page_texts(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
