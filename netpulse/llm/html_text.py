"""The main text of web pages, as the best-scoring run of words and tags.

A page is a sequence of words and tags.  A word scores the log-odds of being main text,
given the elements around it; a tag scores below zero, the more so the rarer it is inside
main text.  One linear scan finds the contiguous run with the largest sum.  The weights
are learned from labelled pages: those that mark their own main text with ``article`` or
``main``.  Pages without such a mark are then read by the same weights."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most pages that weights are learned from; they are chosen by a hash of their text.
SAMPLE_PAGES = 2_000
# A quote starts a value only after "="; the value then ends at the next such quote.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+"
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|textarea)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*)({_ATTRIBUTES})>"
    r"|<[!?/][^>]*+>"
    r"|[^<]++|<", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(?<![^\s/\"'])([^\s=/]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S++))")
_NAMING = frozenset(("class", "id", "role"))
_NAME = re.compile(r"[a-z]+")
# Names such as "no-sidebar" tell what a page has or lacks, not what the element is.
_STATE = re.compile(r"(?<![\w-])(?:no|has|with|without)-[\w-]*")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(("article", "main"))
_SINGLE = frozenset(("comment", "reply"))
_COMMENTS = frozenset((".comment", ".comments", ".reply", ".replies"))
# Elements whose text is not shown as text of the page, and those that may stand in a head.
_HIDDEN = frozenset("title noscript template svg iframe select button".split())
_HEAD = frozenset("title noscript template base link meta".split())
# More different names than this around one word are not told apart.
_MOST_NAMES = 1_000
# Elements, classes, ids and roles that name a part of a page other than its main text.
_OTHER = frozenset(
    "nav footer header aside form menu dialog ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment "
    "comments contentinfo cookie cookies consent copyright disqus modal navbar navigation newsletter notice pagination "
    "popup promo promoted related replies reply search share sharing sidebar skip social sponsor sponsored subscribe "
    "toolbar widget".split())


@dataclass(frozen=True)
class Part:
    """A tag, or a stretch of text with the features of the elements around it."""

    tag: str = ""
    text: str = ""
    around: tuple[str, ...] = ()
    main: bool = False


class _Element:
    """An element of a page, with the words in it and whether its own end tag closed it."""

    __slots__ = ("tag", "attributes", "parent", "words", "closed", "wraps", "hidden", "main", "around")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.words, self.closed, self.wraps = 0, False, False


def _features(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    values = (" ".join(values) for name, *values in _ATTRIBUTE.findall(attributes) if name.lower() in _NAMING)
    return (tag, *(f".{n}" for n in sorted({n for value in values for n in _NAME.findall(_STATE.sub(" ", value.lower()))})))


def _named_other(e: _Element) -> bool:
    return any(f.lstrip(".") in _OTHER for f in _features(e.tag, e.attributes))


def _is_other_part(e: _Element) -> bool:
    """Whether an element is a part of its own, such as a comment or a sidebar.

    One of its names must say so as a whole: "comments" does, "comments-open" may be said
    of an article.  Only a single comment or reply is one under any longer name."""
    if e.tag in _OTHER:
        return True
    for name, *values in _ATTRIBUTE.findall(e.attributes) if "=" in e.attributes else ():
        if name.lower() in _NAMING:
            for value in _STATE.sub(" ", " ".join(values).lower()).split():
                words = set(_NAME.findall(value))
                if words and words <= _OTHER or words & _SINGLE:
                    return True
    return False


def _marks(elements: list[_Element]) -> list[_Element]:
    """The elements that mark main text: not those that are, or lie in, another part.

    A part around all marks and most of the page, such as a form, is no other part."""
    tagged = [e for e in elements if e.tag in _MAIN]
    held = Counter(tagged)
    for e in reversed(elements[1:]):
        held[e.parent] += held[e]
    other: dict[_Element | None, bool] = {None: False}
    for e in elements if tagged else ():
        around_all = e.tag not in _MAIN and held[e] == len(tagged) and 2 * e.words > elements[0].words
        excused = around_all and _COMMENTS.isdisjoint(_features(e.tag, e.attributes)) or e.tag == "body"
        other[e] = other[e.parent] or not excused and _is_other_part(e)
    return [e for e in tagged if not other[e]]


def _mark_wrappers(elements: list[_Element], marks: list[_Element]) -> None:
    """Mark the elements around the page's main text; their names say nothing of their words.

    The main text is the marked one with the most words, or else the page.  Within it, an
    element is taken to be around the text if it holds most words of its parent, and few
    are left beside it other than in parts with names of their own."""
    for e in elements:
        e.wraps = e.tag in ("", "html", "body")
    outer = above = max(marks, key=lambda e: e.words, default=elements[0])
    while above is not None:
        above.wraps, above = True, above.parent
    inside: dict[_Element, list[_Element]] = {}
    for e in elements[1:]:
        inside.setdefault(e.parent, []).append(e)
    while outer in inside:
        most = max(inside[outer], key=lambda e: e.words)
        beside = outer.words - most.words - sum(e.words for e in inside[outer] if e is not most and _named_other(e))
        if not (2 * most.words > outer.words and most.words >= 9 * beside) or most.tag != "form" and _is_other_part(most):
            break
        most.wraps, outer = True, most


def read_parts(page: str) -> Iterator[Part]:
    """The page in order, without scripts, styles, comments and the head."""
    elements = [_Element("", "", None)]
    open_elements, open_tags = elements[:], Counter()
    parts: list[tuple[str, str, _Element]] = []

    def close(at: int) -> None:
        for e in open_elements[at:]:
            open_tags[e.tag] -= 1
        del open_elements[at:]

    for found in _PART.finditer(page):
        tag = (found[3] or "").lower()
        if not tag:
            text = found[0]
            if found[1] is None and (text[0] != "<" or len(text) == 1):
                if open_elements[-1].tag == "head" and text.strip():
                    close(len(open_elements) - 1)
                parts.append(("", text, open_elements[-1]))
                open_elements[-1].words += len(text.split())
            continue
        if found[2]:
            if open_tags[tag]:
                at = next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag == tag)
                open_elements[at].closed = True
                close(at)
            parts.append((f"/{tag}", "", open_elements[-1]))
        else:
            # A head may lack its end tag: it ends where the body begins.
            if open_tags["head"] and (tag == "body" or open_elements[-1].tag == "head" and tag not in _HEAD):
                close(next(i for i, e in enumerate(open_elements) if e.tag == "head"))
            # Paragraphs and inline elements are often left open, and say nothing of what they hold.
            if tag not in _VOID and tag != "p" and tag not in _INLINE and not (tag == "svg" and found[4].endswith("/")):
                elements.append(_Element(tag, found[4], open_elements[-1]))
                open_elements.append(elements[-1])
                open_tags[tag] += 1
            parts.append((tag, "", open_elements[-1]))

    for e in reversed(elements[1:]):
        e.parent.words += e.words
    marks = _marks(elements)
    _mark_wrappers(elements, marks)
    marks = set(marks)
    for e in elements:
        above = e.parent
        # Without its end tag, a hidden element would hide all that follows.
        e.hidden = above is not None and above.hidden or e.tag in _HIDDEN and e.closed
        e.main = above is not None and above.main or e in marks
        e.around = above.around if above else ()
        if not e.wraps and len(e.around) < _MOST_NAMES:
            new = tuple(f for f in _features(e.tag, e.attributes) if f not in e.around)
            e.around = e.around + new if new else e.around
    for tag, text, e in parts:
        if not e.hidden and tag.lstrip("/") not in _HIDDEN and tag.lstrip("/") != "head":
            yield Part(tag, text, e.around, e.main)


def _speaks_against(around: Sequence[str]) -> bool:
    return any(f.lstrip(".") in _OTHER for f in around)


@dataclass(frozen=True)
class Weights:
    """Log-odds of being main text: of words by the elements around them, and of tags."""

    words: dict[str, float]
    tags: dict[str, float]

    def word(self, around: Sequence[str]) -> float:
        """1 for plain text, less by whatever speaks against main text.

        It is never far below 0, so that an advert between two paragraphs does not part them."""
        other = sum(-3.0 for f in around if f.lstrip(".") in _OTHER and f not in self.words)
        return max(-0.25, 1.0 + other + sum(self.words.get(f, 0.0) for f in around))

    def tag(self, name: str, main: bool = False) -> float:
        """Below 0, and hardly so where the page itself marks the text around as main text."""
        return -0.01 if main else self.tags.get(name.lstrip("/"), -0.5)


def learn_weights(pages: Sequence[str]) -> Weights:
    """Weights from pages that mark their main text; other pages teach nothing.

    Without any such page, only the names of page parts count."""
    inside, outside, tags_in, tags_out = Counter(), Counter(), Counter(), Counter()
    for page in pages:
        parts = list(read_parts(page))
        if not any(p.main and p.text for p in parts):
            continue
        for p in parts:
            odd = _speaks_against(p.around)
            if p.tag:
                # The tags of a menu say nothing of those elsewhere: its name speaks for itself.
                if not odd:
                    (tags_in if p.main else tags_out)[p.tag.lstrip("/")] += 1
            else:
                n = len(p.text.split())
                # A list or a table may be part of a menu as well as of an article.
                for f in (f for f in p.around if f[0] == "." or f in _OTHER):
                    (inside if p.main and not odd else outside)[f] += n
    words = {f: float(min(0.0, np.log((inside[f] + 0.5) / (outside[f] + 0.5)))) for f in {*inside, *outside}
             if inside[f] + outside[f] >= 20}
    tags = {t: float(np.clip(np.log((tags_in[t] + 0.5) / (tags_in[t] + tags_out[t] + 1)), -2.0, -0.01)) for t in {*tags_in, *tags_out}}
    return Weights(words, tags)


def part_scores(parts: Sequence[Part], weights: Weights) -> list[float]:
    """The score of every tag and stretch of text."""
    rates = {around: (weights.word(around), _speaks_against(around)) for around in {p.around for p in parts}}
    return [weights.tag(p.tag, p.main and not rates[p.around][1]) if p.tag else len(p.text.split()) * rates[p.around][0]
            for p in parts]


def best_run(scores: Sequence[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum, empty if none is above 0."""
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, run = total, (start, i + 1)
    return run


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best run, joined by empty lines; white space inside a block is one space.

    Parts inside the run that speak against main text are left out."""
    parts = list(read_parts(page or ""))
    if not parts:
        return ""
    start, end = best_run(part_scores(parts, weights))
    block, blocks = 0, []
    for p in parts[start:end]:
        if p.tag:
            block += p.tag.lstrip("/") not in _INLINE
        elif weights.word(p.around) > 0:
            blocks.append((block, p.text if p.text.strip() else " "))
        if p.tag == "br":
            blocks.append((block, " "))
    texts = (" ".join(html.unescape("".join(t for _, t in same)).split()) for _, same in groupby(blocks, lambda b: b[0]))
    return "\n\n".join(filter(None, texts))


def sample_pages(pages: DataFrame, html_col: str = "html", most: int = SAMPLE_PAGES) -> list[str]:
    """At most ``most`` different pages to learn from, of up to 200,000 characters each.

    They are chosen by a hash of their text before any is sent on, so that few more than
    ``most`` leave the tasks however many pages there are."""
    rows = pages.where(F.length(html_col).between(1, 200_000)).select(html_col)
    one_in = max(1, pages.count() // most)
    chosen = rows.where(F.pmod(F.xxhash64(html_col), F.lit(one_in)) == 0).distinct()
    return [row[0] for row in chosen.orderBy(F.xxhash64(html_col), html_col).limit(most).collect()]


def extract_text(pages: DataFrame, weights: Weights, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; a null page has an empty text."""
    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in rows], dtype=object)

    return pages.withColumn(text_col, text(F.col(html_col)))
