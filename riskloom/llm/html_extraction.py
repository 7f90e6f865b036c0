"""Extract the main text of web pages as the maximum-sum subsequence of their word and tag scores.

The probability that each token kind belongs to the article is estimated from labelled pages. Words are scored with
that probability (positive) and tags with its logarithm (negative). A single linear scan then finds the contiguous
region with the highest sum. This follows Pasternack and Roth, "Extracting article text from the web" (2009).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, xxhash64

from riskloom.llm.corpus import text_or_empty

MAX_LABELLED_PAGES = 2_000
# Weight of the prior, as a pseudo-count of labelled tokens.
PRIOR_TOKENS = 20
# Probability floor that caps the penalty per tag, so that a single ad does not split an article in two.
MIN_TAG_PROBABILITY = 0.05

# HTML element names, grouped by their role in text extraction.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote caption figcaption td th tr br".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center ul ol dl table figure details summary fieldset address hr".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
NON_BOILERPLATE_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
INVISIBLE_TAGS = frozenset(
    "title script style template noscript svg iframe object canvas select textarea button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)

# Once started, each alternative always matches (up to the end of the page if needed), which keeps the scan linear.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest>(?: =\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>] )*+) >?
        | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in ("script", "style", "title", "textarea")
}
# Truncate character references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_CHARREF_DIGITS_PATTERN = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*+")


class Token(NamedTuple):
    """A tag or a run of words. ``kind`` is ``<name>`` for a tag and the enclosing context for words."""

    kind: str
    # "inside" or "outside" the page's article element, or "unmarked" if the page has none.
    zone: str
    block_no: int
    count: int
    text: str


@dataclass(frozen=True)
class TokenWeights:
    """In-article and total token counts per zone and kind from labelled pages. Unseen pairs fall back to the prior."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, kind: str) -> float:
        in_article, total = self.counts.get((zone, kind), (0, 0))
        probability = (in_article + PRIOR_TOKENS * _prior_probability(zone, kind)) / (
            total + PRIOR_TOKENS
        )
        return (
            math.log(max(probability, MIN_TAG_PROBABILITY))
            if kind[0] == "<"
            else probability
        )


def learn_weights(
    pages: DataFrame, label_col: str | None = None, max_pages: int = MAX_LABELLED_PAGES
) -> TokenWeights:
    """Learn token weights from at most ``max_pages`` pages, sampled by a hash of ``page_id`` and ``url``.

    ``label_col`` names a column with each page's ground-truth text, one block per line. Pages without ground truth are
    labelled from their ``<article>`` or ``<main>`` markup, or skipped if they have none.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for html, ground_truth in zip(batch["html"], batch["truth"], strict=True):
                for token, label in _label_tokens(
                    tokenize_html(html.as_py()), ground_truth.as_py()
                ):
                    # Also count every token as "unmarked" to learn weights for pages without article markup.
                    for zone in {token.zone, "unmarked"}:
                        counts[zone, token.kind, label] += token.count
        if counts:
            columns = zip(
                *((*key, count) for key, count in counts.items()), strict=True
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), ["zone", "kind", "label", "tokens"]
            )

    page_hash = xxhash64("page_id", "url").alias("lot")
    (cutoff,) = (
        pages.select(page_hash)
        .orderBy("lot")
        .limit(max_pages)
        .agg(F.max("lot"))
        .first()
    )
    ground_truth = (col(label_col) if label_col else lit(None)).cast("string")
    sample_df = pages.select(
        page_hash, text_or_empty("html").alias("html"), ground_truth.alias("truth")
    ).filter(col("lot") <= cutoff)
    counts_df = sample_df.dropDuplicates(["lot"]).mapInArrow(
        count_tokens, "zone string, kind string, label boolean, tokens long"
    )
    # Safe to collect: zones and kinds come from fixed lists, so there are at most a few hundred rows.
    rows = (
        counts_df.groupBy("zone", "kind")
        .agg(expr("sum(IF(label, tokens, 0))"), F.sum("tokens"))
        .collect()
    )
    return TokenWeights(
        {(zone, kind): (in_article, total) for zone, kind, in_article, total in rows}
    )


def extract_articles(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` for each input row, without a shuffle.

    Null, empty and boilerplate-only pages yield empty text. Malformed markup is parsed on a best-effort basis, and ties
    go to the first region. Null ids or urls and duplicate rows are preserved; empty input yields empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), weights) for html in htmls], pa.string()
        )

    return pages.select(
        "page_id",
        "url",
        arrow_udf(extract_batch, "string")(text_or_empty("html")).alias("text"),
    )


def extract_main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of the blocks that overlap the highest-scoring region, one per line, excluding boilerplate."""
    tokens = tokenize_html(html)
    start, stop = find_max_sum_region(
        [token.count * weights.weight(token.zone, token.kind) for token in tokens]
    )
    selected_blocks = {token.block_no for token in tokens[start:stop]}
    return "\n".join(
        _block_texts(
            token for token in tokens if token.block_no in selected_blocks
        ).values()
    )


def find_max_sum_region(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, or an empty range if no score is positive."""
    max_sum = 0.0
    best_region = (0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > max_sum:
            max_sum, best_region = running_sum, (start, stop)
    return best_region


def tokenize_html(html: str) -> list[Token]:
    """Return the visible text and tags in document order. Tags nested inside a boilerplate element are omitted."""
    page = _Page(html)
    has_article = _classify_elements(page.elements)
    tokens, block_no = [], 0
    for element, text in page.events:
        zone = (
            "unmarked"
            if not has_article
            else "inside" if element.in_article else "outside"
        )
        if text is not None:
            kind = (
                "furniture"
                if element.in_furniture
                else "link" if element.in_link else element.block
            )
            tokens.append(Token(kind, zone, block_no, len(text.split()), text))
        elif not element.parent.in_furniture:
            name = (
                element.name
                if element.name in BLOCK_TAGS or element.name == "a"
                else "inline"
            )
            block_no += element.name in BLOCK_TAGS
            tokens.append(
                Token(
                    "<furniture>" if element.in_furniture else f"<{name}>",
                    zone,
                    block_no,
                    1,
                    "",
                )
            )
    return tokens


def _prior_probability(zone: str, kind: str) -> float:
    if kind == "furniture" or zone == "outside":
        return 0.001
    if zone == "inside":
        return 0.99
    if kind[0] != "<":
        return 0.1 if kind == "link" else 0.9
    return (
        0.6
        if kind == "<a>"
        else 0.9 if kind == "<inline>" or kind[1:-1] in TEXT_BLOCK_TAGS else 0.1
    )


def _block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    blocks = groupby(
        (token for token in tokens if token.kind != "furniture"),
        lambda token: token.block_no,
    )
    texts = (
        (block_no, " ".join("".join(token.text for token in group).split()))
        for block_no, group in blocks
    )
    return {block_no: text for block_no, text in texts if text}


def _label_tokens(
    tokens: list[Token], ground_truth: str | None
) -> Iterator[tuple[Token, bool]]:
    """Yield (token, label) pairs. The label is true for article text and for tags between its first and last words."""
    if ground_truth is None:
        article_blocks = {
            token.block_no for token in tokens if token.zone == "inside" and token.text
        }
        if not article_blocks:
            return
    else:
        lines = {" ".join(line.split()) for line in ground_truth.splitlines()}
        article_blocks = {
            block_no for block_no, text in _block_texts(tokens).items() if text in lines
        }
    is_article = [
        bool(t.text.strip()) and t.kind != "furniture" and t.block_no in article_blocks
        for t in tokens
    ]
    article_indices = [i for i, label in enumerate(is_article) if label] or [0]
    for i, token in enumerate(tokens):
        yield token, (
            is_article[i]
            if token.text
            else article_indices[0] < i < article_indices[-1]
        )


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    parent: _Element | None = None
    block: str = "body"
    unseen: bool = False
    in_link: bool = False
    in_furniture: bool = False
    is_landmark: bool = False
    in_article: bool = False
    has_title: bool = False
    # Word counts excluding link text. ``words`` also excludes boilerplate; ``all_words`` includes it.
    words: int = 0
    all_words: int = 0


class _Page:
    """A parsed page: ``elements`` in document order, and ``events`` as (element, None) for tags or (element, text)."""

    def __init__(self, html: str) -> None:
        self.elements = [_Element("")]
        self.open = [self.elements[0]]
        self.open_names = Counter()
        self.events: list[tuple[_Element, str | None]] = []
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["closing"]:
                attrs = reversed(_ATTRIBUTE_PATTERN.findall(markup["rest"]))
                self._start(
                    tag, {name.lower(): value.strip("\"'") for name, value in attrs}
                )
            if tag and (markup["closing"] or markup["rest"].endswith("/")):
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._text(html[pos:])

    def _start(self, tag: str, attrs: Mapping[str, str]) -> None:
        block = self.open[-1].block
        if (
            tag in BLOCK_TAGS
            and tag != "br"
            and (block == "p" or block == tag and tag in ("li", "dt", "dd", "td", "th"))
        ):
            if not self.open[-1].unseen or self.open[-1].name == block:
                self._end(block)
        parent = self.open[-1]
        # Ignore hints on headings (ids name the topic) and in code listings (classes are for syntax highlighting).
        use_hints = (
            attrs
            and tag not in NON_BOILERPLATE_TAGS
            and not (self.open_names["pre"] or self.open_names["code"])
        )
        hints = _attribute_keywords(attrs) if use_hints else set()
        hints |= {tag} & BOILERPLATE_TAGS
        if self.open_names["article"]:
            # A header inside an article contains the title, so it is not boilerplate.
            hints.discard("header")
        element = _Element(
            tag,
            parent,
            block=tag if tag in BLOCK_TAGS else parent.block,
            unseen=parent.unseen
            or tag in INVISIBLE_TAGS
            or bool(attrs)
            and _is_hidden(attrs),
            in_link=tag == "a" and "href" in attrs or parent.in_link,
            in_furniture=not hints.isdisjoint(BOILERPLATE_KEYWORDS)
            or not hints.isdisjoint(BOILERPLATE_TAGS),
            is_landmark=tag in ("article", "main")
            or attrs.get("role") in ("article", "main"),
            has_title=tag == "h1",
        )
        self.elements.append(element)
        self._note(element, None)
        if tag not in VOID_TAGS:
            self.open.append(element)
            self.open_names[tag] += 1

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self.open_names[tag] and closed_tag != tag:
            element = self.open.pop()
            closed_tag = element.name
            self.open_names[closed_tag] -= 1
            self._note(element, None)

    def _text(self, text: str) -> None:
        if text:
            self._note(
                self.open[-1],
                unescape(
                    _CHARREF_DIGITS_PATTERN.sub(r"\1", text) if "&#" in text else text
                ),
            )

    def _note(self, element: _Element, text: str | None) -> None:
        if not element.unseen:
            self.events.append((element, text))
            if text and not element.in_link:
                element.words += len(text.split())


def _attribute_keywords(attrs: Mapping[str, str]) -> set[str]:
    """Return the keywords in class, id and role.

    Names such as ``has-sidebar`` or ``tag-social`` are skipped because they do not describe the element itself.
    """
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    return set().union(
        *(
            words
            for words in word_sets
            if words.isdisjoint(("has", "with", "no", "tag", "category"))
        )
    )


def _is_hidden(attrs: Mapping[str, str]) -> bool:
    style = attrs.get("style", "").lower().replace(" ", "")
    return "hidden" in attrs or "display:none" in style or "visibility:hidden" in style


def _classify_elements(elements: list[_Element]) -> bool:
    """Flag boilerplate and article elements in place, and return whether an article element was found."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.has_title |= element.has_title
        element.all_words += element.words
        element.parent.all_words += element.all_words
    # Ancestors of the titled article, such as a page-wide form or an unclosed menu, are not boilerplate.
    ancestor = next(
        (
            el
            for el in descendants
            if el.is_landmark and (el.has_title or el.name == "main")
        ),
        None,
    )
    while ancestor:
        ancestor.in_furniture, ancestor = False, ancestor.parent
    for element in descendants:
        has_main_content = element.has_title and 2 * element.all_words > root.all_words
        element.in_furniture = (
            element.parent.in_furniture or element.in_furniture and not has_main_content
        )
    for element in reversed(descendants):
        element.parent.words += 0 if element.in_furniture else element.words

    # Teasers also use <article>, so a candidate must contain the title or more than a third of the page's words.
    candidates = (
        el
        for el in descendants
        if el.is_landmark and (el.has_title or 3 * el.words > root.words)
    )
    landmarks = [el for el in candidates if el.words and not el.in_furniture]
    article = max(
        landmarks,
        key=lambda el: (3 * el.words > root.words, el.name == "article", el.words),
        default=None,
    )
    for element in descendants:
        element.in_article = element is article or element.parent.in_article
    return article is not None
