"""Parse a web page into text blocks and extract numeric features for each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("address aside dialog footer form menu nav".split())
PAGE_TAGS = frozenset("body head html".split())
# Maps a start tag to the open elements it implicitly closes when their end tag is missing.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tokens in class, id and role attributes that identify boilerplate or article content.
ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "replies reply sidebar signup subscribe toolbar topbar widget".split()
)
# Combined with other tokens, these can also name an article section, as in "related-work".
AMBIGUOUS_NAMES = frozenset(
    "foot recommended related search share sharing side social".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
UNCLOSED_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
# Characters counted as one word in writing systems without word separators.
MAX_WORD_LENGTH = 12
MIN_ARTICLE_FRACTION = 0.1
# Ratio of words outside an element to words inside it at which it no longer counts as a page wrapper.
LOOSE_SHARE = 0.25
FEATURES = (
    "n_words link_density previous_words previous_link_density next_words next_link_density "
    "is_heading furniture_mark has_doubtful_name article_mark is_beside_article n_marked_parts"
).split()


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    ``article`` is the strength of the article markup. ``furniture`` is the id of the innermost boilerplate element,
    or 0 if there is none. ``is_doubtful`` is set if an enclosing element has an ambiguous name that may indicate
    boilerplate.
    """

    tag: str = ""
    block_tag: str = ""
    is_unread: bool = False
    in_link: bool = False
    furniture: int = 0
    is_doubtful: bool = False
    article: int = 0


class Block(NamedTuple):
    """The text between two block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    place: ElementContext

    @property
    def n_words(self) -> int:
        return max(self.text.count(" ") + 1, len(self.text) // MAX_WORD_LENGTH)

    @property
    def n_unlinked_words(self) -> float:
        return self.n_words * (1 - self.link_density)


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible, non-empty blocks in order. Missing and unmatched end tags are tolerated."""
    parser = _BlockParser()
    # A truncated page may end inside a tag or comment, which must not be emitted as text.
    parser.feed(html)
    if UNCLOSED_MARKUP_PATTERN.match(parser.rawdata):
        parser.reset()
    parser.close()
    parser.end_block()
    return parser.blocks


def describe(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the ``FEATURES`` of each block.

    ``article_mark`` is the strength of the block's article markup. ``is_beside_article`` is set if another part of the
    page, larger than a teaser, has stronger article markup. ``furniture_mark`` is the score from
    ``_score_boilerplate_elements``, and ``n_marked_parts`` measures how much such markup the page uses overall.
    """
    words_by_article_level: Counter[int] = Counter()
    boilerplate_scores = _score_boilerplate_elements(blocks)
    for block in blocks:
        words_by_article_level[block.place.article] += block.n_unlinked_words * (
            1 - boilerplate_scores[block.place.furniture]
        )
    min_words = MIN_ARTICLE_FRACTION * words_by_article_level.total()
    max_article_level = max(
        (
            level
            for level, n_words in words_by_article_level.items()
            if n_words > min_words
        ),
        default=0,
    )
    padded_stats = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *padded_stats[i + 1],
            *padded_stats[i],
            *padded_stats[i + 2],
            context.block_tag in HEADING_TAGS,
            boilerplate_scores[context.furniture],
            context.is_doubtful,
            context.article,
            context.article < max_article_level,
            len(boilerplate_scores) - 1 + (max_article_level > 1),
        )
        for i, (_, _, context) in enumerate(blocks)
    ]


def _score_boilerplate_elements(blocks: list[Block]) -> dict[int, float]:
    """Return a confidence score from 0 to 1 for each element marked as boilerplate, keyed by element id.

    Some sites wrap the whole page in such an element, for example a form. If headings and article markup occur only
    inside boilerplate, the element with the most words among those containing them is discounted: the fewer words lie
    outside all boilerplate, the lower its score.
    """
    n_words: Counter[int] = Counter()
    for block in blocks:
        n_words[block.place.furniture] += block.n_unlinked_words
    contexts = [block.place for block in blocks]
    scores = dict.fromkeys(n_words, 1.0)
    candidate_ids = {
        context.furniture
        for context in contexts
        if context.article or context.block_tag in HEADING_TAGS
    }
    candidate_ids = candidate_ids or {
        context.furniture for context in contexts if context.block_tag == "p"
    }
    if candidate_ids and 0 not in candidate_ids:
        largest_id = max(sorted(candidate_ids), key=n_words.get)
        scores[largest_id] = min(
            n_words[0] / (LOOSE_SHARE * n_words[largest_id] + 1), 1.0
        )
    return scores | {0: 0.0}


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.open = [ElementContext()]
        self.n_open: Counter[str] = Counter()
        self.n_elements = 0
        # Text fragments of the current block, keyed by boilerplate element id to keep inline adverts separate.
        self.parts: dict[int, list[tuple[str, ElementContext]]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag not in VOID_TAGS and tag not in PAGE_TAGS:
            if (
                tag not in INLINE_TAGS
                and tag not in SKIPPED_TAGS
                and not self.open[-1].is_unread
            ):
                self.end_block()
                while (
                    open_tag := self.open[-1].block_tag
                ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                    self.handle_endtag(open_tag)
            self.n_elements += 1
            self.open.append(
                _build_child_context(self.open[-1], tag, dict(attrs), self.n_elements)
            )
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        ends_block = not any(
            tag in tags for tags in (INLINE_TAGS, SKIPPED_TAGS, VOID_TAGS)
        )
        if ends_block and not self.open[-1].is_unread:
            self.end_block()
        remaining = self.n_open[tag] - 1
        while 0 <= remaining < self.n_open[tag]:
            self.n_open[self.open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        context = self.open[-1]
        if not context.is_unread:
            self.parts.setdefault(context.furniture, []).append((data, context))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class fails on most of them."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        for parts in self.parts.values():
            if text := " ".join("".join(data for data, _ in parts).split()):
                n_link_chars = sum(
                    len(" ".join(data.split()))
                    for data, context in parts
                    if context.in_link
                )
                self.blocks.append(
                    Block(text, min(n_link_chars / len(text), 1.0), parts[-1][1])
                )
        self.parts = {}


def _build_child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None], element_id: int
) -> ElementContext:
    names = set()
    is_skipped = parent.is_unread or tag in SKIPPED_TAGS
    if attrs:
        attr_text = LAYOUT_NAME_PATTERN.sub(
            "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        )
        names = set(map(str.lower, NAME_TOKEN_PATTERN.findall(attr_text)))
        is_skipped = (
            is_skipped
            or "hidden" in attrs
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
    if tag in INLINE_TAGS or is_skipped:
        in_link = parent.in_link or "href" in attrs
        boilerplate_id = (
            parent.furniture if names.isdisjoint(ADVERT_NAMES) else element_id
        )
        return ElementContext(
            tag,
            parent.block_tag,
            is_skipped,
            in_link,
            boilerplate_id,
            parent.is_doubtful,
            parent.article,
        )
    article_level = (
        3
        if tag == "article"
        else 2 if tag == "main" else int(not names.isdisjoint(ARTICLE_NAMES))
    )
    is_page_header = (
        (tag == "header" or "header" in names)
        and not parent.article
        and not article_level
    )
    has_boilerplate_name = not names.isdisjoint(BOILERPLATE_NAMES) or (
        bool(names) and names <= AMBIGUOUS_NAMES
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or is_page_header or has_boilerplate_name
    boilerplate_id = (
        0 if tag == "main" else element_id if is_boilerplate else parent.furniture
    )
    is_ambiguous = article_level < 2 and (
        parent.is_doubtful or not names.isdisjoint(AMBIGUOUS_NAMES)
    )
    return ElementContext(
        tag,
        tag,
        False,
        parent.in_link,
        boilerplate_id,
        is_ambiguous,
        max(parent.article, article_level),
    )
