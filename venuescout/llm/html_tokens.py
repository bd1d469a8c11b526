"""Tokenize a web page into a flat sequence of tags and text runs, each with the feature used to weight it.

A feature is a *kind*, such as a tag name, and a *zone*: body text, link text, boilerplate (`FURNITURE`: anything
marked as a menu, advert, comment section and so on), or boilerplate embedded in body text (`INSERT`). Elements that
wrap the main article are not treated as boilerplate, even if marked as such. Malformed markup is parsed much as a
browser would parse it, in linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from operator import attrgetter

BODY = "body"
LINK = "link"
FURNITURE = "furniture"
INSERT = "insert"

# Token kinds that are not tag names. STORY marks the smallest element with a headline followed by two paragraphs.
WORDS, INLINE, STORY = "words", "inline", "story"

# HTML elements by role: running text, layout, main content, and the boilerplate around it.
TEXT_BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption table caption thead tbody tfoot "
    "tr th td details summary address hr".split()
)
LAYOUT_BLOCKS = frozenset(
    "html head body div section center header footer nav aside form fieldset menu dialog".split()
)
MAIN_BLOCKS = frozenset({"article", "main"})
_BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS | MAIN_BLOCKS
_CONTAINERS = LAYOUT_BLOCKS | MAIN_BLOCKS | {"td"}
_BOILERPLATE_ELEMENTS = frozenset(
    "header footer nav aside form menu dialog button select label svg video audio".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_ELEMENTS = "script style title textarea noscript template iframe".split()
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search skip
    header masthead banner footer contentinfo copyright sidebar aside complementary widget widgets related recommended
    ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    cookie cookies consent gdpr notice alert alertdialog dialog modal popup newsletter subscribe signup login
    share sharing social comment comments commentlist disqus discussion reply replies respond responses
    """.split())
# Boilerplate keywords also used on article wrappers, e.g. "content-sidebar-wrap", "sticky-header" or a page-wide form.
_WRAPPER_NAMES = frozenset(
    "form header footer nav navbar menu sidebar widget widgets".split()
)
# Modifiers indicating that a name describes the surrounding layout ("has-sidebar") or a topic ("tag-ads").
_MODIFIER_WORDS = frozenset("has with without no and tag category".split())

# A headline inside boilerplate starts the article if the words after it reach this count and ratio to other body text.
_LEAST_WRAPPED_WORDS, _LEAST_WRAPPED_RATIO = 40, 3

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_SKIPPED_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _SKIPPED_ELEMENTS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Token:
    """A tag, or the `text` between two tags with its word `count`. Tokens in the same `block` render as one line."""

    kind: str
    zone: str
    position: int
    block: int
    count: int = 1
    text: str = ""


@dataclass(slots=True)
class _Element:
    """An open element. `container` and `block` are the stack depths of the nearest container and block elements."""

    name: str
    zone: str
    opening: Token
    container: int
    block: int
    parent: _Element | None = None
    attributes: str = ""
    has_text: bool = False


@dataclass(slots=True)
class _WrappedArticle:
    """A `headline` inside boilerplate and the number of `words` after it there, excluding links and its own header."""

    headline: _Element
    words: int = 0

    def wrappers(self) -> Iterator[_Element]:
        element = self.headline
        while element.parent:
            yield element
            element = element.parent


def _unescape_text(text: str) -> str:
    """Decode character references. Numeric ones too long to convert are first truncated to equally invalid values."""
    return (
        html.unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text)) if "&" in text else text
    )


def _pieces(page: str) -> Iterator[tuple[int, str, bool, str]]:
    """Yield (position, name, is_end_tag, attributes) per tag and (position, "", False, text) per visible text run."""
    position = 0
    while markup := _MARKUP.search(page, position):
        start = markup.start()
        if position < start:
            yield position, "", False, page[position:start]
        position, (slash, name, attributes) = markup.end(), markup.groups("")
        name = name.lower()
        if name not in _SKIPPED_END_TAGS:
            if name:
                yield start, name, bool(slash), attributes
        elif not slash and not attributes.endswith("/"):
            position = _SKIPPED_END_TAGS[name].search(page, position).end()
    yield position, "", False, page[position:]


def _get_boilerplate_names(name: str, attributes: str) -> set[str]:
    """Return the keywords that mark an element as boilerplate, based on its tag name and attributes."""
    keywords = {name} & _BOILERPLATE_ELEMENTS
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden" or key == "style" and _HIDDEN_STYLE.search(value):
            keywords.add("hidden")
        elif key in ("class", "id", "role"):
            for label in value.split():
                parts = {part.lower() for part in _NAME_PART.findall(label)}
                # The id of a heading or section is usually a slug of its title.
                is_title_slug = key == "id" and (name[1:].isdigit() or len(parts) > 3)
                if not is_title_slug and not parts & _MODIFIER_WORDS:
                    keywords |= parts & _BOILERPLATE_NAMES
    return keywords


class _PageParser:
    """Tracks the stack of open elements in a page to assign each token its zone and block.

    Elements that start at the positions in `wrappers` are not classified as boilerplate.
    """

    def __init__(self, wrappers: Container[int]) -> None:
        self.wrappers = wrappers
        self.tokens: list[Token] = []
        self.stack = [_Element("", BODY, Token(INLINE, BODY, 0, 0), 0, 0)]
        self.open_names: Counter[str] = Counter()
        self.block = 0
        self.after_words = 0
        self.headline: Token | None = None
        self.story_blocks: set[int] = set()
        self.has_story = False
        self.wrapped: list[_WrappedArticle] = []
        self.open_wrapped: _WrappedArticle | None = None

    def text(self, position: int, text: str) -> None:
        element = self.stack[-1]
        token = Token(
            WORDS, element.zone, position, self.block, len(text.split()), text
        )
        if token.count:
            if token.zone == LINK:
                # The tags preceding a link distinguish a menu from a list in the body text.
                for tag in self.tokens[self.after_words :]:
                    tag.zone = LINK if tag.zone == BODY else tag.zone
            elif token.zone == BODY:
                self.stack[element.container].has_text = True
            elif (
                self.open_wrapped
                and not self.open_names["a"]
                and self.stack[element.container].name != "header"
            ):
                self.open_wrapped.words += token.count
            if token.zone in (BODY, LINK) and self.open_names["h1"]:
                self.headline, self.story_blocks = token, set()
            elif token.zone == BODY and self.headline:
                self.story_blocks.add(self.block)
            if token.zone == BODY and (
                self.open_names["article"] or len(self.story_blocks) > 1
            ):
                self.has_story = True
            self.after_words = len(self.tokens) + 1
        self.tokens.append(token)

    def start(self, position: int, name: str, attributes: str) -> None:
        if name == "a" or name in _BLOCKS and not self.open_names["button"]:
            self._close("a" if name == "a" else "p")
            if (
                sibling := self.stack[self.stack[-1].block].name
            ) in _CLOSED_BY_SIBLING.get(name, ()):
                self._close(sibling)
        parent, depth = self.stack[-1], len(self.stack)
        if parent.zone in (BODY, LINK):
            self.open_wrapped = None
        tag = self._tag(
            position,
            name,
            parent.zone if position in self.wrappers else self._zone(name, attributes),
        )
        if name not in _VOID_ELEMENTS and (name == "a" or not attributes.endswith("/")):
            container_depth = depth if name in _CONTAINERS else parent.container
            block_depth = depth if name in _BLOCKS else parent.block
            self.stack.append(
                _Element(
                    name,
                    tag.zone,
                    tag,
                    container_depth,
                    block_depth,
                    parent,
                    attributes,
                )
            )
            self.open_names[name] += 1
            if name == "h1" and tag.zone in (FURNITURE, INSERT):
                self.open_wrapped = _WrappedArticle(self.stack[-1])
                self.wrapped.append(self.open_wrapped)

    def end(self, position: int, name: str) -> None:
        element = self._close(name)
        tag = self._tag(position, name, (element or self.stack[-1]).zone)
        contains_article = (
            element
            and len(self.story_blocks) > 1
            and element.opening.position < self.headline.position
        )
        if (
            contains_article
            and name in ("div", "td")
            and not self.open_names["article"]
        ):
            element.opening.kind = tag.kind = STORY
            self.headline, self.story_blocks = None, set()

    def story_wrappers(self) -> set[int]:
        """Return the start positions of the article's wrappers, if it was only found inside apparent boilerplate."""
        if self.has_story or not self.wrapped:
            return set()
        article = max(self.wrapped, key=attrgetter("words"))
        body_words = sum(
            token.count
            for token in self.tokens
            if token.kind == WORDS and token.zone == BODY
        )
        if article.words < max(_LEAST_WRAPPED_WORDS, _LEAST_WRAPPED_RATIO * body_words):
            return set()
        wrappers = list(article.wrappers())
        all_allowed = all(
            _get_boilerplate_names(element.name, element.attributes) <= _WRAPPER_NAMES
            for element in wrappers
        )
        in_aside_or_footer = any(
            element.name in ("aside", "footer") for element in wrappers
        )
        return (
            {element.opening.position for element in wrappers}
            if all_allowed and not in_aside_or_footer
            else set()
        )

    def _close(self, name: str) -> _Element | None:
        while self.open_names[name]:
            element = self.stack.pop()
            self.open_names[element.name] -= 1
            if element.name == name:
                return element
        return None

    def _tag(self, position: int, name: str, zone: str) -> Token:
        tag = Token(name if name in _BLOCKS else INLINE, zone, position, self.block)
        if name == "br":
            # A single line break is whitespace; a second consecutive one ends the paragraph.
            previous = next(
                (token for token in reversed(self.tokens) if token.count), tag
            )
            self.block += previous.kind == INLINE and previous.text == " "
            tag.text = " "
        self.block += name in _BLOCKS
        self.tokens.append(tag)
        return tag

    def _zone(self, name: str, attributes: str) -> str:
        parent = self.stack[-1]
        open_counts = self.open_names
        if name in ("html", "body", "main"):
            return BODY
        if parent.zone in (FURNITURE, INSERT):
            # Some sites wrap a whole page in a form.
            is_page_in_form = (
                name == "article" and self.stack[parent.container].name == "form"
            )
            return BODY if is_page_in_form else parent.zone
        is_in_main = open_counts["article"] or open_counts["main"]
        keywords = (
            set()
            if open_counts["pre"] or open_counts["code"]
            else _get_boilerplate_names(name, attributes)
        )
        if keywords - {"header"} if is_in_main else keywords:
            return (
                INSERT
                if is_in_main or self.headline or self.stack[parent.container].has_text
                else FURNITURE
            )
        return LINK if name == "a" and "href" in attributes.lower() else parent.zone


def _read(page: str, wrappers: Container[int] = ()) -> _PageParser:
    parser = _PageParser(wrappers)
    for position, name, is_end_tag, content in _pieces(page):
        if not name:
            parser.text(position, _unescape_text(content))
        elif is_end_tag:
            parser.end(position, name)
        else:
            parser.start(position, name, content)
    return parser


def tokenize(page: str) -> list[Token]:
    """Return a page's tag and text tokens in order, skipping comments, scripts, styles and other unrendered content."""
    parser = _read(page)
    if wrappers := parser.story_wrappers():
        parser = _read(page, wrappers)
    return parser.tokens
