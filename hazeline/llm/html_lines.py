"""Strip HTML markup from a page, producing one line of text per block element.

Boilerplate identified by the markup (menus, ads, comments, ...) is removed too. Layout tags produce
blank lines, as they would in indented source, so minified pages behave the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by their role in a page.
_RAW_TEXT_TAGS = "script style title textarea iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | _HEADING_TAGS
    | set(
        "address blockquote br caption dd details dialog dl dt fieldset figcaption".split()
    )
    | set("figure hgroup hr li menu ol p pre summary table th tr ul".split())
)
_CLOSED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS - {"br"},
}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template "
    "video".split()
)

# Tokens in a class, id or role that identify reader comments, headers and other boilerplate.
_COMMENT_NAMES = set("comment comments discussion disqus replies reply respond".split())
_HEADER_NAMES = {"header", "masthead"}
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer "
    "gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# An id is often generated from a title, so it is only used if all its tokens are in this set.
_ID_WORDS = _BOILERPLATE_NAMES | _HEADER_NAMES | _ARTICLE_NAMES
_ID_WORDS |= set(
    "area articles bar block bottom box buttons container div form global inner item left links "
    "list main outer page panel posts primary reader right secondary section site slot thread top "
    "user wrap wrapper".split()
)
# Classes such as "has-sidebar" or "tag-social" describe an element's state, not its role.
_STATE_CLASS = re.compile(
    r"(?<![\w-])(?:(?:has|with|no|tag|category)[-_][\w-]*|comments-(?:open|closed))"
)
# Headings that start a comment section, in four languages.
_COMMENT_HEADING = re.compile(
    r"(?:(?:\d+|no|readers?['’]?|user|your) )?"
    r"(?:comments?|kommentare?|commentaires?|comentarios?)(?: ?\(\d+\))?:?"
    r"|\d+ (?:repl(?:y|ies)|responses?)|(?:add|leave|post) a (?:comment|reply)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile(r"(?<=&#)[0-9]{9,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element with context from its ancestors and statistics from its descendants.

    `block`, `container`, `frame` and `article` are the nearest enclosing block, layout element,
    non-section layout element, and article or main element; each may be the element itself.
    `own_paragraphs` counts direct child paragraphs, and `own_headings` the child headings before
    them. `in_comments` is set once a child heading starts a comment section.
    `start` and `end` are the indices of its opening and closing tags in the page's tag sequence.
    """

    def __init__(
        self, tag: str, attributes: str = "", parent: Element | None = None
    ) -> None:
        attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        self.tag = tag
        self.parent = parent
        self.style = attrs.get("class", "")
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        self.names = (
            _extract_name_tokens(tag, attrs) if attrs and not self.in_code else set()
        )
        self.hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        self.in_link = tag == "a" and "href" in attrs or bool(parent and parent.in_link)
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = self if tag in _LAYOUT_TAGS else parent.container
        self.frame = self if tag in _LAYOUT_TAGS and tag != "section" else parent.frame
        self.article = self if tag in ("article", "main") else parent and parent.article
        self.start = self.end = self.characters = 0
        self.paragraphs = int(tag == "p")
        self.own_paragraphs = 0
        self.own_headings = 0
        self.heading: list[str] = []
        self.in_comments = False
        self.landmarks = {tag} & {"article", "main", "h1"}

    def holds(self, other: Element) -> bool:
        return not self.parent or self.start <= other.start < self.end or other is self

    def is_furniture(self, page_characters: int) -> bool:
        if self.tag in _BOILERPLATE_TAGS:
            return True
        if self.tag in ("html", "body") or "main" in self.landmarks:
            return False
        if self.names & _COMMENT_NAMES and "h1" not in self.landmarks:
            return True
        if (
            self.tag == "form"
            and self.paragraphs > 1
            and self.characters > 0.9 * page_characters
        ):
            return False
        if self.tag == "form" or self.names & _BOILERPLATE_NAMES:
            # Keep wrappers such as <div class="sidebar-layout"> that contain the article itself.
            return not (self.landmarks and 2 * self.characters > page_characters)
        if self.tag == "header" or self.names & _HEADER_NAMES:
            return not (
                self.article or self.names & _ARTICLE_NAMES or self._heads_paragraphs()
            )
        return False

    def announces_comments(self) -> bool:
        text = " ".join("".join(self.heading).split())
        return self.tag != "h1" and bool(_COMMENT_HEADING.fullmatch(text))

    def _heads_paragraphs(self) -> bool:
        """Return whether this element contains the only headline for its sibling paragraphs."""
        parent = self.parent
        lacks_headline = (
            parent.tag != "body" and parent.own_paragraphs and not parent.own_headings
        )
        return "h1" in self.landmarks and bool(lacks_headline)


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return the attribute tokens that describe an element's role.

    Heading ids and long ARIA labels are ignored because they only repeat page text.
    """
    label = attrs.get("aria-label", "")
    descriptors = (
        _STATE_CLASS.sub("", attrs.get("class", "")),
        attrs.get("role", ""),
        attrs.get("itemprop", ""),
        label if label.count(" ") < 2 else "",
    )
    tokens, id_tokens = (
        {part.lower() for part in _NAME_PART.findall(text)}
        for text in (" ".join(descriptors), attrs.get("id", ""))
    )
    return (
        tokens | id_tokens
        if id_tokens <= _ID_WORDS and tag not in _HEADING_TAGS
        else tokens
    )


class Line(NamedTuple):
    """A line of text and the block element it came from.

    `weight` is its length in the text distribution, or zero for link-heavy and copyright lines.
    """

    text: str = ""
    weight: int = 0
    block: Element | None = None


def extract_lines(html: str, max_gap: int) -> list[Line]:
    """Return a page's visible blocks in order, separated by up to `max_gap` blank lines."""
    lines: list[Line] = []
    runs: list[tuple[Element, str]] = []
    gap_tags: list[tuple[str, bool]] = []
    for element, event in _iter_visible_events(html):
        if isinstance(event, str):
            runs.append((element, event))
            continue
        if runs and (line := _build_line(runs)).text:
            if lines:
                lines += [Line()] * _count_blank_lines(
                    lines[-1].block.tag, gap_tags, max_gap
                )
            lines.append(line)
            gap_tags = []
        runs = []
        if not element.hidden:
            gap_tags.append((element.tag, event))
    return lines


def _build_line(runs: list[tuple[Element, str]]) -> Line:
    text = " ".join("".join(run for _, run in runs).split())
    block = runs[0][0].block
    link_length = sum(
        len(" ".join(run.split())) for element, run in runs if element.in_link
    )
    in_article = (
        block.article and block.article.tag == "article" and block.article.paragraphs
    )
    is_title = block.tag == "h1" or in_article and block.tag in _HEADING_TAGS
    weight = len(text) if is_title else len(text) - link_length
    is_prose = block.tag == "p" and (in_article or text.endswith((".", "!", "?")))
    is_copyright = text.startswith("©") and not block.article
    return Line(
        text,
        weight if (is_prose or 3 * weight > len(text)) and not is_copyright else 0,
        block,
    )


def _count_blank_lines(
    prev_tag: str, tags: list[tuple[str, bool]], max_gap: int
) -> int:
    """Count one blank line per tag at a layout change, keeping headings next to their content."""
    layout_tags = [(tag, opens) for tag, opens in tags if tag in _LAYOUT_TAGS]
    if any(tag in ("article", "main") for tag, _ in layout_tags):
        return max_gap
    if (
        not layout_tags
        or prev_tag == "h1"
        or prev_tag in _HEADING_TAGS
        and all(opens for _, opens in layout_tags)
    ):
        return 0
    return min(len(tags), max_gap)


def _iter_visible_events(html: str) -> Iterator[tuple[Element, str | bool]]:
    """Yield visible non-boilerplate text, and every block's start (True) and end (False)."""
    events = list(_iter_parse_events(html))
    page_characters = events[-1][0].characters
    for element, event in events:
        if event is True:
            parent = element.parent
            if element.heading and element.announces_comments():
                parent.in_comments = True
            elif not element.landmarks.isdisjoint(("h1", "main")):
                parent.in_comments = False
            hidden_by_parent = parent.hidden or parent.in_comments
            element.hidden |= hidden_by_parent or element.is_furniture(page_characters)
        visible = not (element.hidden or element.in_comments)
        if visible if isinstance(event, str) else element.tag in _BLOCK_TAGS:
            yield element, event


def _iter_parse_events(html: str) -> Iterator[tuple[Element, str | bool]]:
    """Yield properly nested start, text and end events, implicitly closing unclosed elements."""
    current, open_tags, tag_index = Element("body"), Counter(), 0

    def close_element(tag: str) -> Iterator[tuple[Element, bool]]:
        nonlocal current
        while current.parent:
            closed, current = current, current.parent
            closed.end = tag_index
            open_tags[closed.tag] -= 1
            current.characters += closed.characters
            current.paragraphs += closed.paragraphs
            current.own_paragraphs += closed.tag == "p"
            current.own_headings += (
                closed.tag in _HEADING_TAGS and not current.own_paragraphs
            )
            current.landmarks |= closed.landmarks
            yield closed, False
            if closed.tag == tag:
                return

    for tag_index, (text, closing, tag, attributes) in enumerate(
        _tokenize(html), start=1
    ):
        if text:
            current.characters += len(text.strip())
            text = _decode_entities(text) if "&" in text else text
            if current.block.tag in _HEADING_TAGS:
                current.block.heading.append(text)
            yield current, text
        if closing and open_tags[tag]:
            yield from close_element(tag)
        elif tag and not closing:
            while tag in _CLOSED_BY.get(current.block.tag, ()):
                yield from close_element(current.block.tag)
            current = Element(tag, attributes, current)
            current.start = tag_index
            open_tags[tag] += 1
            yield current, True
            if tag in _VOID_TAGS or tag != "a" and attributes.endswith("/"):
                yield from close_element(tag)
    yield from close_element("")
    yield current, False


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with
    thousands of digits.
    """
    return unescape(
        _LONG_REFERENCE.sub(lambda match: match[0].lstrip("0")[:8] or "0", text)
    )


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, scripts, etc. get an empty tag name."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        closing = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        if tag in _RAW_TEXT_END:
            # As in browsers, raw text tags do not self-close, except bare ones like SVG's <title/>.
            if not closing and attributes.strip() != "/":
                position = _RAW_TEXT_END[tag].search(html, position).start()
            tag = ""
        yield text, closing, tag, attributes
    yield html[position:], False, "", ""
