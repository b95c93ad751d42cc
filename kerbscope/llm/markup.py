"""Parse a web page into plain-text blocks, each linked to its position in the element tree.

Malformed HTML is expected: tags may be unclosed or closed twice, and the page may be truncated.
Parsing takes linear time in the page length for any input.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    r"(?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    r"|<[!?][^>]*>?"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article center div form header main section td".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p"
    " pre summary table th tr ul".split()
)
_PROSE_TAGS = frozenset("blockquote h2 h3 h4 h5 h6 p pre".split())
_NAME_CHECKED_TAGS = frozenset("ol p table ul".split())
_PANEL_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS | _PANEL_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Words in a class, id or role that suggest boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion disqus foot footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply responses"
    " search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)

# Words that only describe the position or layout of such an element.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons col column container form global"
    " inline inner item left links list main page panel post posts primary reader right section"
    " site slot stories text thread top unit user wrap wrapper".split()
)
_BOILERPLATE_NAME = re.compile(
    "(?:{1})*(?:{0})(?:{0}|{1})*".format(
        "|".join(_BOILERPLATE_WORDS), "|".join(_LAYOUT_WORDS)
    )
)
_MAX_NAME_LENGTH = 40


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is its nearest container and ``depth`` its container nesting depth.

    ``is_stripped`` marks elements that are hidden or whose tag does not hold body text.
    ``furniture`` is the outermost enclosing block with a boilerplate name such as ``comment-list``,
    and ``is_doubtful`` is set if a boilerplate word appears anywhere in the element's name. These
    two are only hints and do not remove any text.
    """

    tag: str
    classes: str = ""
    parent: Element | None = None
    box: Element | None = None
    depth: int = 0
    article: Element | None = None
    in_main: bool = False
    in_paragraph: bool = False
    is_stripped: bool = False
    furniture: Element | None = None
    is_doubtful: bool = False
    chars: int = 0
    holds_title: bool = False


@dataclass(slots=True)
class TextBlock:
    """A text block with its link character count and likely boilerplate ancestor, ``furniture``."""

    text: str
    link_chars: int
    element: Element
    is_title: bool
    furniture: Element | None = None


def parse_text_blocks(page: str) -> list[TextBlock]:
    """Return a page's text blocks in order, minus scripts, controls, panels and hidden elements."""
    elements, runs = _read(page)
    _propagate_flags(elements)
    blocks = []
    for run in runs:
        fragments = [fragment for fragment in run if not fragment.element.is_stripped]
        if text := " ".join("".join(fragment.text for fragment in fragments).split()):
            first = next(fragment for fragment in fragments if fragment.text.strip())
            link_chars = sum(fragment.link_chars for fragment in fragments)
            blocks.append(TextBlock(text, link_chars, first.element, first.is_title))
    block_counts = Counter(block.element.box for block in blocks)
    for block in blocks:
        element = block.element
        container = block.element.box
        is_isolated_text = block_counts[container] == 1 and not (
            element.in_paragraph or block.is_title
        )
        block.furniture = element.furniture or (
            container if container.is_doubtful and is_isolated_text else None
        )
    return blocks


def _read(page: str) -> tuple[list[Element], list[list[TextBlock]]]:
    """Return all elements in document order and the runs of text fragments between block tags."""
    stack = [Element("html")]
    stack[0].box = stack[0]
    elements = stack[:]
    runs = [[]]
    open_counts = Counter()

    def close_tag(tag: str) -> None:
        closed_tag = None
        while open_counts[tag] and closed_tag != tag:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1

    parts = [*_MARKUP.split(page.removeprefix("\ufeff")), None, None, None, None]
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text = _unescape_html(text)
            char_count = len(text.strip())
            stack[-1].chars += char_count
            runs[-1].append(
                TextBlock(
                    text,
                    char_count * bool(open_counts["a"]),
                    stack[-1],
                    bool(open_counts["h1"]),
                )
            )
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag in _BLOCK_TAGS:
            runs.append([])
            close_tag("p")
        if slash or (tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag):
            close_tag(tag)
        is_self_closing = tag in _VOID_TAGS or f" {attributes}".endswith(
            ('"/', "'/", " /")
        )
        if not (slash or is_self_closing):
            stack.append(_build_element(tag, attributes, stack[-1]))
            elements.append(stack[-1])
            open_counts[tag] += 1
    return elements, runs


def _unescape_html(text: str) -> str:
    # A character reference with thousands of digits would exceed Python's integer parsing limit.
    return (
        html.unescape(re.sub(r"&#\d{99,};?", "\ufffd", text)) if "&" in text else text
    )


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    element = Element(
        tag, "", parent, parent.box, parent.depth, parent.article, parent.in_main
    )
    element.is_stripped = tag in _PANEL_TAGS or tag in _WIDGET_TAGS
    element.holds_title = tag in ("h1", "main")
    element.in_main |= tag in ("article", "main")
    element.in_paragraph = parent.in_paragraph or tag in _PROSE_TAGS
    names = []
    if attributes:
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        element.classes = attrs.get("class", "")
        element.in_main |= attrs.get("role") == "main"
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        element.is_stripped |= is_hidden
        if tag in _BLOCK_TAGS:
            # Ignore heading ids, which are anchors generated from the heading text.
            element_id = (
                attrs.get("id", "")
                if tag in _CONTAINER_TAGS or tag in _NAME_CHECKED_TAGS
                else ""
            )
            names = f"{element.classes} {attrs.get('role', '')} {element_id}".split()
    words_per_name = [
        _NAME_WORD.findall(name) for name in names if len(name) <= _MAX_NAME_LENGTH
    ]
    all_words = {word.lower() for name in words_per_name for word in name}
    is_page_header = not element.in_main and (tag == "header" or "header" in all_words)
    has_boilerplate_name = any(
        _BOILERPLATE_NAME.fullmatch("".join(name).lower()) for name in words_per_name
    )
    element.furniture = (
        element if is_page_header or has_boilerplate_name or tag == "form" else None
    )
    element.is_doubtful = not all_words.isdisjoint(_BOILERPLATE_WORDS)
    if tag in _CONTAINER_TAGS:
        element.box, element.depth = element, parent.depth + 1
    if tag == "article":
        element.article = element
    return element


def _propagate_flags(elements: list[Element]) -> None:
    """Propagate the boilerplate and stripped flags from parents to their descendants.

    The boilerplate hint is cleared on wrappers that contain most of the text and the title, if any.
    """
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
    root = elements[0]
    for element in elements[1:]:
        is_wrapper_candidate = element.holds_title or (
            element.tag == "form" and not root.holds_title
        )
        if (
            is_wrapper_candidate
            and element.tag != "header"
            and 2 * element.chars > root.chars
        ):
            element.furniture = None
        element.furniture = element.parent.furniture or element.furniture
        element.is_stripped |= element.parent.is_stripped
