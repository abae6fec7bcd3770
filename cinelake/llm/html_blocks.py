"""Parse possibly malformed HTML into leaf blocks: the runs of text between block-level tags."""

import re
import sys
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

ARTICLE, FURNITURE = "article", "furniture"

# Tag names from the HTML standard. All other elements are treated as block-level.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_BLOCK_TAGS = frozenset("area base col embed hr param track".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist noscript object option select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICITLY_CLOSED_TAGS |= {"tr": ("td", "th", "tr"), "option": ("option",)}

# Tag names and keywords in class, id and role attributes that mark an element as boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
MARKING_TAGS = _ARTICLE_TAGS | _BOILERPLATE_TAGS

# Each alternative consumes the input it scans, so unclosed tags and comments cannot cause quadratic matching time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|textarea|title|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1[^>]*>?|\Z))
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its purpose.
_MODIFIER_CLASS_NAME = re.compile(r"\b(?:has|no|with|category|tag)[-_]\S+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element.

    ``region`` is its own or inherited region label. ``chars`` counts the non-link text characters in its children.
    """

    tag: str
    parent: "Element | None" = None
    region: str = ""
    in_article: bool = False
    unread: bool = False
    chars: int = 0
    first_block: int = 0
    end_block: int = sys.maxsize


class Block(NamedTuple):
    """A run of text (character references decoded, whitespace collapsed) with its link density and element."""

    text: str
    link_share: float
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Missing end tags are inferred and unmatched ones ignored."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(slash), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._element = Element("", Element(""))
        self._open: dict[str, int] = {}
        self._texts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, text: str) -> None:
        if not self._element.unread:
            # Truncate numeric references to avoid Python's int conversion limit; eight digits are already out of range.
            self._texts.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link * len(self._texts[-1])

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                self._texts.append(" ")
            return
        if tag not in _IGNORED_TAGS and not self._element.unread:
            self.end_block()
        if is_end_tag:
            while self._open.get(tag) and self._close() != tag:
                pass
        elif tag not in _VOID_BLOCK_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                self._element.tag in tags_to_close
                or self._element.tag in ("p", "head")
                and tag not in _IGNORED_TAGS
            ):
                self._close()
            self._element = _create_child_element(self._element, tag, attributes)
            self._element.first_block = len(self.blocks)
            self._open[tag] = self._open.get(tag, 0) + 1

    def end_block(self) -> None:
        if self._texts:
            raw_text = "".join(self._texts)
            if text := " ".join(raw_text.split()):
                self.blocks.append(
                    Block(
                        text,
                        link_density := self._link_chars / len(raw_text),
                        self._element,
                    )
                )
                self._element.parent.chars += round(len(text) * (1 - link_density))
            self._texts, self._link_chars = [], 0

    def _close(self) -> str:
        element = self._element
        if not element.unread:
            self.end_block()
            self._in_link = False
        element.end_block = len(self.blocks)
        self._element = element.parent
        self._open[element.tag] -= 1
        return element.tag


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    words, is_hidden = set(), False
    if attributes and tag not in ("html", "body"):
        attr_values = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = set(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS_NAME.sub("", names)))
        )
        is_hidden = "hidden" in attr_values or bool(
            _HIDDEN_STYLE.search(attr_values.get("style", ""))
        )
    region = parent.region
    if tag == "h1" and parent.in_article:
        region = ARTICLE
    elif (
        tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        and tag != "main"
    ):
        region = FURNITURE
    elif (
        tag == "main"
        or not region
        and (tag in _ARTICLE_TAGS or not words.isdisjoint(_ARTICLE_WORDS))
    ):
        region = ARTICLE
    in_article = (
        region == ARTICLE
        or parent.region == ARTICLE
        and (tag == "header" or "header" in words)
    )
    return Element(
        tag,
        parent,
        region,
        in_article,
        parent.unread or is_hidden or tag in _IGNORED_TAGS,
    )
