"""Parse an HTML page into lines, one per text block, using the standard library's streaming HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories, as defined by the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# All other elements, including non-standard ones, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary"
    " table tbody td tfoot th thead title tr ul".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_TOP_LEVEL_TAGS = frozenset("article body html main".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICIT_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Class and id keywords that commonly mark boilerplate, in English, German, French and Spanish.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " copyright dialog foot footer header masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo related replies reply search share side sidebar social sponsor sponsored subscribe"
    " toolbar widget anzeige kommentar kommentare werbung commentaire commentaires publicite anuncio comentario"
    " comentarios publicidad".split()
)
# Boilerplate keywords that are also ordinary topics. An article section's id often repeats its heading.
_TOPIC_WORDS = frozenset(
    "consent cookies copyright menu navigation pagination search".split()
)
# Keywords that only describe an element's position or structure.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons column container form global inner item items left links list"
    " main outer page panel posts primary reader right section site slot top unit user wrap wrapper".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{9})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines `first` to `last` (exclusive). Flags are inherited from its ancestors.

    `suspect` is the nearest form or element with a boilerplate class or id. `hinted` is set even if a class or id
    only partially matches the boilerplate keywords.
    """

    tag: str
    name: str = ""
    parent: Element | None = None
    container: Element | None = None
    article: Element | None = None
    block: Element | None = None
    suspect: Element | None = None
    hinted: bool = False
    unseen: bool = False
    linked: bool = False
    first: int = 0
    last: int = 0


@dataclass(frozen=True)
class Line:
    """A text block with its link character count, tag count since the previous line, and enclosing block element."""

    text: str
    link_chars: int
    tags: int
    block: Element

    @property
    def is_heading(self) -> bool:
        return self.block.tag in _HEADING_TAGS

    @property
    def is_link(self) -> bool:
        return self.link_chars > 0.7 * len(self.text)

    @property
    def is_bare(self) -> bool:
        """Whether the text is directly inside a container rather than a paragraph, list item, table cell, etc."""
        return self.block is self.block.container and self.block.tag != "td"


def parse_lines(html: str) -> list[Line]:
    """Return the lines in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, hidden elements and elements with a standard boilerplate tag or role are skipped.
    """
    parser = _LineParser()
    # HTMLParser may fail on marked sections and huge numeric character references, so rewrite them first.
    # Browsers treat these as comments and invalid characters, respectively.
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.container = root.block = root
        self.lines: list[Line] = []
        self._open, self._open_tags = [root], Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        enclosing = self._open[-1].block if tag in _BLOCK_TAGS else self._open[-1]
        if enclosing.tag in _IMPLICIT_END_TAGS.get(tag, ()) or (
            enclosing.tag == "p" and tag in _BLOCK_TAGS
        ):
            self._close(enclosing.tag)
        if tag in ("article", "main"):
            # These can only still be open here if their end tag is missing.
            self._close("header")
            self._close("nav")
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in ("br", "p") and not self._open_tags[tag]:
            self._parts.append(" ")
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen and element.suspect is element.block.suspect:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * element.linked

    def close(self) -> None:
        # Feed an empty comment to flush the remaining text. HTMLParser.close() retries an unterminated tag from
        # each '<' in it, which takes quadratic time; browsers drop such a tag.
        self.feed("<!>")
        self._end_line()
        for element in self._open:
            element.last = len(self.lines)

    def _element(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        style = attrs.get("style") or ""
        hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(style)
        )
        element = Element(tag, attrs.get("class") or "", parent, first=len(self.lines))
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = (
            element
            if tag == "article" or attrs.get("itemprop") == "articleBody"
            else parent.article
        )
        element.block = element if tag in _BLOCK_TAGS else parent.block
        # A header inside an article or section is content, and classes in code blocks are only syntax highlighting.
        in_content = (
            parent.article is not None
            or self._open_tags["main"] > 0
            or self._open_tags["section"] > 0
        )
        skip_name_check = (
            tag in _HEADING_TAGS
            or tag in _TOP_LEVEL_TAGS
            or self._open_tags["pre"] > 0
            or self._open_tags["code"] > 0
        )
        if tag == "section" and in_content and attrs.get("id") in _TOPIC_WORDS:
            attrs = attrs | {"id": None}
        boilerplate_names = (
            [] if skip_name_check else _get_boilerplate_names(attrs, in_content)
        )
        is_full_match = any(
            words <= _BOILERPLATE_WORDS | _LAYOUT_WORDS for words in boilerplate_names
        )
        element.suspect = element if is_full_match or tag == "form" else parent.suspect
        element.hinted = tag not in _TOP_LEVEL_TAGS and (
            parent.hinted or (bool(boilerplate_names) and tag != "section")
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or attrs.get("role") in _BOILERPLATE_ROLES
            or (tag == "header" and not in_content)
        )
        element.unseen = (
            parent.unseen or tag in _NON_RENDERED_TAGS or is_boilerplate or bool(hidden)
        )
        element.linked = parent.linked or (tag == "a" and "href" in attrs)
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its open descendants. Unmatched end tags are ignored."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            element = self._open.pop()
            element.last = len(self.lines)
            self._open_tags[element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._tags,
                    self._open[-1].block,
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _get_boilerplate_names(
    attrs: dict[str, str | None], in_content: bool
) -> list[set[str]]:
    """Return the set of words in each class or id that contains a boilerplate keyword."""
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()
    word_sets = (
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
        - {"header" if in_content else ""}
        for name in names
    )
    return [words for words in word_sets if words & _BOILERPLATE_WORDS]
