"""Convert the standard library's HTML parser events into text lines, without building a DOM.

A line is the text between two block-level tags, so line wrapping in the source has no effect.
Malformed markup is handled as in browsers: unclosed elements end with their parents, and unmatched
end tags are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: containers, headings, block-level elements, void elements and non-text elements.
_SECTIONS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = (
    _SECTIONS
    | _HEADINGS
    | set(
        "address blockquote body br caption dd dl dt figcaption figure hr li ol p pre summary table th "
        "tr ul".split()
    )
)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Inside these blocks, class names are only styling (e.g. "comment" in highlighted source code).
_LITERAL = _HEADINGS | {"pre"}

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr"), "a": ("a",)}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header label menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "footer header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)

# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Classes like ``has-sidebar`` or ``tag-ads`` describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Box:
    """A container element that spans the lines in the range ``[first, end)``."""

    tag: str
    classes: str
    parent: "Box | None"
    first: int
    end: int = 0


class Line(NamedTuple):
    """A block's text, its link character count, and the start tag count since the previous line.

    ``furniture`` is the number of enclosing elements marked as boilerplate, such as menus and ads.
    Inline boilerplate elements count only if the line has no text outside them.
    """

    text: str
    link_chars: int
    tags: int
    block: str
    box: Box
    furniture: int
    in_article: bool


class _OpenElement(NamedTuple):
    tag: str
    block: str
    box: Box
    furniture: int = 0
    in_article: bool = False
    in_link: bool = False
    unshown: bool = False
    inline_furniture: bool = False
    article: Box | None = None


def extract_lines(html: str) -> list[Line]:
    """Return the visible lines in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._open = [_OpenElement("", "", Box("", "", None, 0))]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = self._paragraphs_end = 0
        self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and not self._open[-1].unshown:
            self._end_line()
        if tag in _BLOCKS and tag != "br":
            self._close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        self._tags += 1
        if tag not in _VOID and tag not in ("html", "head", "body"):
            self._open.append(self._opened(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS and not self._open[-1].unshown:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unshown:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())
            if not self._open[-1].inline_furniture and not data.isspace():
                self._has_plain_text = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Parse any ``<![`` as a comment, as browsers do. Some Python versions raise an error.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._open:
            element.box.end = len(self.lines)

    def _opened(self, tag: str, attrs: dict[str, str | None]) -> _OpenElement:
        parent, is_block = self._open[-1], tag in _BLOCKS
        markers = _BOILERPLATE_TAGS & {tag}
        is_hidden = parent.unshown or tag in _NON_TEXT_TAGS
        can_be_boilerplate = tag not in _HEADINGS and (
            is_block or parent.block not in _LITERAL
        )
        if can_be_boilerplate and (attrs or "-" in tag):
            markers |= _find_boilerplate_words(tag, attrs)
        if attrs:
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
            )
        if parent.in_article:
            markers.discard("header")
        # A nested article that follows the outer article's paragraphs is a comment or a teaser.
        if (
            tag == "article"
            and parent.article
            and self._paragraphs_end > parent.article.first
        ):
            markers.add("comment")
        box = parent.box
        if tag in _SECTIONS:
            box = Box(tag, attrs.get("class") or "", box, len(self.lines))
        return _OpenElement(
            tag,
            tag if is_block else parent.block,
            box,
            parent.furniture + bool(markers and is_block),
            parent.in_article
            or tag in ("article", "main")
            or attrs.get("role") == "main",
            parent.in_link or (tag == "a" and "href" in attrs),
            is_hidden,
            parent.inline_furniture or bool(markers and not is_block),
            box if tag == "article" else parent.article,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].tag in _BLOCKS and not self._open[-1].unshown:
                self._end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.box.end = len(self.lines)

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            _, block, box, boilerplate_depth, in_article, *_ = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            boilerplate_depth += not self._has_plain_text
            self.lines.append(
                Line(
                    text,
                    link_chars,
                    self._tags,
                    block,
                    box,
                    boilerplate_depth,
                    in_article,
                )
            )
            self._tags = 0
            if block == "p" and boilerplate_depth == 0:
                self._paragraphs_end = len(self.lines)
        self._pieces, self._link_chars, self._has_plain_text = [], 0, False


def _find_boilerplate_words(tag: str, attrs: dict[str, str | None]) -> set[str]:
    names = [tag, *(attrs.get(name) or "" for name in ("class", "id", "role"))]
    # Use single-word labels only: a longer one may be the article title and contain any word.
    if (label := attrs.get("aria-label") or "").isalpha():
        names.append(label)
    words = _NAME_WORDS.findall(_MODIFIER_CLASS_PATTERN.sub("", " ".join(names)))
    return _BOILERPLATE_WORDS.intersection(map(str.lower, words))
