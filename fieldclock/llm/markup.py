"""Parse a possibly malformed HTML page into visible text lines and their enclosing elements."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

# Tag names grouped by their role in the HTML standard.
_NON_RENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|iframe|noembed|noframes"
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol option p pre section select summary svg table tbody td
    template tfoot th thead tr ul""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Every alternative also matches at end of input, so a truncated page is scanned only once.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:({_NON_RENDERED_TAGS_PATTERN})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)
        |(/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
        |!--.*?(?:-->|\Z)
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Line(NamedTuple):
    """A line of visible text, its number of link text characters, and the tag of its enclosing block."""

    text: str
    linked: int
    tag: str


class Region(NamedTuple):
    """A block element spanning the lines from ``start`` to ``stop`` (exclusive)."""

    tag: str
    attributes: str
    start: int
    stop: int


@dataclass
class Page:
    """A parsed page. Inner ``regions`` precede outer ones. ``anchors`` and ``metas`` hold raw attribute strings."""

    title: str | None = None
    lines: list[Line] = field(default_factory=list)
    regions: list[Region] = field(default_factory=list)
    anchors: list[str] = field(default_factory=list)
    metas: list[str] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML, decoding character references and collapsing whitespace. Block tags and ``<br>`` end a line."""
    page = Page()
    lines, text_buffer, open_blocks = page.lines, [], [("", "", 0)]
    open_counts, n_link_chars, in_link = dict.fromkeys(_BLOCK_TAGS, 0), 0, False

    def flush_line() -> None:
        nonlocal n_link_chars
        if text_buffer and (text := _normalize_whitespace("".join(text_buffer))):
            lines.append(Line(text, min(n_link_chars, len(text)), open_blocks[-1][0]))
        text_buffer.clear()
        n_link_chars = 0

    def close_block() -> str:
        tag, attributes, start = open_blocks.pop()
        open_counts[tag] -= 1
        if start < len(lines):
            page.regions.append(Region(tag, attributes, start, len(lines)))
        return tag

    parts = iter(
        [
            None,
            None,
            None,
            None,
            *_MARKUP_PATTERN.split(markup.removeprefix("\N{BYTE ORDER MARK}")),
        ]
    )
    for non_rendered_tag, content, raw_tag, attributes, text in zip(
        *[parts] * 5, strict=True
    ):
        tag = raw_tag.lower() if raw_tag else ""
        if tag in _BLOCK_TAGS:
            flush_line()
            while open_blocks[-1][0] == "p" or open_blocks[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                close_block()
            if tag != "svg" or not attributes.endswith("/"):
                open_blocks.append((tag, attributes, len(lines)))
                open_counts[tag] += 1
        elif tag.startswith("/"):
            if open_counts.get(tag[1:]):
                flush_line()
                while close_block() != tag[1:]:
                    pass
            in_link = in_link and tag not in ("/a", "/p", "/li", "/td", "/nav")
        elif tag == "a":
            in_link = "href" in attributes.lower()
            page.anchors.append(attributes)
        elif tag in ("br", "hr"):
            flush_line()
        elif tag == "meta":
            page.metas.append(attributes)
        elif (
            non_rendered_tag
            and page.title is None
            and non_rendered_tag.lower() == "title"
        ):
            page.title = _normalize_whitespace(_unescape_html(content))
        if text:
            text_buffer.append(_unescape_html(text))
            n_link_chars += len(text_buffer[-1].strip()) if in_link else 0
    flush_line()
    while len(open_blocks) > 1:
        close_block()
    return page


def parse_attributes(attributes: str) -> dict[str, str]:
    """Return attribute values keyed by lowercase name, keeping the first value of a duplicate name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    return {
        name.lower(): _unescape_html(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _normalize_whitespace(text: str) -> str:
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
