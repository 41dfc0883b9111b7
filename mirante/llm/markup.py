"""Parses HTML, including malformed markup, into text blocks and an element tree."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

# Matches a comment, a declaration, a raw text element, or a tag (capturing its closing slash, name and attributes).
TOKEN_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |[!?][^>]*+>?
          |(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
          |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")

# Python rejects very long integer strings. Truncating is safe: eight significant digits already exceed Unicode's range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Inline elements do not split a text block; void elements never have content.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Heading ids are generated from the heading text, so they say nothing about the element's role in the layout.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass(eq=False)
class Element:
    """An HTML element spanning text blocks ``start`` to ``end``. ``names`` holds its classes, id and role."""

    tag: str
    names: str
    start: int
    end: int = 0
    children: list["Element"] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: text blocks in document order, the number of link characters in each, and the element tree."""

    blocks: list[str]
    linked: list[int]
    root: Element


def decode(text: str) -> str:
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def parse_attributes(attr_text: str) -> dict[str, str]:
    """Return a tag's attributes keyed by lowercase name. For duplicate names, the first value is kept."""
    return {
        name.lower(): decode("".join(value)).strip()
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(attr_text))
    }


def iter_start_tags(html: str) -> Iterator[tuple[str, str]]:
    """Yield the name and raw attribute text of each start tag outside comments and scripts."""
    return (
        (token[3].lower(), token[4])
        for token in TOKEN_PATTERN.finditer(html)
        if token[3] and not token[2]
    )


def _extract_element_names(attr_text: str) -> str:
    attrs = parse_attributes(attr_text)
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return f"{names} hidden".lower().strip() if is_hidden else names.lower()


def parse_html(html: str, treat_as_block: Callable[[str], bool]) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace in each block.

    Inline elements are merged into the enclosing block unless ``treat_as_block`` returns true for their names. Each
    block becomes a ``#text`` child node. Unmatched end tags are ignored, and missing end tags are implied.
    """
    page = Page([], [], Element("body", "", 0))
    stack, open_tags, text_buffer, link_chars, in_link = (
        [page.root],
        Counter(),
        [],
        0,
        False,
    )

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            stack[-1].children.append(
                Element("#text", "", len(page.blocks), len(page.blocks) + 1)
            )
            page.blocks.append(text)
            page.linked.append(min(link_chars, len(text)))
        text_buffer.clear()
        link_chars = 0

    def close_elements(depth: int) -> None:
        while len(stack) > depth:
            open_tags[stack[-1].tag] -= 1
            stack.pop().end = len(page.blocks)

    parts = [*TOKEN_PATTERN.split(html), None, None, None, None]
    for text, is_end_tag, tag, attr_text in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            text_buffer.append(decode(text))
            link_chars += in_link * len(text)
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        if tag == "br":
            text_buffer.append(" ")
        elif is_end_tag:
            in_link = in_link and tag != "a"
            depth = open_tags[tag] and next(
                depth
                for depth in reversed(range(len(stack)))
                if stack[depth].tag == tag
            )
            if depth or tag not in INLINE_TAGS:
                flush_block()
                close_elements(depth or len(stack))
        else:
            in_link = "href" in attr_text.lower() if tag == "a" else in_link
            names = (
                _extract_element_names(attr_text)
                if attr_text and tag not in HEADING_TAGS
                else ""
            )
            if tag in INLINE_TAGS and (tag in VOID_TAGS or not treat_as_block(names)):
                continue
            flush_block()
            while tag not in INLINE_TAGS and (
                stack[-1].tag == "p" or stack[-1].tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                close_elements(len(stack) - 1)
            if tag not in VOID_TAGS and not SELF_CLOSING_PATTERN.search(attr_text[-2:]):
                stack[-1].children.append(
                    element := Element(tag, names, len(page.blocks))
                )
                stack.append(element)
                open_tags[tag] += 1
    flush_block()
    close_elements(0)
    return page
