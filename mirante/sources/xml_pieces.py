"""Split an XML stream containing one long list of items into small documents that can be parsed in parallel.

A compressed stream must be decompressed sequentially, but scanning for the items' start tags is much faster than
parsing them. A literal ``<`` always opens markup, except in comments, CDATA sections and processing instructions, so
the scan only has to skip those three. Each chunk repeats everything before the first item and closes the elements that
are open at that point. Malformed input therefore remains malformed in one of the chunks.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import BinaryIO, NamedTuple
from xml.parsers import expat

_READ_BYTES = 2**12

_SKIPPED_MARKUP_REGEX = rb"!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|\?.*?(?:\?>|\Z)"
_TAG_TAIL_REGEX = rb"""(?=[\s/>])(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>"""
_ATTRIBUTE_PATTERN = re.compile(rb"""([^\s=]+)\s*=\s*("[^"]*"|'[^']*')""")


class XmlChunk(NamedTuple):
    """An XML ``document`` of consecutive items. ``before`` is the number of the item preceding the chunk."""

    document: bytes
    before: int


class _FirstItemContext(NamedTuple):
    """The first item's byte offset, qualified name and ancestor elements (outermost first)."""

    offset: int
    name: bytes
    ancestors: list[bytes]


def _read_to_first_item(
    stream: BinaryIO, parent: str, item: str
) -> tuple[bytes, _FirstItemContext | None]:
    """Read past the first item's start tag. Return the bytes read and the item's context, if one was found."""
    parser = expat.ParserCreate()
    ancestors = []
    matches = []
    buffer = bytearray()

    def handle_start_element(name: str, _: dict) -> None:
        if [tag.rpartition(":")[2] for tag in [*ancestors[-1:], name]] == [
            parent,
            item,
        ]:
            matches.append(
                _FirstItemContext(
                    parser.CurrentByteIndex,
                    name.encode(),
                    [tag.encode() for tag in ancestors],
                )
            )
        ancestors.append(name)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: ancestors.pop(),
    )
    while not matches and (data := stream.read(_READ_BYTES)):
        buffer += data
        parser.Parse(data)
    return bytes(buffer), matches[0] if matches else None


def _find_last_item_number(
    tags: list[bytes], before: int, number_attribute: str | None
) -> int:
    """Return the last item's number, scanning backward only as far as the nearest explicitly numbered tag."""
    for distance, tag in enumerate(reversed(tags) if number_attribute else ()):
        if quoted_number := dict(_ATTRIBUTE_PATTERN.findall(tag)).get(
            number_attribute.encode()
        ):
            return int(unescape(quoted_number[1:-1].decode())) + distance
    return before + len(tags)


def split_xml_items(
    stream: BinaryIO,
    parent: str,
    item: str,
    size: int,
    number_attribute: str | None = None,
) -> Iterator[XmlChunk]:
    """Split the ``item`` elements in ``parent`` into chunks, each ending at the first item boundary after ``size`` bytes.

    Items are numbered from 1, and an item with ``number_attribute`` resets the counter to that value. A document that
    has no items or is encoded in UTF-16 is yielded as a single chunk.
    """
    buffer, first_item = _read_to_first_item(stream, parent, item)
    if not first_item or not buffer.startswith(
        b"<" + first_item.name, first_item.offset
    ):
        yield XmlChunk(buffer + stream.read(), 0)
        return
    header = buffer[: first_item.offset]
    buffer = buffer[first_item.offset :]
    footer = b"".join(b"</%b>" % name for name in reversed(first_item.ancestors))
    trailer_regex = rb"/%b\s*>.*" % re.escape(first_item.ancestors[-1])
    pattern = re.compile(
        rb"<(?:%b(%b)|%b|%b)"
        % (
            re.escape(first_item.name),
            _TAG_TAIL_REGEX,
            _SKIPPED_MARKUP_REGEX,
            trailer_regex,
        ),
        re.S,
    )

    before, tags, scan_offset = 0, [], 0
    while True:
        start = 0
        for match in pattern.finditer(buffer, scan_offset):
            if match[1]:
                if match.start() - start >= size:
                    yield XmlChunk(
                        header + buffer[start : match.start()] + footer, before
                    )
                    start = match.start()
                    before = _find_last_item_number(tags, before, number_attribute)
                    tags = []
                tags.append(match[1])
                scan_offset = match.end()
        # Bytes after the last item's start tag are rescanned, so the read size grows with them.
        data = stream.read(max(size, len(buffer) - scan_offset))
        buffer = buffer[start:] + data
        scan_offset = scan_offset - start
        if not data:
            yield XmlChunk(header + buffer, before)
            return
