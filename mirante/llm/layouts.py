"""Parse a page into a layout tree of ``Part`` nodes, removing the boilerplate that its markup identifies.

Ads, menus and comments vary between pages just as articles do, and a site may have only one page. Elements whose
tag, class, id or role marks them as boilerplate are therefore removed before any pages are compared.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby

from mirante.llm.markup import HEADING_TAGS, Element, Page, parse_html

# Tags that typically hold boilerplate rather than article content.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav object select svg template".split()
)

# Keywords matched against an element's class, id or role. LAYOUT_WORDS may accompany one without changing its meaning.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies respond share sharing sidebar social sponsor sponsored sponsors subscribe "
    "widget widgets".split()
)
HEADER_WORDS = {"header"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
LAYOUT_WORDS = ARTICLE_WORDS | set(
    "area articles bar block body bottom box btn button buttons c col column container content form global header "
    "icons inline inner item items js left link links list main media mobile outer page panel posts primary reader "
    "right row secondary section side signup site slot sticky stories text thread top unit user wrap wrapper".split()
)

# Adjacent prose elements are merged into one leaf, so a stock phrase inside an article is never treated as template.
PROSE_LABEL = "#prose"
PROSE_TAGS = {"#text", "blockquote", "dd", "dt", "li", "p", "pre", *HEADING_TAGS}


@dataclass(eq=False)
class Part:
    """A node in a page's layout tree. Only leaves have text. The last four fields come from site-wide analysis."""

    tag: str
    label: str
    children: list["Part"] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    has_title: bool = False
    is_heading: bool = False
    is_constant: bool = False
    rotates: bool = False
    is_menu: bool = False
    weight: int = 0

    @property
    def length(self) -> int:
        return len(self.text) - self.text.count(" ")


def walk[Node: (Element, Part)](node: Node) -> Iterator[Node]:
    """Yield a node and all its descendants in document order."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack += reversed(node.children)


def matches_name_keywords(names: str, keywords: set[str]) -> bool:
    """Return whether any name contains one of ``keywords`` and otherwise only layout words.

    With the boilerplate keywords, ``site-footer`` and ``ad-slot-2`` match; ``no-sidebar`` and ``related-work`` do not.
    """
    token_sets = (set(re.findall("[a-z]+", name)) for name in names.split())
    return any(
        tokens & keywords and tokens - keywords <= LAYOUT_WORDS for tokens in token_sets
    )


def _strip_boilerplate(page: Page) -> None:
    """Remove boilerplate elements in place, except for the article's wrappers and its own header."""
    offsets = [0, *accumulate(map(len, page.blocks))]
    article_containers = set()
    for element in reversed(list(walk(page.root))):
        if element.tag in (
            "article",
            "main",
            "h1",
        ) or not article_containers.isdisjoint(element.children):
            article_containers.add(element)

    def is_article_wrapper(element: Element) -> bool:
        can_wrap = (
            element.tag in ("article", "div", "form", "main", "section")
            and "comment" not in element.names
        )
        return (
            can_wrap
            and element in article_containers
            and 2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        )

    queue = [(page.root, False)]
    for parent, parent_in_article in queue:
        children, parent.children = parent.children, []
        for child in children:
            in_article = (
                parent_in_article
                or child.tag in ("article", "main")
                or matches_name_keywords(child.names, ARTICLE_WORDS)
            )
            is_site_header = not in_article and (
                child.tag == "header"
                or matches_name_keywords(child.names, HEADER_WORDS)
            )
            is_boilerplate = (
                is_site_header
                or child.tag in BOILERPLATE_TAGS
                or matches_name_keywords(child.names, BOILERPLATE_WORDS)
            )
            if child.end > child.start and (
                not is_boilerplate or is_article_wrapper(child)
            ):
                parent.children.append(child)
                queue.append((child, in_article))


def _get_match_label(element: Element) -> str:
    """Return the key used to match elements. Digits are stripped because they vary between pages."""
    if element.tag in PROSE_TAGS and not element.names:
        return PROSE_LABEL
    return re.sub(r"\d+", "", f"{element.tag} {element.names}")


def _iter_child_parts(element: Element) -> Iterator[tuple[Part, list[Element]]]:
    """Yield each child part with its source elements. A run of prose or same-label paragraphs becomes one leaf."""
    for label, group in groupby(element.children, _get_match_label):
        run = list(group)
        is_paragraph_run = len(run) > 1 and all(
            child.names and child.end - child.start == 1 for child in run
        )
        if label == PROSE_LABEL or is_paragraph_run:
            yield Part(PROSE_LABEL, label), run
        else:
            yield from ((Part(child.tag, label), [child]) for child in run)


def parse_layout(html: str) -> Part:
    page = parse_html(
        html, lambda names: matches_name_keywords(names, BOILERPLATE_WORDS)
    )
    _strip_boilerplate(page)
    queue = [(root := Part("body", "body"), [page.root])]
    for part, elements in queue:
        children = (
            [] if part.tag == PROSE_LABEL else list(_iter_child_parts(elements[0]))
        )
        if children:
            part.children = [child for child, _ in children]
            queue += children
        else:
            block_indices = [
                node.start
                for element in elements
                for node in walk(element)
                if node.tag == "#text"
            ]
            part.text = " ".join(page.blocks[index] for index in block_indices)
            part.linked = sum(page.linked[index] for index in block_indices)
        tags = {element.tag for element in elements}
        part.has_title, part.is_heading = "h1" in tags, tags <= HEADING_TAGS
    return root
