"""Wrapper induction: infer the template shared by a site's pages and assign each layout part to a *slot* in it.

The site's most common layout is the *seed* tree. Every page is aligned with it by simple tree matching, and an
unmatched part gets a new slot under its parent's slot, similar to the partial tree alignment of Zhai and Liu (2005).
A page's slots therefore depend only on the seed, not on other pages. Slots whose text is constant across pages are
boilerplate. Slots whose text varies are content if they lie in the subtree with the most variable text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b

from mirante.llm.layouts import Part, parse_layout, walk
from mirante.llm.tree_matching import Tree, match_trees

# Share of the variable text required to count as main content, for an <article> and for any other container.
ARTICLE_SHARE, CONTAINER_SHARE = 0.25, 0.75

# A slot is classified as a menu if at least this share of its text is link text.
MENU_RATIO_THRESHOLD = 0.9

# A text only counts as constant if its slot has at most this many distinct texts per occurrence of it. On a large
# site, articles that were all fetched twice also repeat, but their slots have far more distinct texts.
TEXTS_PER_OCCURRENCE = 16


def stable_hash(value: object) -> int:
    text = value if isinstance(value, str) else repr(value)
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def layout_to_tree(layout: Part) -> Tree:
    parts, subtree_sizes = list(walk(layout)), {}
    for part in reversed(parts):
        subtree_sizes[part] = 1 + sum(map(subtree_sizes.get, part.children))
    return Tree(
        [stable_hash(part.label) for part in parts],
        [subtree_sizes[part] for part in parts],
    )


def assign_slots(tree: Tree, seed: Tree, site_id: int) -> list[int]:
    """Return the slot ID of every node.

    Unmatched siblings with the same label are distinguished by their child labels, then by order of occurrence.
    """
    matches = match_trees(tree, seed)
    slots = [site_id] * len(tree.labels)
    for parent in range(len(slots)):
        unmatched_counts = Counter(
            tree.labels[child]
            for child in tree.children(parent)
            if child not in matches
        )
        occurrences = Counter()
        for child in tree.children(parent):
            if child in matches:
                slots[child] = stable_hash((site_id, matches[child]))
                continue
            child_labels = {
                tree.labels[node]
                for node in tree.children(child)
                if unmatched_counts[tree.labels[child]] > 1
            }
            occurrences[signature := (tree.labels[child], *sorted(child_labels))] += 1
            slots[child] = stable_hash(
                (slots[parent], signature, occurrences[signature])
            )
    return slots


def _find_outermost_parts(layout: Part, *tags: str) -> Iterator[Part]:
    stack = [layout]
    while stack:
        if (part := stack.pop()).tag in tags:
            yield part
        else:
            stack += reversed(part.children)


def _find_content_parts(layout: Part) -> list[Part]:
    """Return the page's main articles, or else the innermost container with the title and most variable text."""
    if articles := [
        part
        for part in _find_outermost_parts(layout, "article")
        if part.weight >= ARTICLE_SHARE * layout.weight
    ]:
        return articles
    part = layout
    while part.children and part.tag != "main":
        heaviest = max(part.children, key=lambda child: child.weight)
        other_parts = (
            node
            for child in part.children
            if child is not heaviest
            for node in walk(child)
        )
        has_title_elsewhere = any(
            node.has_title and node.weight for node in other_parts
        )
        if (
            heaviest.weight <= CONTAINER_SHARE * layout.weight
            or not heaviest.children
            or has_title_elsewhere
        ):
            break
        part = heaviest
    return [part]


def _get_text_leaves(part: Part) -> list[Part]:
    return [leaf for leaf in walk(part) if leaf.text and not leaf.is_menu]


def _select_article_leaves(content: Part) -> list[Part]:
    """Return the variable leaves, plus those that repeat only because the site's articles share a structure.

    The latter are data tables that have a varying cell or lie between content, and headings that lie between
    content. A table that holds most of the content is treated as a layout table, not a data table.
    """
    leaves = _get_text_leaves(content)
    leaf_index = {leaf: index for index, leaf in enumerate(leaves)}
    variable_indices = [leaf_index[leaf] for leaf in leaves if not leaf.is_constant]
    if not variable_indices:
        return []
    selected_indices = set(variable_indices)
    for table in _find_outermost_parts(content, "table", "dl"):
        cells = _get_text_leaves(table)
        is_content = any(
            not cell.is_constant
            or cell.rotates
            or variable_indices[0] < leaf_index[cell] < variable_indices[-1]
            for cell in cells
        )
        if is_content and (
            content.tag == "article" or table.weight <= CONTAINER_SHARE * content.weight
        ):
            selected_indices.update(map(leaf_index.get, cells))
    selected_indices.update(
        index
        for index in range(min(selected_indices), max(selected_indices))
        if leaves[index].is_heading
    )
    return [leaves[index] for index in sorted(selected_indices)]


def extract_layout_text(layout: Part) -> str:
    """Extract the main text of a page whose parts are already classified and weighted.

    If the content is all boilerplate, that text is returned instead of an empty string.
    """
    content_parts = _find_content_parts(layout)
    leaves = [
        leaf for content in content_parts for leaf in _select_article_leaves(content)
    ]
    return " ".join(
        leaf.text
        for leaf in leaves
        or (leaf for content in content_parts for leaf in _get_text_leaves(content))
    )


def extract_site_texts(htmls: Sequence[str]) -> list[str]:
    """Induce a wrapper from a site's pages and extract the main text of each page.

    The site must fit in memory. Duplicate pages count once during induction.
    """
    layouts = [parse_layout(html) for html in htmls]
    shapes = {layout: layout_to_tree(layout).pack() for layout in layouts}
    unique_layouts = {
        (shapes[layout], *(part.text for part in walk(layout))): layout
        for layout in layouts
    }.values()
    shape_counts = Counter(shapes[layout] for layout in unique_layouts)
    seed = Tree.unpack(
        max(
            shape_counts,
            key=lambda shape: (shape_counts[shape], len(shape), shape),
            default=b"",
        )
    )
    slots = {
        part: slot
        for page in layouts
        for part, slot in zip(walk(page), assign_slots(layout_to_tree(page), seed, 0))
    }

    text_counts = defaultdict(Counter)
    text_lengths = Counter()
    link_lengths = Counter()
    slot_weights = Counter()
    variable_lengths = {}
    for leaf in (
        part for layout in unique_layouts for part in walk(layout) if part.text
    ):
        text_counts[slots[leaf]][leaf.text] += 1
        text_lengths[slots[leaf]] += leaf.length
        link_lengths[slots[leaf]] += leaf.linked
    for leaf, slot in ((part, slot) for part, slot in slots.items() if part.text):
        occurrences = text_counts[slot][leaf.text]
        n_texts = len(text_counts[slot])
        leaf.is_constant = (
            occurrences > 1
            and n_texts <= TEXTS_PER_OCCURRENCE * occurrences
            and 2 * n_texts <= text_counts[slot].total()
        )
        leaf.rotates, leaf.is_menu = (
            n_texts > 1,
            not leaf.has_title
            and link_lengths[slot] >= MENU_RATIO_THRESHOLD * text_lengths[slot],
        )
    for part in (
        part for layout in unique_layouts for part in reversed(list(walk(layout)))
    ):
        own_length = 0 if part.is_constant or part.is_menu else len(part.text)
        variable_lengths[part] = own_length + sum(
            map(variable_lengths.get, part.children)
        )
        slot_weights[slots[part]] += variable_lengths[part]
    for part, slot in slots.items():
        part.weight = slot_weights[slot]
    return [extract_layout_text(layout) for layout in layouts]
