import re
from collections import Counter
from functools import cache
from html import unescape
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mirante.llm import jobs
from mirante.llm.html_text import extract_main_text
from mirante.llm.tree_matching import Tree, match_trees
from mirante.llm.wrappers import extract_site_texts
from tests.llm.corpus import pages, generate_text, read_sample_rows


def generate_non_semantic_site(num_pages: int) -> tuple[list[str], list[str]]:
    """Return HTML pages with no semantic markup to identify boilerplate, and their expected article texts."""
    rng, htmls, articles = Random(1), [], []
    offers = [generate_text(rng, 6) for _ in range(2)]
    for page_id in range(num_pages):
        blocks = [
            generate_text(rng, 4),
            *(generate_text(rng, 40) for _ in range(rng.randint(1, 6))),
            "A stock phrase.",
        ]
        body = "".join(f"<p>{block}" for block in blocks[1:])
        warning = "<div class=w>Mind the gap</div>" * (page_id % 2)
        htmls.append(
            f"<div><h1>Daily Site</h1></div>{warning}<div><div><h1>{blocks[0]}</h1></div><div class=x>Print this</div>"
            f"<div id=t{page_id}>{body}</div><div class=y>{offers[page_id % 2]}</div>"
            f"<ul><li><a href=/a>{generate_text(rng, 3)}</a><li><a href=/b>{generate_text(rng, 3)}</a></ul></div>"
            f"<div><p>Visitor {page_id}</div><div>{'All the small print. ' * 100}</div>"
        )
        articles.append(" ".join(blocks))
    return htmls, articles


def test_removes_boilerplate_shared_across_pages():
    htmls, articles = generate_non_semantic_site(8)
    assert extract_site_texts(htmls) == articles
    assert extract_site_texts(htmls + htmls[:1] * 20) == articles + articles[:1] * 20
    assert "small print" in extract_site_texts(htmls[:1])[0]


def test_keeps_repeated_phrase_among_similar_content_blocks():
    rng = Random(3)
    articles = [
        [generate_text(rng, 20), generate_text(rng, 20), "A stock phrase."]
        for _ in range(6)
    ]
    htmls = [
        "".join(f"<div class=text>{block}</div>" for block in blocks)
        + "<p class=end>Bye"
        for blocks in articles
    ]
    assert extract_site_texts(htmls) == [" ".join(blocks) for blocks in articles]


@pytest.mark.parametrize("frame", ["{}", "<article>{}</article>"])
@pytest.mark.parametrize(("sections", "pairs"), [(1, 19), (1, 30), (1, 600), (30, 19)])
def test_removes_boilerplate_regardless_of_dom_width_and_size(frame, sections, pairs):
    rng, htmls, articles = Random(4), [], []
    for page_id in range(6):
        bodies, blocks = [], []
        for _ in range(sections):
            content_pairs = [
                (generate_text(rng, 9), generate_text(rng, 5))
                for _ in range(pairs + page_id % 3)
            ]
            body = "".join(
                f"<p>{paragraph}<ul><li>{item}</ul>"
                for paragraph, item in content_pairs
            )
            warning = "<div class=w>Mind the gap</div>" * (page_id % 2)
            bodies.append(
                f"{warning}{body}<div class=x>Print this</div><ul><li><a href=/a>{generate_text(rng, 3)}</a></ul>"
            )
            blocks += map(" ".join, content_pairs)
        htmls.append(
            frame.format(
                "".join(
                    f"<div>{body}</div>" if sections > 1 else body for body in bodies
                )
            )
        )
        articles.append(" ".join(blocks))
    assert extract_site_texts(htmls) == articles


def site_with_a_moved_figure(pairs: int) -> tuple[list[str], list[str]]:
    rng, htmls, articles = Random(7), [], []
    for page_id in range(6):
        content_pairs, caption = [
            (generate_text(rng, 9), generate_text(rng, 5)) for _ in range(pairs)
        ], generate_text(rng, 5)
        body = "".join(
            f"<p>{paragraph}<ul><li>{item}</ul>" for paragraph, item in content_pairs
        )
        step = -1 if page_id == 3 else 1
        htmls.append(
            "".join(
                [f"{body}<div class=x>Print this</div>", f"<figure>{caption}</figure>"][
                    ::step
                ]
            )
        )
        articles.append(
            " ".join([" ".join(map(" ".join, content_pairs)), caption][::step])
        )
    return htmls, articles


def deep_site(depth: int) -> tuple[list[str], list[str]]:
    """Build pages with nested unclosed elements around and inside the article. Each inner one holds article text."""
    articles = [
        [f"{page_id}.{level}" for level in range(depth + page_id)]
        for page_id in range(3)
    ]
    page_template = (
        "<div>" * depth
        + "<nav>MENU</nav><article><p class=x>Print<div>{}</article><div class=comments>COMMENT"
    )
    return [page_template.format("<div>".join(blocks)) for blocks in articles], [
        " ".join(blocks) for blocks in articles
    ]


def recipes(frame: str) -> tuple[list[str], list[str]]:
    rng = Random(8)
    page_template = "<h1>{}</h1><table><tr><th>Vegan<td>{}</table><h2>Method</h2><ol><li>{}</ol><dl><dt>Serves<dd>{}</dl>"
    page_template += "<div class=x>Print this</div><h2>More from us</h2><table><tr><td>Small print</table>"
    page_fields = [
        (
            generate_text(rng, 3),
            ["Yes", "No"][page_id % 2],
            generate_text(rng, 30),
            page_id % 3,
        )
        for page_id in range(8)
    ]
    articles = [
        "{} Vegan {} Method {} Serves {}".format(*fields) for fields in page_fields
    ]
    return [
        frame.format(page_template.format(*fields)) for fields in page_fields
    ], articles


@pytest.mark.parametrize(
    ("site", "argument"),
    [
        *((site_with_a_moved_figure, pairs) for pairs in (20, 25, 600)),
        *((deep_site, depth) for depth in (100, 125, 5000)),
        *(
            (recipes, frame)
            for frame in (
                "<article>{}</article>",
                "<div><h1>Site</h1></div><div>{}</div>",
            )
        ),
    ],
)
def test_extracts_full_text_of_wide_deep_and_structured_articles(site, argument):
    htmls, articles = site(argument)
    assert extract_site_texts(htmls) == articles


def test_removes_constant_layout_table_cells():
    articles = [
        (generate_text(Random(seed), 3), generate_text(Random(-seed), 40))
        for seed in range(1, 5)
    ]
    htmls = [
        f"<table><tr><td>Welcome<td><h1>{title}</h1><td>{text}<td>Small print</table>"
        for title, text in articles
    ]
    assert extract_site_texts(htmls) == [" ".join(article) for article in articles]


def as_tree(node: tuple) -> Tree:
    label, *children = node
    subtrees = [as_tree(child) for child in children]
    labels, sizes = (
        [value for tree in subtrees for value in tree[field]] for field in (0, 1)
    )
    return Tree([ord(label), *labels], [1 + len(sizes), *sizes])


@cache
def most_pairs(one: tuple, other: tuple) -> int:
    """Return the maximum tree matching size by brute force over all order-preserving pairings of children."""
    counts = range(min(len(one), len(other)))
    pairings = (
        (left, right)
        for n in counts
        for left in combinations(one[1:], n)
        for right in combinations(other[1:], n)
    )
    return one[0] == other[0] and 1 + max(
        sum(map(most_pairs, *pairing)) for pairing in pairings
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    tree = as_tree(("r", ("b", "x", "z", "y"), "a", "c"))
    seed_tree = as_tree(("r", "a", ("b", "x", "y"), "c"))
    assert [
        chr(tree.labels[node]) for node in sorted(match_trees(tree, seed_tree))
    ] == ["r", "b", "x", "y", "c"]


def test_tree_matching_size_equals_brute_force_maximum():
    rng = Random(9)

    def generate_tree(label: str, depth: int) -> tuple:
        return label, *(
            generate_tree(rng.choice("aab"), depth - 1)
            for _ in range(depth and rng.randint(0, 2 + depth))
        )

    for _ in range(300):
        tuple_trees = generate_tree("r", 3), generate_tree("r", 3)
        tree, seed_tree = map(as_tree, tuple_trees)
        matches = match_trees(tree, seed_tree)
        assert len(matches) == most_pairs(*tuple_trees)
        assert [matches[node] for node in sorted(matches)] == sorted(
            set(matches.values())
        )
        for node, seed_node in matches.items():
            assert tree.labels[node] == seed_tree.labels[seed_node]
            assert set(map(matches.get, tree.children(node))) <= {
                None,
                *seed_tree.children(seed_node),
            }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just <b>te</b>xt, 1 < 2", "just text, 1 < 2"),
        ("<p>a&amp;lt;&nbsp;&#233;\n\t&#x1F642;<br>b<p>c", "a&lt; é 🙂 b c"),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            "yes",
        ),
        (
            "<header>h</header><nav>n</nav><main><p>m</main><aside>s</aside><form>f</form><footer>f",
            "m",
        ),
        (
            "<article><header><h1>T</h1></header><p>x<div class='ad-slot'>buy</div><p>y</article><p>z",
            "T x y",
        ),
        (
            "<article><p>x</article><div id=comments><article><p>a far longer comment</article></div>",
            "x",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>the text</div><div class=sidebar>s</div></form>",
            "T the text",
        ),
        (
            "<p>a <span class=share>like</span> b</span></div><p hidden>c<table><tr><td>d<td>e</table>",
            "a b d e",
        ),
        (
            "<div class=post><header><h1>T</h1></header><h2 id=related-work>R</h2><p style='display: none'>n",
            "T R",
        ),
        (
            "<article class='comments-open post'><p>x</article><div class=comment-list><p>a long comment</div>",
            "x",
        ),
        (
            "<div class='content no-sidebar'><p>x</div><div class='site-footer'>f</div>",
            "x",
        ),
        ("<h1>T</h1><div class='prose overflow-hidden'><p>x</div>", "T x"),
        (
            "<article><section id=related-work>b</section><section id=social-history>c</section><p id=related>d",
            "b c",
        ),
        ("<form action=/search/>Search</form><svg/><svg a='b'/><svg /><p>x", "x"),
        ("&#" + "0" * 5000 + "65;", "A"),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
        ("<div>a</div><p>b</p>" * 5000, " ".join(["a b"] * 5000)),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_site_texts([html]) == [text]


HTML_FRAGMENTS = [
    "<",
    ">",
    "</",
    "/>",
    "<!--",
    "p",
    "div",
    "li",
    "a href",
    "script",
    "article",
    " ",
    "=",
    '"',
    "&#",
    "ad",
    "x",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join), max_size=4
    )
)
def test_normalises_whitespace_for_arbitrary_markup(htmls):
    assert [
        " ".join(text.split()) for text in extract_site_texts(htmls)
    ] == extract_site_texts(htmls)


def test_handles_large_host_and_edge_case_rows(spark):
    htmls, articles = generate_non_semantic_site(300)
    long_text = generate_text(Random(2), 300_000)
    rows = [
        (page_id, f"https://big.test/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    edge_case_rows = [
        (None, None, "<p>alone"),
        (1, "x", None),
        (2, "http://a.test", ""),
        (3, "http://b.test", f"<p>{long_text}"),
    ]
    edge_case_rows += [(4, "http://c.test", "<p>twice")] * 2
    expected_texts = [*articles, "alone", "", "", long_text, "twice", "twice"]
    actual = extract_main_text(pages(spark, rows + edge_case_rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], text) for row, text in zip(rows + edge_case_rows, expected_texts)
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def extract_single_host_texts(spark, htmls: list[str]) -> list[str]:
    rows = [
        (page_id, f"https://big.test/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    return [row.text for row in sorted(extract_main_text(pages(spark, rows)).collect())]


def test_learns_rare_layout_and_rotating_banner_from_all_host_pages(spark):
    rng = Random(5)
    articles = [generate_text(rng, 30) for _ in range(600)]
    common_layout = "<article><p>{}<div class=y>Offer number {}</div></article>"
    rare_layout = "<div class=top>Old site</div><div class=old><p>{}</div><div class=end>Visitor {}</div>"
    htmls = [
        common_layout.format(text, n % 20) if n % 100 else rare_layout.format(text, n)
        for n, text in enumerate(articles)
    ]
    # No container in the rare layout holds most of the host's variable text, so all its variable text is kept.
    expected_texts = [
        text if n % 100 else f"{text} Visitor {n}" for n, text in enumerate(articles)
    ]
    assert extract_site_texts(htmls) == expected_texts
    assert (
        extract_single_host_texts(spark, htmls + htmls[1:2] * 700)
        == expected_texts + expected_texts[1:2] * 700
    )


def test_extraction_is_independent_of_partitioning_and_other_hosts(spark, as_if_large):
    sites = [
        generate_non_semantic_site(8),
        recipes("<article>{}</article>"),
        site_with_a_moved_figure(25),
        deep_site(300),
    ]
    cases = [
        (f"http://{host}.test", *page)
        for host, site in enumerate(sites)
        for page in zip(*site)
    ]
    pages_df = pages(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    ).repartition(9)
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == [
        text for _, _, text in cases
    ]


def test_extra_element_on_one_page_does_not_break_template_alignment(spark):
    htmls, articles = generate_non_semantic_site(200)
    htmls[7] = "<div><ul><li><a href=/c>Breaking</a></ul></div>" + htmls[7]
    assert extract_single_host_texts(spark, htmls) == articles


def test_articles_crawled_twice_are_not_treated_as_boilerplate(spark):
    rng = Random(6)
    crawled_articles = list(enumerate([generate_text(rng, 30) for _ in range(150)] * 2))
    htmls = [
        f"<div class=a><p>{text}</div><div class=b>Visitor {page_id}</div>"
        for page_id, text in crawled_articles
    ]
    assert (
        extract_single_host_texts(spark, htmls)
        == extract_site_texts(htmls)
        == [text for _, text in crawled_articles]
    )


def test_job_extracts_articles_from_sample_pages(spark, data_dir):
    expected = {}
    for page in read_sample_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row.page_id: row[1:] for row in jobs.page_texts(spark, data_dir).collect()
    } == expected
