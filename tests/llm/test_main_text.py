"""Test HTML parsing, tree matching and wrapper induction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_text, read_sample_column
from tests.support import collect_by_key
from wardmetrics.llm import queries
from wardmetrics.llm.dom import Tree, match_trees, parse_html
from wardmetrics.llm.main_text import extract_main_text
from wardmetrics.operators.frames import literal_table

MARKUP_FRAGMENTS = [*"<>/![]-&#;=\"' x9", "<p>", "</p>", "<li>", "<td", "<![", "<svg>"]


def extract_texts(spark, pages):
    rows = [
        (page_id, f"http://{host}/{page_id}", page)
        for page_id, (host, page) in enumerate(pages)
    ]
    pages_df = literal_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    return [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<p>&lt;i&gt; &amp;amp; &#x1F642;<br>d",
            ["ab c", "<i> &amp; 🙂", "d"],
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- c --><p>a<svg>x</svg>b</div>c',
            ["abc"],
        ),
        (
            '<p hidden>x<p>a<div style="display:none"><p>y</div><ul><li>b<li>c</ul>',
            ["a", "b", "c"],
        ),
        ("<div>" * 5000 + "deep<style>x</style>", ["deep"]),
        (f"<![x]>a&#{'9' * 5000};<div class=", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["references", "unseen", "hidden", "deep", "broken"],
)
def test_parses_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_html(page)[1]] == blocks


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_parses_to_tree_that_matches_itself(fragments):
    tree, _ = parse_html("".join(fragments))
    assert sorted(match_trees(tree, Tree(tree.shape))) == [
        (n, n) for n in range(len(tree.nodes))
    ]


def test_tree_matching_skips_inserted_sibling():
    template_tree, _ = parse_html("<div><h1></h1><p></p></div><div><ul></ul></div>")
    page_tree, _ = parse_html(
        "<div></div><div><h1></h1><p></p></div><div><ul></ul></div>"
    )
    assert dict(match_trees(page_tree, template_tree)) == {
        0: 0,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
    }


def test_learns_template_without_semantic_markup(spark):
    def make_article(page_id):
        return [
            random_text(page_id, 4),
            *(random_text((page_id, n), 30) for n in range(1 + page_id % 3)),
            "A stock phrase.",
        ]

    def make_page(page_id):
        title, *paragraphs = make_article(page_id)
        return (
            "<div>We store crumbs.</div>" * (page_id % 3 == 0)
            + f"<div><h1>The Daily</h1></div><div><h1>{title}</h1><p>{'<p>'.join(paragraphs)}"
            + f"<div>Buy thing {page_id % 2}!</div><ul><li><a>{random_text(~page_id, 5)}</a></ul></div>"
            + f"<div><p>A reader says {random_text((page_id, 'reader'), 20)}</div><div>All rights kept.</div>"
        )

    actual = extract_texts(
        spark, [("daily.example", make_page(page_id)) for page_id in range(9)]
    )
    assert actual == ["\n".join(make_article(page_id)) for page_id in range(9)]


def test_falls_back_to_markup_heuristics_without_template(spark):
    boilerplate = """<header><h1>Site</h1></header><nav>Menu</nav>
        <div class="cookieNotice">Crumbs</div>{}
        <section id="comments"><article><p>A comment that is longer than the story</article>
        </section><aside>More</aside><form>Search</form><footer>End</footer>"""
    article = "<article><header><h1>Head</h1></header><p>One <a>link</a>"
    article += "<div class=ad>Buy</div></article>"
    form_wrapped_page = "<form><div class='with-sidebar'><h1>Head</h1><p>One link</div></form><nav>Menu</nav>"
    pages = [
        ("a.example", boilerplate.format(article)),
        ("b.example", form_wrapped_page),
    ]
    pages += [("copies.example", boilerplate.format(article))] * 5
    pages += [("c.example", boilerplate.format(""))]
    assert extract_texts(spark, pages) == ["Head\nOne link"] * 7 + [""]


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = {}
    for page_id, page in read_sample_column(data_dir, "pages", "html").items():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected[page_id] = text, len(text)
    assert (
        collect_by_key(queries.main_text(spark, data_dir), "page_id", "text", "n_chars")
        == expected
    )
