"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

import random
import time
from functools import cache

import pytest
from pyspark.sql.functions import spark_partition_id

from marginwise.llm.alignment import find_shared_line_indices
from marginwise.llm.html_extraction import extract_main_text
from marginwise.llm.html_lines import parse_page
from tests.comparison import assert_rows_equal
from tests.llm.corpus import LONG_TEXT, make_pages_df, prose


def make_non_semantic_page(template, article):
    """Build a page whose markup does not distinguish content from boilerplate."""
    lines = [
        f"Welcome to {template}",
        "Offers",
        *article.split("\n"),
        f"Thanks from {template}",
    ]
    return "".join(f"<div class=c{n}>{line}</div>" for n, line in enumerate(lines))


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<p> a \n\t<b>b</b>c &amp;amp; &#233;&nbsp;&lt;p&gt; </p>d",
            ["a bc &amp; é <p>", "d"],
        ),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- <p>c -->a",
            ["a"],
        ),
        ("<p><b>a<br><p>b<br>c<br> <br>d<li>e<li>f", ["a", "b c", "d", "e", "f"]),
        (
            "<p class=ad>buy<p>a<span class='adSlot'>buy</span>b<p class=add>c",
            ["ab", "c"],
        ),
        (
            "<header>h</header><nav><p>n</nav>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            "x<article><header><h1>t</h1></header>a<div id=comments>c</div></article>y",
            ["t", "a"],
        ),
        (
            "<form><main>a</main>f</form><div class=related><article>r</article></div>",
            ["a"],
        ),
        ("<body class=menu><div class=has-sidebar>a<p hidden>h</p></div>", ["a"]),
        (
            "<div><a href=/>Home</a> | <a href=/x>Contact</a></div>a <a href=/>b</a> c",
            ["a b c"],
        ),
        (
            "<div>the whole long story</div><article>ad</article>",
            ["the whole long story", "ad"],
        ),
        ("</p></div><![odd]]>a<div/>b", ["a", "b"]),
        ("<div>" * 20_000 + "a" + "</b>" * 20_000, ["a"]),
        ("<P TITLE='a>b' id=x=\"y>1 < 2 <3</P><p CLASS = ad>buy", ["1 < 2 <3"]),
        (
            "<script src=s />a<SCRIPT>'</scripts>'</Script >b<textarea></body>t</textarea>",
            ["ab"],
        ),
        ("a<!-->b<!-- > --!>c<p>d<a href='cut off", ["abc", "d"]),
        (f"&#{'0' * 5_000}65; &#{'9' * 5_000}; &#xD800;", ["A \ufffd \ufffd"]),
    ],
    ids=len,
)
def test_parse_page_extracts_text_lines(html, lines):
    assert [line.text for line in parse_page(html).lines] == lines


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<a b= ", "<!--", "</", "<?", "<script>"]
)
def test_unclosed_markup_is_parsed_in_linear_time(opening):
    # This deliberately malformed page takes minutes if each opening tag rescans the rest of it.
    start_time = time.process_time()
    assert [line.text for line in parse_page("<p>a" + opening * 100_000).lines] == ["a"]
    assert time.process_time() - start_time < 5


def test_alignment_is_a_longest_common_subsequence():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            tuple(rng.choices("abcde", k=rng.randrange(14))) for _ in range(2)
        )
        indices, remaining = find_shared_line_indices(left, right), iter(right)
        assert indices == sorted(set(indices)) and len(indices) == lcs_length(
            left, right
        )
        assert all(left[index] in remaining for index in indices)


@pytest.mark.parametrize("partitions", [1, 40])
def test_removes_section_templates_regardless_of_partition_boundaries(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    sections = [f"big.test/s{n // 2:02}" for n in range(40)] + ["small.test/x"] * 3
    rows = [
        (n, f"http://{section}/{n}", make_non_semantic_page(section, prose(n)))
        for n, section in enumerate(sections)
    ]
    extracted = extract_main_text(make_pages_df(spark, rows))
    assert_rows_equal(
        extracted.select("page_id", "text", "n_deleted_lines"),
        [(n, prose(n).replace("\n", "\n\n"), 3) for n in range(len(rows))],
    )


def test_removes_boilerplate_blocks_and_preserves_split_article(spark):
    page = """<div class=a><p>Our site<p>Deal {0} of the day<p>You are here</div>
        <div class=b><h1>Title {0}</h1><div class=c>Tell a friend</div>
          <div class=d><p>{1}<p>{2}<div class=e>Advertisement</div><ul><li>Item {0}</ul></div>
          <div class=e>Advertisement</div><div class=d><p>{3}</div></div>
        <div class=f><h3>Readers say</h3><div class=g><p>{4}</div><div class=g><p>{5}</div></div>"""
    page_values = [
        [n, *[prose(10 * n + k, 30 + 30 * (k > 2), 99) for k in range(5)]]
        for n in range(2)
    ]
    rows = [
        (n, f"http://a.test/{n}", page.format(*values))
        for n, values in enumerate(page_values)
    ]
    article = "\n\n".join(["Title {0}", "{1}", "{2}", "Item {0}", "{3}"])
    extracted = extract_main_text(make_pages_df(spark, rows)).select("text")
    assert_rows_equal(extracted, [(article.format(*values),) for values in page_values])


def test_preserves_content_with_duplicates_other_hosts_and_edge_cases(spark):
    article_a, article_b = prose(1, 30), prose(2, 30)
    full_text = f"Welcome to t\n\nOffers\n\n{article_a}\n\nThanks from t"
    cases = [
        (1, "http://a.test/1", make_non_semantic_page("t", article_b), article_b),
        (2, "http://a.test/2", make_non_semantic_page("t", article_a), article_a),
        (3, "http://A.test/2/", make_non_semantic_page("t", article_a), article_a),
        (4, "http://a.test/3", make_non_semantic_page("t", article_b), article_b),
        (5, "http://b.test/1", make_non_semantic_page("t", article_a), full_text),
        (5, "http://b.test/1", make_non_semantic_page("t", article_a), full_text),
        (6, None, make_non_semantic_page("t", article_a), full_text),
        (None, "no address", "<p>Offers", "Offers"),
        (7, "http://c.test/", None, ""),
        (8, "http://c.test/", "", ""),
        (
            9,
            "http://c.test/long",
            LONG_TEXT.replace("\n", "<p>"),
            LONG_TEXT.replace("\n", "\n\n"),
        ),
    ]
    extracted = extract_main_text(make_pages_df(spark, cases)).select(
        "page_id", "url", "text"
    )
    assert_rows_equal(
        extracted, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_duplicate_rows_do_not_cause_partition_skew(spark, configure):
    configure({"spark.sql.shuffle.partitions": 12})
    rows = [(None, None, "<p>Gone")] * 600
    extracted = extract_main_text(make_pages_df(spark, rows))
    partition_counts = extracted.groupBy(spark_partition_id(), "text").count().collect()
    assert {row.text for row in partition_counts} == {"Gone"}
    assert sum(row["count"] for row in partition_counts) == 600
    assert max(row["count"] for row in partition_counts) <= 100


@pytest.mark.parametrize("trust_markup, kept", [(True, ["A quote."]), (False, [])])
def test_keeps_shared_prose_in_article_tag_if_markup_is_trusted(
    spark, trust_markup, kept
):
    page = "<nav>Menu</nav><article><p>A quote.<p>{}<div>Tell a friend</div></article>"
    rows = [(n, f"http://a.test/{n}", page.format(prose(n, 30))) for n in range(2)]
    assert_rows_equal(
        extract_main_text(make_pages_df(spark, rows), trust_markup).select(
            "text", "partner_url"
        ),
        [
            ("\n\n".join([*kept, prose(n, 30)]), f"http://a.test/{1 - n}")
            for n in range(2)
        ],
    )
