"""Test that extraction keeps articles intact and drops boilerplate by markup or repetition."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import sort_rows, generate_text
from tests.rows import collect_sorted
from zonalis.llm.extraction import BoilerplateThresholds, extract_main_text
from zonalis.llm.html_blocks import extract_text_blocks
from zonalis.llm.suffixes import RUN_WORDS, TokenStream, build_suffix_array

COOKIE_NOTICE = "By using this site you agree to all of our terms and to our cookies."


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["host", "shard", "text", "copies"], F.lit("extra"))
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<P>a\n <b>b</b>c<br>d<p>&lt;e&gt; &amp;amp; &#x1F600;",
            ["a bc d", "<e> &amp; 😀"],
        ),
        ("<script>s='</p><p>x'</script><!-- <p>y --><style>z</style>1 < 2", ["1 < 2"]),
        (
            "<title>t</title><p title='a>b'>kept<p class=\"ad\">buy<p>too",
            ["kept", "too"],
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav>body<form>f</form><aside>s",
            ["body"],
        ),
        (
            "<article><header><h1>T</h1>by me</header>a<div id=comments><article>c",
            ["T", "a"],
        ),
        (
            "<ul><li><a href=/>Home</a><li>see <a href=/x>this</a> too</ul>",
            ["see this too"],
        ),
        (
            "<form><div class='has-sidebar'><article><h1>T</h1>a</article>b</form>",
            ["T", "a", "b"],
        ),
        (
            "<div class=sidebar-left><h1>T</h1>a<div class=ad>buy</div></div>",
            ["T", "a"],
        ),
        (
            "<b><p>one</b> block</p><p hidden>no</p></div><p>cut <a href='",
            ["one block", "cut"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_extracts_text_blocks_from_html(html, expected):
    assert [block.text for block in extract_text_blocks(html)] == expected


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_and_ranks_by_prefix(tokens):
    order, ranks = build_suffix_array(np.array(tokens, dtype=np.uint64))
    prefixes = [tuple(tokens[start : start + RUN_WORDS]) for start in order]
    assert prefixes == sorted(prefixes)
    assert (
        len(set(zip(prefixes, ranks[order]))) == len(set(prefixes)) == len(set(ranks))
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.text("ab", min_size=1, max_size=14))))
def test_coverage_matches_brute_force_window_count(blocks):
    padded = [(page, text.ljust(RUN_WORDS)) for page, text in blocks]
    windows = [
        [t[i : i + RUN_WORDS] for i in range(len(t) - RUN_WORDS + 1)] for _, t in padded
    ]
    page_window_pairs = {
        (page, window)
        for (page, _), block_windows in zip(padded, windows)
        for window in block_windows
    }
    page_counts = Counter(window for _, window in page_window_pairs)
    expected = [
        any(
            page_counts[window] > 1
            for window in block_windows[max(i - RUN_WORDS + 1, 0) : i + 1]
        )
        for (_, text), block_windows in zip(padded, windows)
        for i in range(len(text))
    ]
    stream = TokenStream.of(
        [" ".join(t) for _, t in blocks], np.array([p for p, _ in blocks], int)
    )
    assert stream.covered_by(stream.repeated_runs(2)).tolist() == expected


@pytest.mark.parametrize(
    "repetition",
    [BoilerplateThresholds(), BoilerplateThresholds(shard_bytes=1, shard_pages=2)],
)
def test_removes_unmarked_boilerplate_regardless_of_sharding(big_spark, repetition):
    rows, expected = [], []
    for n in range(40):
        first, second = generate_text(n, 30), generate_text(100 + n, 20)
        quote = [generate_text(999, 12)] if n < 9 else []
        advert = f"<div>{generate_text(998, 12)}</div>" if n % 4 == 0 else ""
        body = "".join(
            f"<div>{text}</div>"
            for text in [first, *quote, f"{second} {COOKIE_NOTICE}"]
        )
        rows.append(
            (n, f"https://Big.example:80/{n}", f"<div>Welcome</div>{body}{advert}")
        )
        expected.append((n, "\n\n".join([first, *quote, second])))
    rows.append((40, "http://other.example/", f"<div>{COOKIE_NOTICE}</div>"))
    result = extract_main_text(pages(big_spark, rows), repetition)
    assert collect_sorted(result, "page_id", "text") == [*expected, (40, COOKIE_NOTICE)]


def test_removes_article_text_only_when_repeated_on_most_pages(spark):
    def make_paragraphs(n):
        return [generate_text(n, 20), *([generate_text(999, 20)] if n % 2 else [])]

    html = "<div>{}</div><article><p>{}<p>Share this</article>"
    rows = [
        (n, "//a.example", html.format(f"tip {n}", "<p>".join(make_paragraphs(n))))
        for n in range(10)
    ]
    result = extract_main_text(pages(spark, rows))
    assert sorted(result.collect()) == [
        (n, "//a.example", "\n\n".join(make_paragraphs(n))) for n in range(10)
    ]
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("MapInArrow _parse") == 1


def test_preserves_article_split_across_differently_named_sections(spark):
    sections = {
        name: generate_text(seed, 30)
        for seed, name in enumerate(["intro", "methods", "results"])
    }
    body = "".join(
        f"<section id={name}><p>{text}</section>" for name, text in sections.items()
    )
    layouts = [
        "<main><h1>T</h1>{}</main><div>outside</div>",
        "<div><h1>T</h1>{}",
        "<h1>T</h1>{}",
    ]
    rows = [
        (n, f"//{n}.example", layout.format(body)) for n, layout in enumerate(layouts)
    ]
    result = extract_main_text(pages(spark, rows))
    assert (
        collect_sorted(result, "text")
        == [("\n\n".join(["T", *sections.values()]),)] * 3
    )


def test_removes_unique_adverts_and_comments_only_when_identified_by_markup(spark):
    title, first, second, advert, comment = (
        generate_text(seed, 20) for seed in range(5)
    )
    html = (
        f"<div class=a>{advert}</div><div class=b><h1>{title}</h1></div>"
        f"<div class=c><p>{first}</div><div class=c><p>{second}</div><div class=d><p>{comment}"
    )
    form_html = "<form><article><h1>T</h1>a</article>b</form>"
    semantic_class_html = html.replace("class=a", "class=advert").replace(
        "class=d", "class=comments"
    )
    main_tag_html = html.replace("<div class=b", "<main><div").replace(
        "<div class=d", "</main><div"
    )
    rows = [
        (n, f"//{n}.example", page)
        for n, page in enumerate([semantic_class_html, main_tag_html, html])
    ]
    result = extract_main_text(pages(spark, [*rows, (3, None, form_html)]))
    text = f"{title}\n\n{first}\n\n{second}"
    expected = [
        (0, text),
        (1, text),
        (2, f"{advert}\n\n{text}\n\n{comment}"),
        (3, "T\n\na"),
    ]
    assert collect_sorted(result, "page_id", "text") == expected


def test_returns_one_row_per_edge_case_page(big_spark):
    long_text = generate_text(1, 100_000)
    duplicate_text = generate_text(2, 40)
    cases = [
        (1, None, None, ""),
        (2, "no address", "", ""),
        (None, None, "<div>" * 20_000 + long_text, long_text),
        *[(3, "http://a.example/x", f"<p>{duplicate_text}", duplicate_text)] * 3,
        (4, "http://a.example/mirror", f"<p>{duplicate_text}", duplicate_text),
    ]
    result = extract_main_text(pages(big_spark, [case[:3] for case in cases]))
    assert collect_sorted(result) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(pages(big_spark, [])).collect() == []
