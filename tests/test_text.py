"""Tests for text extraction, summarization and polarity scoring. All inputs are synthetic and some are malformed."""

import math
import random
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from closecall.operators import articles
from closecall.operators.full_polarity import full_polarity_scores
from closecall.operators.main_text import detect_main_text
from closecall.operators.polarity import polarity_scores
from closecall.plans import articles_sql
from closecall.plans.articles import (
    article_polarity,
    article_summaries,
    blog_post_polarity,
    full_rule_polarity,
    page_text,
)
from closecall.plans.market import MarketData
from tests.awkward import WORD_TABLES
from tests.support import assert_same_rows, run_sql, write_tables

# Maps each text to its hand-calculated valence sum. "good" is 1.9 and "bad" is -1.9.
BASIC_RULE_CASES = {
    "": 0,
    "the plain fleet": 0,
    "good bad": 0,
    "GOOD fleet": 1.9 + 0.733,
    "GOOD FLEET": 1.9,
    "very very. Bad": -1.9 - 2 * 0.293,
    "barely faint": 0.1 - 0.293,
    "never not very good": (1.9 + 0.293) * -0.74,
    "not one two three good": 1.9,
    "good but bad but bad": 1.9 * 0.5 - 2 * 1.9 * 1.5,
    "good!!!": 1.9,
}
FULL_RULE_CASES = {
    "": 0,
    "fleet :-)": 1.5,
    "fleet :-).": 1.5,
    "a (write-off).": -1.5,
    "Top notch, and top plant": 2.5,
    "not top notch": 2.5 * -0.74,
    "the kiss of death": -1.5,
    "a bad ass fleet": 1.5,
    "very good": 1.9 + 0.293,
    "very one good": 1.9 + 0.293 * 0.95,
    "barely one two bad": -1.9 + 0.293 * 0.9,
    "VERY GOOD fleet": 1.9 + 0.733 + 0.293 + 0.733,
    "kind of good": 1.9 - 0.293,
    "couldn’t be good": 1.9 * -0.74,
    "no good": 1.9 * -0.74,
    "never so good": 1.9 * 1.25,
    "without doubt good": 1.9,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "good, but bad": 1.9 * 0.5 - 1.9 * 1.5,
    "good!!!!!!": 1.9 + 4 * 0.292,
    "bad?": -1.9,
    "bad??": -1.9 - 2 * 0.18,
    "bad?????": -1.9 - 0.96,
}
RULE_CASES = {polarity_scores: BASIC_RULE_CASES, full_polarity_scores: FULL_RULE_CASES}


def make_pages_df(spark, pages):
    rows = [
        (link, fetch_id, html) for fetch_id, (link, html) in enumerate(pages.items())
    ]
    return spark.createDataFrame(rows, "link string, fetch_id long, html string")


@pytest.mark.parametrize("score", RULE_CASES)
def test_each_polarity_rule(spark, awkward_dir, score):
    market = MarketData(spark, awkward_dir)
    cases = RULE_CASES[score]
    texts_df = spark.createDataFrame(
        [(text, text) for text in cases], "link string, summary string"
    )
    rows = score(
        texts_df, market.table("lexicon_terms"), market.table("context_words")
    ).collect()
    expected = {
        text: valence / math.sqrt(valence * valence + 15)
        for text, valence in cases.items()
    }
    assert {row.link: row.compound for row in rows} == pytest.approx(expected)
    for row in rows:
        valence = cases[row.link]
        assert row.polarity == (
            "positive" if valence > 0 else "negative" if valence < 0 else "neutral"
        )
        assert row.neg + row.neu + row.pos == pytest.approx(1 if row.link else 0)


def test_full_rules_mostly_agree_with_basic_rules(spark, sample_dir):
    basic, full = (
        {row.link: row.polarity for row in job(spark, sample_dir).collect()}
        for job in (article_polarity, full_rule_polarity)
    )
    assert basic.keys() == full.keys() and len(
        basic.items() & full.items()
    ) >= 0.95 * len(basic)


def test_extracts_text_from_malformed_and_large_pages(spark):
    cases = {
        "<P>one\n two<BR>&amp;lt; <b>th</b>ree&nbsp; &copy;": "one two\n&lt; three &copy;",
        "<script>'<article>x</article>'</script><body><nav>menu</nav>story<footer>legal</footer>": "story",
        "<article></article><p>not the article": "",
        "<body>before<article>unclosed": "beforeunclosed",
        "a &lt;&gt; b <> c": "a <> b c",
        "<article>"
        + "<p>word word.</p>" * 50_000
        + "</article>": "\n".join(["word word."] * 50_000),
        "<script>x<!--y><nav>z<title>w<article>v" * 30_000: "xzwv" * 30_000,
        "a <p " * 200_000: ("a <p " * 200_000).strip(),
    }
    pages_df = make_pages_df(spark, {str(i): html for i, html in enumerate(cases)})
    rows = articles.extract_article(pages_df).orderBy("fetch_id").collect()
    assert [row.body_text == text for row, text in zip(rows, cases.values())] == [
        True
    ] * len(cases)


def test_extracted_text_is_independent_of_page_size(spark):
    cases = {
        "<body>menu<article>story</article<!-- x -->>tail": ("", "story"),
        "<title>T</ti<!-- -->tle><body>b": ("T", "b"),
    }
    for padding in ("", " " * 33_000):
        result_df = articles.extract_article(
            make_pages_df(spark, {html: html + padding for html in cases})
        )
        assert {
            row.link: (row.title, row.body_text) for row in result_df.collect()
        } == cases


def test_extracts_2mb_pages_of_unclosed_tags_within_time_limit(spark):
    tag_names = [
        "script",
        "style",
        "title",
        "article",
        "nav",
        "footer",
        "body",
        "a",
        "p",
        "!--",
    ]
    templates = ["<{0} <b>x", "<{0} </{0} "]
    pages = {
        fragment: fragment * (2**21 // len(fragment))
        for template in templates
        for fragment in map(template.format, tag_names)
    }
    start_time = time.monotonic()
    texts_df = articles.extract_article(make_pages_df(spark, pages))
    text_lengths = {
        row.link: len(row.body_text.replace("\n", "")) for row in texts_df.collect()
    }
    assert time.monotonic() - start_time < 120
    assert text_lengths == {
        fragment: len(page) // len(fragment) if ">" in fragment else len(page) - 1
        for fragment, page in pages.items()
    }


@pytest.mark.parametrize("seed", [0, 1])
def test_page_text_matches_reference_sql_on_fuzzed_html(spark, tmp_path, seed):
    tag_names = [
        "p",
        "BR",
        "b",
        "pre",
        "script",
        "Style",
        "title",
        "article",
        "nav",
        "footer",
        "body",
    ]
    fragments = [
        template.format(tag)
        for tag in tag_names
        for template in ("<{}>", "</{}>", "<{} a='1'/>")
    ]
    fragments += [
        "<!--",
        "-->",
        "<",
        ">",
        "&amp;",
        "&lt;",
        "&nbsp;",
        "lt;",
        " ",
        "\r\n",
        *["word", "é."] * 8,
    ]
    fragments += [
        "<script ",
        "</script ",
        "<nav ",
        "</nav",
        "</article",
        "\x01",
        "m",
        "e",
    ] * seed
    rng = random.Random(seed)
    fuzzed_pages = (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    )
    fetches = [
        (fetch_id, str(fetch_id), datetime(2024, 1, 1), 200, html)
        for fetch_id, html in enumerate(fuzzed_pages)
    ]
    data_dir = write_tables(tmp_path, news_pages=fetches)
    assert_same_rows(
        page_text(spark, data_dir), run_sql(data_dir, articles_sql.PAGE_TEXT)
    )


def test_long_single_sentence_page_is_scored_without_truncation(spark, tmp_path):
    text = "good " * 100_000 + "bad " * 100_001
    data_dir = write_tables(
        tmp_path, news_pages=[(1, "a", datetime(2024, 1, 1), 200, text)], **WORD_TABLES
    )
    market = MarketData(spark, data_dir)
    (scored_row,) = market.scored_articles(market.table("news_pages")).collect()
    assert (len(scored_row.summary), scored_row.polarity) == (len(text) - 1, "negative")


def test_stop_word_join_fallback_matches_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(articles, "MAX_INLINE_STOP_WORDS", 2)
    expected = run_sql(awkward_dir, articles_sql.ARTICLE_SUMMARIES)
    assert_same_rows(article_summaries(spark, awkward_dir), expected)


def test_main_text_drops_unmarked_boilerplate_and_keeps_syndicated_stories(spark):
    page_template = """<title>Story {n} | {site}</title><body><div><a href="/">Read all about plant {n}.</a></div>
        <div>Filed {n}</div><h2>Story {n}</h2><p>Plant {n} opened a <a href="/t">line</a>.</p>
        <div>Buy the best offer now!</div><li>{n} jobs</li><td>Orders rose {n} percent.</td><p>Tags {n}"""
    pages = {
        f"https://a.example/{n}": page_template.format(n=n, site="A") for n in range(4)
    }
    pages |= {
        f"https://copy{site}.example/0": page_template.format(n=0, site=site)
        for site in range(4)
    }
    text_template = (
        "Story {0}\nPlant {0} opened a line.\n{0} jobs\nOrders rose {0} percent."
    )
    rows = detect_main_text(make_pages_df(spark, {**pages, "blank": ""})).collect()
    expected = {link: text_template.format(link[-1]) for link in pages}
    assert {row.link: row.main_text for row in rows} == {**expected, "blank": ""}


def test_main_text_extracts_articles_without_semantic_tags(spark, sample_dir):
    pages_df = articles.get_latest_pages(
        MarketData(spark, sample_dir).table("news_pages")
    )
    reference_df = articles.extract_article(
        pages_df.filter(F.col("html").ilike("%</article>%"))
    )
    non_semantic_df = pages_df.withColumn(
        "html", F.regexp_replace("html", "(?i)(</?)(article|nav|footer)", "$1div")
    )
    rows = reference_df.join(detect_main_text(non_semantic_df), "link").collect()
    expected_texts = [
        "" if row.body_text.startswith("Sign in") else row.body_text for row in rows
    ]
    assert len(rows) > 500
    assert sum(
        row.main_text == text for row, text in zip(rows, expected_texts)
    ) >= 0.99 * len(rows)


def test_main_text_drops_teaser_links_spanning_multiple_blocks(spark):
    teasers = {
        "break": '<p><a href="/1"><b>Next up</b><br>It was a fine year.</a></p>',
        "card": '<A HREF="/2"><h3>Next up</h3><p>It was a fine year.</p><p>Sales rose.</p></A>',
        "unclosed anchor": '<p><a name="middle"></p>',
    }
    page_template = (
        '<p>The plant opened.</p>{}<p>Its first <a href="/t">order</a> came in May.</p>'
    )
    result_df = detect_main_text(
        make_pages_df(
            spark,
            {link: page_template.format(teaser) for link, teaser in teasers.items()},
        )
    )
    expected_text = "The plant opened.\nIts first order came in May."
    assert {row.link: row.main_text for row in result_df.collect()} == dict.fromkeys(
        teasers, expected_text
    )


def test_blog_post_polarity_scores_main_text_with_idiom_table(spark, tmp_path):
    idioms = [
        ("on a roll", 1.4),
        ("on a roll downhill", -1.1),
        ("not half bad", 1.1),
        ("📉", -2.6),
        ("good", -4.0),
    ]
    cases = {
        "<p>We are on a roll.": 1.4,
        "<p>We are on a roll downhill.": -1.1,
        "<p>It was not half bad.": 1.1,
        "<p>Look at it 📉 today.": -2.6,
        "<p>It is good.<p><a href='/2'>Next<br>That one is bad.</a>": 1.9,
        "": 0,
    }
    fetches = [
        (fetch_id, html, datetime(2024, 1, 1), 200, html)
        for fetch_id, html in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, blog_pages=fetches * 2, idiom_terms=idioms, **WORD_TABLES
    )
    rows = blog_post_polarity(spark, data_dir).collect()
    expected = {
        html: valence / math.sqrt(valence * valence + 15)
        for html, valence in cases.items()
    }
    assert len(rows) == len(cases) and {
        row.link: row.compound for row in rows
    } == pytest.approx(expected)
