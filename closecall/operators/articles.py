"""Extract article text, keywords and summaries from downloaded pages.

Pages are shuffled once to find the latest per link. All subsequent text processing is row-wise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions import html, text
from closecall.functions.membership import bloom_might_contain
from closecall.operators.keyed import get_latest_per_key, skew_join
from closecall.session import spread

PAGE_VERSION = ["fetched_at", "fetch_id"]
N_KEYWORDS = 10
SUMMARY_SENTENCES = 5
MAX_INLINE_STOP_WORDS = 1000


def downloads(fetches: DataFrame) -> DataFrame:
    """Return the successful fetches, including those with an empty page."""
    return fetches.filter("html IS NOT NULL")


def get_latest_pages(fetches: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Return the latest successful download per link, optionally restricted to ``links``.

    A Bloom filter on ``links`` prefilters pages at scan time, before the shuffle.
    """
    if links is not None:
        fetches = fetches.filter(
            bloom_might_contain(F.col("link"), links.select("link"))
        )
    latest = get_latest_per_key(downloads(fetches), ["link"], PAGE_VERSION)
    if links is not None:
        latest = latest.join(links.select("link").distinct(), "link", "left_semi")
    return spread(latest.select("link", *PAGE_VERSION, "html"), "link")


def extract_article(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``title`` and ``body_text``, which are empty if missing."""
    markup = F.col("markup")
    return (
        pages.withColumn("markup", html.strip_invisible_markup(F.col("html")))
        .withColumns(
            {
                "title": html.extract_page_title(markup),
                "body_text": html.extract_page_body(markup),
            }
        )
        .drop("html", "markup")
    )


def summarize_article(
    articles: DataFrame,
    stop_words: DataFrame,
    n_keywords: int = N_KEYWORDS,
    n_sentences: int = SUMMARY_SENTENCES,
) -> DataFrame:
    """Add ``keywords`` as ranked (term, n) structs, ``n_sentences`` and the ``summary``."""
    articles, is_stop_word = _prepare_stop_word_filter(articles, stop_words)
    top_sentences = text.select_top_sentences(
        "sentences", "keywords.term", "title_terms", n_sentences
    )
    return (
        articles.withColumns(
            {
                "body_terms": text.extract_terms(F.col("body_text")),
                "title_terms": text.extract_terms(F.col("title")),
                "sentences": text.sentences(F.col("body_text")),
            }
        )
        .withColumns(
            {
                "body_terms": F.expr(
                    f"sort_array(filter(body_terms, term -> NOT {is_stop_word}))"
                ),
                "title_terms": F.expr(
                    f"array_distinct(filter(title_terms, term -> NOT {is_stop_word}))"
                ),
            }
        )
        .withColumn("keywords", text.get_top_terms("body_terms", n_keywords))
        .withColumns(
            {
                "n_sentences": F.expr("bigint(size(sentences))"),
                "summary": F.array_join(top_sentences, "\n"),
            }
        )
        .drop("stop_words", "body_terms", "title_terms", "sentences")
    )


def build_article_table(stories: DataFrame, articles: DataFrame) -> DataFrame:
    """Left-join article text to each story by link, using empty strings for unmatched stories."""
    texts = articles.selectExpr(
        "link",
        "title",
        "body_text",
        "summary",
        "array_join(keywords.term, ',') AS keywords",
    )
    text_columns = texts.columns[1:]
    return (
        skew_join(stories, texts, "link", "left")
        .selectExpr(
            "symbol",
            "link",
            "published",
            "media",
            "title IS NOT NULL AS fetched",
            *text_columns,
        )
        .fillna("", text_columns)
    )


def _prepare_stop_word_filter(
    articles: DataFrame, stop_words: DataFrame
) -> tuple[DataFrame, str]:
    """Return the articles and a SQL predicate over them that checks if ``term`` is a stop word.

    A short list is inlined in the predicate. A long list is joined instead, adding an array of the
    stop words found in each article.
    """
    words = [
        row.word for row in stop_words.select("word").take(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(words) <= MAX_INLINE_STOP_WORDS:
        inline_terms = ["", *filter(str.isalpha, words)]
        return articles, "term IN ('" + "', '".join(inline_terms) + "')"
    vocabulary = F.array_distinct(
        text.extract_terms(F.concat_ws(" ", "title", "body_text"))
    )
    stop_words_by_link = (
        articles.select("link", F.explode(vocabulary).alias("word"))
        .join(stop_words, "word", "left_semi")
        .groupBy("link")
        .agg(F.collect_list("word").alias("stop_words"))
    )
    return (
        articles.join(stop_words_by_link, "link", "left"),
        "coalesce(array_contains(stop_words, term), false)",
    )
