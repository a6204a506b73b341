"""Layout-independent main text extraction from web pages.

Each page is split into blocks, which are classified by three features: link density, whether they
look like prose (Kohlschütter, Fankhauser and Nejdl, 2010), and whether they repeat across many
different stories, as site templates and network ads do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closecall.functions import html
from closecall.session import materialize

BLOCK_TAGS = (
    f"{html.LINE_BREAK_TAGS}|article|section|main|header|ul|ol|table|tr|td|blockquote"
)
BOILERPLATE_TAGS = "title|nav|footer|aside|button|select|noscript"
MAX_LINK_DENSITY = 0.5
MIN_PROSE_CHARS = 80
MIN_TEMPLATE_STORIES = 3
MIN_TEMPLATE_SHARE = 0.01

_ALL_SITES = "*"
_SITE_NAME_PATTERN = r"([^.]{4,})(?:\.[^.]{2,3})?\.[^.]+\z"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’)]*\z"""


def detect_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``title`` and ``main_text``, with its total and retained block counts."""
    parsed_pages = materialize(_split_into_blocks(pages))
    blocks = parsed_pages.selectExpr(
        "link", "site", "story", "inline(blocks)"
    ).withColumn("block", F.xxhash64("text"))
    templates = materialize(_find_template_blocks(blocks))
    global_templates = templates.filter(F.col("site") == _ALL_SITES).select("block")
    content_blocks = (
        blocks.filter(F.col("link_chars") <= MAX_LINK_DENSITY * F.length("text"))
        .join(global_templates, "block", "left_anti")
        .join(templates, ["site", "block"], "left_anti")
    )
    return (
        parsed_pages.selectExpr("link", "fetch_id", "title", "size(blocks) AS n_blocks")
        .join(_find_story_spans(content_blocks), "link", "left")
        .fillna({"main_text": "", "n_kept": 0})
        .select("link", "fetch_id", "title", "main_text", "n_blocks", "n_kept")
    )


def _split_into_blocks(pages: DataFrame) -> DataFrame:
    """Return each page's site, its non-empty blocks, and a ``story`` hash shared by syndicated copies."""

    def parse_block(block: Column, position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            html.extract_plain_text(block).alias("text"),
            F.length(html.extract_plain_text(html.extract_link_markup(block))).alias(
                "link_chars"
            ),
            block.rlike(r"\A<(?i:h[1-6])[\s>]").alias("is_heading"),
        )

    markup = F.col("markup")
    content = html.replace_elements(
        html.extract_body_markup(markup), BOILERPLATE_TAGS, "<br>"
    )
    raw_blocks = F.split(
        html.reopen_links_after_tags(content, BLOCK_TAGS),
        html.build_tag_lookahead(BLOCK_TAGS),
    )
    headline = "nullif(substring_index(title, ' | ', 1), '')"
    longest_block = "array_max(transform(blocks, block -> struct(length(block.text), block.text))).text"
    return (
        pages.withColumn("markup", html.strip_invisible_markup(F.col("html")))
        .select(
            "link",
            "fetch_id",
            F.lower(F.regexp_extract("link", r"://([^/?#]*)", 1)).alias("site"),
            html.extract_page_title(markup).alias("title"),
            F.filter(
                F.transform(raw_blocks, parse_block), lambda block: block["text"] != ""
            ).alias("blocks"),
        )
        .selectExpr("*", f"xxhash64(coalesce({headline}, {longest_block})) AS story")
    )


def _find_template_blocks(blocks: DataFrame) -> DataFrame:
    """Find blocks that repeat in enough stories, per site or across all sites, to count as template."""
    occurrences = blocks.select(
        F.explode(F.array("site", F.lit(_ALL_SITES))).alias("site"), "story", "block"
    )
    n_stories = F.count_distinct("story")
    # Materialize because _ALL_SITES is a hot key and Spark only splits a skewed join between plain tables.
    site_sizes = materialize(
        occurrences.groupBy("site").agg(n_stories.alias("n_on_site"))
    )
    return (
        occurrences.groupBy("site", "block")
        .agg(n_stories.alias("n_with_block"))
        .filter(F.col("n_with_block") >= MIN_TEMPLATE_STORIES)
        .join(site_sizes, "site")
        .filter(F.col("n_with_block") >= MIN_TEMPLATE_SHARE * F.col("n_on_site"))
        .select("site", "block")
    )


def _find_story_spans(blocks: DataFrame) -> DataFrame:
    """Extract each page's text from its first heading or prose block through its last prose block.

    A short block containing the site name is treated as a credit or notice, even if it is a full sentence.
    """
    text = F.col("text")
    site_name = F.nullif(F.regexp_extract("site", _SITE_NAME_PATTERN, 1), F.lit(""))
    mentions_site = (
        F.replace(F.lower(text), F.lit(" ")).contains(site_name).eqNullSafe(True)
    )
    is_prose = (F.length(text) >= MIN_PROSE_CHARS) | text.rlike(
        _SENTENCE_END_PATTERN
    ) & ~mentions_site
    return (
        blocks.withColumn("is_prose", is_prose & ~F.col("is_heading"))
        .groupBy("link")
        .agg(
            F.expr("sort_array(collect_list(struct(position, text))) AS blocks"),
            F.expr("min(position) FILTER (WHERE is_prose OR is_heading) AS first_at"),
            F.expr("max(position) FILTER (WHERE is_prose) AS last_at"),
        )
        .selectExpr(
            "link",
            "filter(blocks, block -> block.position BETWEEN first_at AND last_at) AS kept",
        )
        .select(
            "link",
            F.array_join("kept.text", "\n").alias("main_text"),
            F.size("kept").alias("n_kept"),
        )
    )
