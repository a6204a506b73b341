"""Regex-based text extraction from raw HTML that never fails on malformed pages.

A tag runs from ``<`` to the next ``>`` and its name is case-insensitive. An element ends at the next
closing tag with the same name; an unclosed opening tag is treated as a standalone tag. No pattern
repeats a group, which avoids stack overflows, and failed searches are never retried, so matching
takes linear time on every page.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that produce a line break, and the entities decoded in addition to the non-breaking space.
# The ampersand comes last to avoid double decoding.
LINE_BREAK_TAGS = "p|div|br|li|h[1-6]"
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}

_TAG_NAME_END = r"(?=[\s/>])"
_REST_OF_TAG = rf"{_TAG_NAME_END}[^>]*+>"
_IRREGULAR_WHITESPACE = (
    r"\s(?:\s++|(?<! ))"  # Any run of whitespace other than a single space.
)

# A sentinel that masks an opening tag, and the temporary escape sequence for the sentinel's first character.
_MARK, _ESCAPED = "\x01m", "\x01e"


def build_tag_lookahead(tag_names: str) -> str:
    """Build a regex lookahead for a well-formed tag with one of the ``|``-separated names."""
    return rf"(?=</?(?i:{tag_names}){_TAG_NAME_END}[^<>]*+>)"


def replace_elements(
    markup: Column, tag_names: str, replacement: str = "", comments: bool = False
) -> Column:
    """Replace elements with one of the ``|``-separated names, and optionally comments, left to right.

    Each opening tag after the last matching closing tag would trigger a scan to the end of the page.
    These tags are masked first and restored afterwards, so masking never changes the result.
    """
    element_pattern = rf"(?is)<({tag_names}){_REST_OF_TAG}.*?</\1{_REST_OF_TAG}"
    unclosed_patterns = [
        rf"(?is)\A.*>(?=[^>]*?</{tag_name}{_TAG_NAME_END})(?=[^>]*+>)|<(?={tag_name}{_TAG_NAME_END})"
        for tag_name in tag_names.split("|")
    ]
    if comments:
        element_pattern += "|<!--.*?-->"
        unclosed_patterns.append(r"(?s)\A.*-->|<(?=!--)")
    markup = F.replace(markup, F.lit(_MARK[0]), F.lit(_ESCAPED))
    for pattern in unclosed_patterns:
        markup = F.regexp_replace(markup, pattern, f"$0{_MARK}")
    markup = F.replace(
        F.regexp_replace(markup, element_pattern, replacement), F.lit(_MARK)
    )
    return F.replace(markup, F.lit(_ESCAPED), F.lit(_MARK[0]))


def extract_link_markup(markup: Column) -> Column:
    """Concatenate the markup of all links. An unclosed link extends to the end of the input."""
    link_pattern = rf"(?is)<a{_TAG_NAME_END}.*?(?:</a{_TAG_NAME_END}[^>]*+>?|\z)"
    return F.array_join(F.regexp_extract_all(markup, F.lit(link_pattern), 0), "")


def reopen_links_after_tags(markup: Column, tag_names: str) -> Column:
    """Within each closed link, insert ``<a>`` after every tag with one of the ``|``-separated names.

    If the markup is later split on those tags, each fragment is still recognised as a link.
    """

    def reopen_link(fragment: Column) -> Column:
        is_link = fragment.rlike(rf"(?is)\A<a{_TAG_NAME_END}.*</a>\z")
        tag_pattern = rf"</?(?i:{tag_names}){_TAG_NAME_END}[^<>]*+>"
        return F.when(
            is_link, F.regexp_replace(fragment, tag_pattern, "$0<a>")
        ).otherwise(fragment)

    return F.array_join(
        F.transform(
            F.split(markup, rf"(?i)(?=<a{_TAG_NAME_END})|(?<=</a>)"), reopen_link
        ),
        "",
    )


def strip_invisible_markup(html: Column) -> Column:
    """Remove comments, scripts and styles, which may themselves contain tags."""
    return replace_elements(html, "script|style", comments=True)


def extract_page_title(markup: Column) -> Column:
    """Return the text of the first title element, or an empty string if there is none."""
    return extract_plain_text(
        F.coalesce(_extract_first_element(markup, "title"), F.lit(""))
    )


def extract_page_body(markup: Column) -> Column:
    """Return the text of the first article element, falling back to the body without nav and footer elements."""
    fallback = replace_elements(extract_body_markup(markup), "nav|footer")
    return extract_plain_text(
        F.coalesce(_extract_first_element(markup, "article"), fallback)
    )


def extract_body_markup(markup: Column) -> Column:
    """Return the markup after the opening body tag, or the whole input if there is none."""
    return F.regexp_replace(markup, _build_first_open_tag_pattern("body"), "")


def extract_plain_text(markup: Column) -> Column:
    """Strip tags, normalise whitespace and decode entities, joining the non-empty lines with newlines."""
    # "<>" cannot occur in the text once the other tags are removed, so it is a safe line break placeholder.
    line_break_pattern = rf"(<)/?(?i:{LINE_BREAK_TAGS})(?=[\s/>])[^>]*+(>)"
    text = F.regexp_replace(
        markup, f"{line_break_pattern}|<[^>]*+>|(<[^>]*+)", "$1$2$3"
    )
    text = F.regexp_replace(
        F.replace(text, F.lit("&nbsp;"), F.lit(" ")), _IRREGULAR_WHITESPACE, " "
    )
    lines = F.array_remove(
        F.transform(F.split(text, "<>"), lambda line: F.trim(line)), ""
    )
    text = F.array_join(lines, "\n")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _build_first_open_tag_pattern(tag_name: str) -> str:
    """Build a regex that tries only the first opening tag: if it is unclosed, so are all later ones."""
    return rf"(?is)\A(?>.*?<{tag_name}{_TAG_NAME_END})[^>]*+>"


def _extract_first_element(markup: Column, tag_name: str) -> Column:
    """Return the content of the first ``tag_name`` element, or null if there is none."""
    pattern = rf"{_build_first_open_tag_pattern(tag_name)}(?>(.*?)</{tag_name}{_TAG_NAME_END})[^>]*+>"
    return F.get(F.regexp_extract_all(markup, F.lit(pattern), 1), 0)
