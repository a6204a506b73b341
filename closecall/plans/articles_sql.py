"""DuckDB SQL for the results of the article jobs."""

from closecall.plans.market_sql import STORIES, UNIVERSE

_TAG_END = r"(?:[\s/][^>]*)?>"


def _element_pattern(tag: str) -> str:
    return f"<{tag}{_TAG_END}(.*?)</{tag}{_TAG_END}"


def _markup_to_lines_sql(markup_col: str) -> str:
    """Build SQL that converts HTML to plain text, replacing line-breaking tags with newlines."""
    text_expr = rf"""array_to_string(
        [CASE WHEN regexp_full_match(piece, '(?i)</?(p|div|br|li|h[1-6]){_TAG_END}') THEN chr(10)
              WHEN piece LIKE '<%>' THEN ''
              ELSE regexp_replace(piece, '[\s\v]', ' ', 'g') END
         FOR piece IN regexp_extract_all({markup_col}, '<[^>]*>|[^<]+|<')], '')"""
    entities = {"lt": "<", "gt": ">", "quot": '"', "#39": "''", "nbsp": " ", "amp": "&"}
    for entity, character in entities.items():
        text_expr = f"replace({text_expr}, '&{entity};', '{character}')"
    return f"""coalesce(array_to_string(
        [trim(regexp_replace(line, ' +', ' ', 'g'), ' ')
         FOR line IN string_split({text_expr}, chr(10)) IF trim(line, ' ') <> ''], chr(10)), '')"""


def _terms_sql(text_col: str) -> str:
    return rf"regexp_extract_all(lower({text_col}), '\pL+')"


def _page_text_sql(fetches_relation: str) -> str:
    article_pattern = f"'(?is){_element_pattern('article')}'"
    return f"""
    WITH visible AS (
        SELECT link, fetch_id,
               regexp_replace(html, '(?is)<!--.*?-->|{_element_pattern("script")}|{_element_pattern("style")}', '', 'g')
                   AS markup
        FROM {fetches_relation}
        WHERE html IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, fetch_id DESC) = 1),
    parts AS (
        SELECT link, fetch_id, regexp_extract(markup, '(?is){_element_pattern("title")}', 1) AS head,
               if(regexp_matches(markup, {article_pattern}), regexp_extract(markup, {article_pattern}, 1),
                  regexp_replace(regexp_replace(markup, '(?is)^.*?<body{_TAG_END}', ''),
                                 '(?is){_element_pattern("nav")}|{_element_pattern("footer")}', '', 'g')) AS story
        FROM visible)
    SELECT link, fetch_id, {_markup_to_lines_sql("head")} AS title, {_markup_to_lines_sql("story")} AS body_text FROM parts"""


def _keywords_sql(texts_query: str) -> str:
    return f"""
    SELECT link, (row_number() OVER (PARTITION BY link ORDER BY count(*) DESC, term))::INT AS term_rank,
           term, count(*) AS n
    FROM (SELECT link, unnest({_terms_sql("body_text")}) AS term FROM ({texts_query}))
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY link, term
    QUALIFY term_rank <= 10"""


def _summaries_sql(texts_query: str) -> str:
    return rf"""
    WITH texts AS MATERIALIZED ({texts_query}),
    sentences AS (
        SELECT link, unnest(found) AS sentence, generate_subscripts(found, 1) AS place
        FROM (SELECT link, [trim(s, ' ') FOR s IN regexp_extract_all(body_text, '[^.!?\n]+[.!?]*')
                            IF trim(s, ' ') <> ''] AS found FROM texts)),
    cues AS (
        SELECT link, term FROM ({_keywords_sql("FROM texts")})
        UNION ALL
        SELECT DISTINCT link, term FROM (SELECT link, unnest({_terms_sql("title")}) AS term FROM texts)
        WHERE term NOT IN (SELECT word FROM stop_words)),
    points AS (
        SELECT link, place, count(*) AS n
        FROM (SELECT DISTINCT link, place, unnest({_terms_sql("sentence")}) AS term FROM sentences)
        JOIN cues USING (link, term)
        GROUP BY link, place),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY link ORDER BY n DESC NULLS LAST, place) AS choice
        FROM sentences LEFT JOIN points USING (link, place))
    SELECT link, count(place) AS n_sentences,
           coalesce(string_agg(sentence, chr(10) ORDER BY place) FILTER (choice <= 5), '') AS summary
    FROM texts LEFT JOIN ranked USING (link)
    GROUP BY link"""


def _polarity_sql(texts_query: str, text_col: str = "summary") -> str:
    return rf"""
    WITH tokenized AS MATERIALIZED (
        SELECT link, regexp_extract_all({text_col}, '[\pL'']+') AS tokens,
               least(length({text_col}) - length(replace({text_col}, '!', '')), 4) * 0.292::DOUBLE AS bangs
        FROM ({texts_query})),
    words AS (
        SELECT link, place, lower(token) AS lowered, coalesce(valence, 0) AS valence, effect,
               token = upper(token) AND token <> lower(token) AS capitals
        FROM (SELECT link, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
              FROM tokenized)
        LEFT JOIN lexicon_terms ON term = lower(token)
        LEFT JOIN context_words ON word = lower(token)),
    rated AS (
        SELECT link,
               (valence
                + sign(valence) * if(capitals AND NOT bool_and(capitals) OVER whole, 0.733::DOUBLE, 0)
                + sign(valence) * 0.293::DOUBLE * (count(*) FILTER (effect = 'boost') OVER three
                                                   - count(*) FILTER (effect = 'dampen') OVER three))
               * if(count(*) FILTER (effect = 'negate') OVER three > 0, -0.74::DOUBLE, 1)
               * CASE sign(place - min(place) FILTER (lowered = 'but') OVER whole)
                      WHEN -1 THEN 0.5 WHEN 1 THEN 1.5 ELSE 1 END AS v
        FROM words
        WINDOW whole AS (PARTITION BY link),
               three AS (PARTITION BY link ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
    sums AS (
        SELECT link, bangs, round(sum(if(v > 0, v + 1, 0)), 6) AS p, round(sum(if(v < 0, 1 - v, 0)), 6) AS n,
               round(coalesce(sum(v), 0), 6) AS s, count(*) FILTER (v = 0) AS z
        FROM tokenized LEFT JOIN rated USING (link)
        GROUP BY link, bangs)
    SELECT link,
           coalesce((n + if(n > p, bangs, 0)) / total, 0) AS neg,
           coalesce(z / total, 0) AS neu,
           coalesce((p + if(p > n, bangs, 0)) / total, 0) AS pos,
           s / sqrt(s * s + 15) AS compound,
           CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END AS polarity
    FROM (SELECT *, nullif(p + n + z + if(p <> n, bangs, 0), 0) AS total FROM sums)"""


PAGE_TEXT = _page_text_sql("news_pages")

ARTICLE_KEYWORDS = _keywords_sql(PAGE_TEXT)

ARTICLE_SUMMARIES = _summaries_sql(PAGE_TEXT)

ARTICLE_POLARITY = _polarity_sql(ARTICLE_SUMMARIES)

ARTICLE_RECORDS = f"""
SELECT symbol, link, published, media, fetch_id IS NOT NULL AS fetched,
       coalesce(title, '') AS title, coalesce(body_text, '') AS body_text,
       coalesce(summary, '') AS summary, coalesce(keywords, '') AS keywords
FROM ({STORIES})
LEFT JOIN ({PAGE_TEXT}) USING (link)
LEFT JOIN ({ARTICLE_SUMMARIES}) USING (link)
LEFT JOIN (SELECT link, string_agg(term, ',' ORDER BY term_rank) AS keywords
           FROM ({ARTICLE_KEYWORDS}) GROUP BY link) USING (link)"""

_INITIAL_PAGE_TEXT = _page_text_sql("(FROM news_pages WHERE fetched_at < '2024-04-01')")

ARTICLE_STORE_REFRESH = f"""
SELECT link, page.fetch_id, scored.polarity, scored.compound, old_scored.polarity AS old_polarity,
       CASE WHEN old_page.fetch_id IS NULL THEN 'inserted'
            WHEN old_page.fetch_id = page.fetch_id THEN 'kept'
            ELSE 'updated' END AS action
FROM ({PAGE_TEXT}) page
JOIN ({ARTICLE_POLARITY}) scored USING (link)
LEFT JOIN ({_INITIAL_PAGE_TEXT}) old_page USING (link)
LEFT JOIN ({_polarity_sql(_summaries_sql(_INITIAL_PAGE_TEXT))}) old_scored USING (link)"""

NEWS_SEARCH = f"""
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY published DESC, link))::INT AS hit_rank,
       link, published, headline, count(*) OVER (PARTITION BY request_id) AS n_matches
FROM sentiment_requests JOIN ({STORIES}) USING (symbol)
WHERE published BETWEEN start_date AND end_date
QUALIFY hit_rank <= 10"""

SYMBOL_MENTIONS = rf"""
WITH mentions AS (
    SELECT link, part, trim(unnest(regexp_extract_all(content, '[\pL0-9.-]+')), '.-') AS symbol
    FROM (UNPIVOT ({PAGE_TEXT}) ON title, body_text INTO NAME part VALUE content))
SELECT link, symbol, count(*) FILTER (part = 'title') AS n_title,
       count(*) FILTER (part = 'body_text') AS n_body, count(found) > 0 AS in_hits
FROM mentions
JOIN ({UNIVERSE}) USING (symbol)
LEFT JOIN (SELECT DISTINCT link, symbol, true AS found FROM news_hits) USING (link, symbol)
GROUP BY link, symbol"""

SUMMARY_TOP_TERMS = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, term))::INT AS term_rank,
       term, count(*) AS n, count(DISTINCT link) AS n_stories
FROM (SELECT symbol, link, unnest({_terms_sql("summary")}) AS term
      FROM ({STORIES}) JOIN ({ARTICLE_SUMMARIES}) USING (link))
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY symbol, term
QUALIFY term_rank <= 50"""

CORPUS_TERM_COUNTS = f"""
SELECT term, count(*) AS n
FROM (SELECT unnest({_terms_sql("body_text")}) AS term FROM ({PAGE_TEXT}))
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY term"""

_HEADLINES = """
SELECT link, first(headline ORDER BY hit_id) AS headline
FROM news_hits WHERE headline IS NOT NULL GROUP BY link"""

HEADLINE_POLARITY_AGREEMENT = f"""
WITH grid AS (
    SELECT *, unnest(['positive', 'neutral', 'negative']) AS headline_polarity
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS summary_polarity)),
pairs AS (
    SELECT link, summaries.polarity AS summary_polarity, headlines.polarity AS headline_polarity
    FROM ({ARTICLE_POLARITY}) summaries
    JOIN ({_polarity_sql(_HEADLINES, "headline")}) headlines USING (link))
SELECT summary_polarity, headline_polarity, count(link) AS n_links,
       count(link) / nullif(sum(count(link)) OVER (PARTITION BY summary_polarity), 0) AS share
FROM grid LEFT JOIN pairs USING (summary_polarity, headline_polarity)
GROUP BY summary_polarity, headline_polarity"""

FETCH_BACKLOG = f"""
SELECT link, n_symbols, published, count(DISTINCT fetch_id) AS n_attempts,
       last(http_status ORDER BY fetched_at, fetch_id) AS last_status
FROM (SELECT link, count(*) AS n_symbols, min(published) AS published FROM ({STORIES}) GROUP BY link)
LEFT JOIN news_pages USING (link)
GROUP BY link, n_symbols, published
HAVING count(html) = 0"""
