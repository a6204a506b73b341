"""A small dataset of edge cases and malformed records. All symbols, prices, links and pages are synthetic."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

SYMBOLS = [
    "AAA",
    "aaa",
    "AAA-B",
    "B.EA",
    " PAD ",
    "007",
    "NULL",
    'Q"T,E',
    "A/B=%20",
    "ÉCU",
    "FLAT",
    "_X",
]
HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
LEXICON = [
    ("good", 1.9),
    ("great", 3.1),
    ("bad", -1.9),
    ("awful", -3.0),
    ("meh", 0.293),
    ("faint", 0.1),
    ("plain", 0.0),
    ("schön", 2.0),
    ("top notch", 2.5),
    ("write-off", -1.5),
    (":-)", 1.5),
]
CONTEXT_WORDS = [
    ("very", "boost"),
    ("barely", "dampen"),
    ("not", "negate"),
    ("isn't", "negate"),
    ("never", "negate"),
    ("without", "negate"),
]
STOP_WORDS = [(word,) for word in ("the", "a", "is", "but", "not", "s", "t")]
WORD_TABLES = {
    "lexicon_terms": LEXICON,
    "context_words": CONTEXT_WORDS,
    "stop_words": STOP_WORDS,
}

_END_DATE = date(2024, 4, 19)
_INVALID_BAR_VALUES = [
    (0, 0.0),
    (0, 0.0),
    (1, -1.0),
    (2, math.inf),
    (3, math.nan),
    (3, 0.0),
    (3, -2.0),
    (4, None),
]
_WORDS = [
    *(
        "good",
        "good",
        "GOOD",
        "great",
        "bad",
        "Awful",
        "meh",
        "faint",
        "plain",
        "SCHÖN",
        "電網",
    ),
    *(
        "very",
        "barely",
        "not",
        "isn&#39;t",
        "but",
        "But",
        "the",
        "a",
        "is",
        "plant",
        "fleet",
        "order",
    ),
    *(
        "AAA",
        "$AAA",
        "AAA-B",
        "(B.EA)",
        "-007-",
        "3.5",
        "&amp;lt;",
        "&nbsp;",
        "&copy;",
        "<b>x</b>y",
        "'",
    ),
]
_HTML_TEMPLATES = [
    "<html><title>{title}</title><body><nav>Home good</nav><article>{story}</article></body>",
    "<TITLE lang=en>\n {title}\r\n</TITLE ><BODY class=x><NAV>great</NAV>{story}<footer>bad</footer>",
    "<script>'<article>awful</article>'</script><!-- <script> -->{story}<style>a>b{{}}</style>",
    "<article id=1><nav>kept</nav>{story}</article><article>awful</article><title>{title}<br>two</title>",
    "<body><article>{story}<nav>open <script>open <!-- open > tail < end",
    "<bodyguard><pre>a < b <p>c</p></pre><article-list>{story}</article-list><title>{title}",
    "<title></title><article></article><body>{story}",
    "{story}",
    "GOOD GREAT!!!!!!",
    "good bad! ... . ?",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, with rows in arbitrary order."""
    rng = random.Random(seed)
    price_bars = _generate_price_bars(rng)
    tables = {
        "price_bars": price_bars,
        "price_files": _generate_price_files(rng, price_bars),
        "ticker_entries": _generate_ticker_entries(),
        "news_hits": _generate_news_hits(rng),
        "news_pages": _generate_news_pages(rng),
        "sentiment_rows": _generate_sentiment_rows(rng),
        "sentiment_requests": _generate_sentiment_requests(rng),
    }
    for name in ("price_bars", "news_hits", "news_pages", "sentiment_rows"):
        tables[name] += rng.sample(tables[name], 25)
    return {
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
        **WORD_TABLES,
    }


def _random_recent_date(rng: random.Random) -> date:
    return _END_DATE - timedelta(rng.choice([rng.randrange(45), rng.randrange(400)]))


def _generate_bar_values(
    rng: random.Random, open_price: float, close_price: float
) -> list:
    prices = [
        open_price,
        max(open_price, close_price) + 0.1,
        min(open_price, close_price) - 0.1,
        close_price,
    ]
    volume = rng.randrange(2**33)
    dividends = rng.choice([0.0] * 20 + [0.25])
    return [*prices, volume, dividends, rng.choice([0.0] * 20 + [1.0, 2.0])]


def _generate_price_bars(rng: random.Random) -> list[tuple]:
    date_ranges = {
        symbol: (_END_DATE, rng.randrange(40, 220))
        for symbol in SYMBOLS
        if symbol != "AAA-B"
    }
    date_ranges |= {
        "ONE": (date(2024, 4, 1), 1),
        "TWO": (date(2024, 4, 2), 2),
        "NEW": (_END_DATE, 16),
        "STALE": (date(2024, 2, 1), 50),
        "EARLY": (date(2010, 2, 5), 40),
        "UNLISTED": (_END_DATE, 30),
        "": (_END_DATE, 2),
        None: (_END_DATE, 2),
    }
    rows = []
    for symbol, (end_date, n_days) in date_ranges.items():
        price = rng.uniform(5, 200)
        for day in (
            end_date - timedelta(days_back) for days_back in reversed(range(n_days))
        ):
            if day.isoweekday() > 5 or n_days > 2 and rng.random() < 0.05:
                continue
            for _ in range(rng.choice([1, 1, 1, 1, 2, 4])):
                open_price = round(price, 2)
                price = price * rng.choice([1, rng.uniform(0.96, 1.04)])
                bar_values = _generate_bar_values(rng, open_price, round(price, 2))
                if symbol == "FLAT":
                    bar_values[:4] = [10.1] * 4
                elif n_days > 2 and rng.random() < 0.08:
                    field_index, invalid_value = rng.choice(_INVALID_BAR_VALUES)
                    bar_values[field_index] = invalid_value
                fetched_at = datetime.combine(
                    day, time(22, rng.choice([0, 30]))
                ) + timedelta(rng.randrange(2))
                utc_offset = rng.choice(["-05:00", "+09:00", ""])
                rows.append(
                    (symbol, f"{day} 00:00:00{utc_offset}", *bar_values, fetched_at)
                )
    rows += [("AAA-B", *row[1:]) for row in rows if row[0] == "AAA"]
    for invalid_date in (
        None,
        "",
        "2024-02-30 00:00",
        "2024-3-05 00:00",
        " 2024-03-05",
        "0000-01-01",
        "2024/03/05",
    ):
        rows.append((rng.choice(["AAA", "UNDATED"]), invalid_date, *rows[0][2:]))
    return [(bar_id, *row) for bar_id, row in enumerate(rows)]


def _generate_price_files(rng: random.Random, price_bars: list[tuple]) -> list[tuple]:
    malformed_lines = [
        *(
            HEADER,
            "",
            " ",
            "2024-04-23,1,2,3",
            "2024-04-31,1,1,1,1,1,0,0",
            ",1,1,1,1,1,0,0",
        ),
        *(
            f"2024-04-23,{open_price},1,1,1,1,0,0"
            for open_price in ("", " 1", "1d", "NaN", "1e999", '"1"', "0x1")
        ),
        *(f"2024-04-23,1,1,1,1,{volume},0,0" for volume in ("1.0", "1e3", str(2**63))),
    ]
    files = []
    for symbol in [*SYMBOLS, "TWO", "FRESH"]:
        symbol_bars = [row for row in price_bars if row[1] == symbol]
        lines = [
            ",".join(map(str, row[2:10]))
            for row in rng.sample(symbol_bars, min(len(symbol_bars), 6))
        ]
        lines += [
            "2024-04-22,+1.5e1,16.,.5,-3,7,0,0,ninth",
            '2024-04-22 "x,2,2,2,2,2,0,1',
        ]
        lines += [
            "2024-04-10,0,1,1,1,1,0,0",
            "2009-01-05,3,3,3,3,3,0,0",
            *rng.sample(malformed_lines, 6),
        ]
        text = rng.choice(["\n", "\r\n"]).join([HEADER, *rng.sample(lines, len(lines))])
        files.append((f"{symbol}.csv", datetime(2024, 4, 26), text))
    line = "2024-04-24,9,9,9,9,9,0,0"
    files += [
        ("AAA.csv", datetime(2024, 4, 25), f"{HEADER}\n{line}\n"),
        ("007.csv", datetime(2024, 4, 26), ""),
        (
            "BARE.csv.csv",
            datetime(2024, 4, 26),
            f"{line}\n{line.replace('24,', '25,')}",
        ),
        *(
            (name, datetime(2024, 4, 26), f"{HEADER}\n{line}")
            for name in (".csv", "AAA.CSV", "AAA.txt")
        ),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_ticker_entries() -> list[tuple]:
    listed_symbols = [
        *reversed(SYMBOLS),
        "NOBARS",
        "ONE",
        "TWO",
        "NEW",
        "STALE",
        "EARLY",
        "AAA",
    ]
    entries = [
        *(
            '{"ticker": 5}',
            '{"ticker": null}',
            '{"ticker": ""}',
            '{"Ticker": "UNLISTED"}',
            "",
            "null",
        ),
        *(
            '{"ticker": "UNLISTED"',
            '{"ticker": "UNLISTED"} x',
            "{'ticker': 'UNLISTED'}",
        ),
        *('[{"ticker": "UNLISTED"}]', '{"ticker": ["UNLISTED"]}', '{"ticker": "_X"}'),
        *(
            json.dumps({"former": {"ticker": "UNLISTED"}, "ticker": symbol}, indent=1)
            for symbol in listed_symbols
        ),
    ]
    return [
        (index**5 - 40, str(99 - index), entry) for index, entry in enumerate(entries)
    ]


def _random_sentence(rng: random.Random) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.randrange(1, 9)))


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample from a few whole hours around a DST change and a month end, to cover ties and window boundaries."""
    start = rng.choice([datetime(2024, 3, 3), datetime(2024, 3, 25)])
    hours = rng.choice([0, 1, 2, 168, 169, 170])
    return start + timedelta(hours=hours, microseconds=rng.choice([0, 0, 0, 1]))


def _generate_news_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for link in [
        "",
        *(f"https://news.example/{article_id}" for article_id in range(10, 130)),
    ]:
        for _ in range(rng.choice([1, 1, 2, 3])):
            endings = [". ", "! ", "?! ", "</p><p>", "<BR/>", "\n\t", "... "]
            story = "".join(
                _random_sentence(rng) + rng.choice(endings)
                for _ in range(rng.randrange(12))
            )
            html = rng.choice(_HTML_TEMPLATES).format(
                title=_random_sentence(rng), story=story
            )
            status, html = rng.choice([(200, html)] * 6 + [(404, None), (None, None)])
            rows.append((len(rows), link, _random_timestamp(rng), status, html))
    return rows


def _generate_news_hits(rng: random.Random) -> list[tuple]:
    links = [
        None,
        "",
        *(f"https://news.example/{article_id}" for article_id in range(120)),
    ]
    return [
        (
            hit_id,
            rng.choice([*SYMBOLS, *["AAA"] * 8, "UNLISTED", "NEWSONLY", "", None]),
            rng.choice(links),
            rng.choice(
                [
                    None,
                    date(2024, 4, 2),
                    date(2024, 4, 2),
                    *(_random_recent_date(rng) for _ in range(6)),
                ]
            ),
            rng.choice(["Daily Post", " daily POST ", "Ledger", "", None]),
            rng.choice([None, "", _random_sentence(rng), _random_sentence(rng) + "!"]),
            _random_timestamp(rng),
        )
        for hit_id in range(700)
    ]


def _generate_sentiment_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for symbol in [*SYMBOLS, "FLAGSONLY", "STALE"]:
        for days_back in range(4, 200):
            day = _END_DATE - timedelta(days_back)
            date_strings = [
                str(day),
                f"{day.month}/{day.day}/{day.year}",
                f"{day:%m/%d/%Y}",
            ]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                rows.append(
                    (
                        rng.choice(date_strings),
                        symbol,
                        0 if symbol == "aaa" else rng.choice([0, 0, 1]),
                    )
                )
    invalid_dates = (
        None,
        "",
        "2/30/2024",
        "2024-4-18",
        "2024-04-18 ",
        "2024-04-18T00",
        "4/18/24",
        "18/4/2024",
    )
    rows += [(invalid_date, "AAA", 1) for invalid_date in invalid_dates]
    rows += [
        ("2024-04-18", *fields)
        for fields in (("AAA", 10), ("AAA", None), ("", 1), (None, 1))
    ]
    return [*rows, ("Date", "Ticker", None), (None, None, None)]


def _generate_sentiment_requests(rng: random.Random) -> list[tuple]:
    symbols = [*SYMBOLS, *["AAA"] * 8, "NOWHERE", "", None]
    date_bounds = [
        None,
        date(2024, 4, 2),
        date(2024, 4, 2),
        *(_random_recent_date(rng) for _ in range(12)),
    ]
    return [
        (
            request_id,
            rng.choice(symbols),
            rng.choice(date_bounds),
            rng.choice(date_bounds),
        )
        for request_id in range(150)
    ]
