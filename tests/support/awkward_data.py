"""Small synthetic tables that cover edge cases while respecting their key constraints.

Includes a hot ticker and author, minimum and maximum ids, timestamps that are tied, out of order
or in a daylight-saving gap, deliberately malformed texts and payloads, and flat or missing prices.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support.rows import (
    DAY,
    HOUR,
    SECOND,
    make_bar,
    make_daily_bars,
    element,
    make_message,
    make_page_snapshot,
    make_reply,
    make_daily_messages,
)

TICKERS = ["zqvu", "brk.b", "0007", "a/b=c", "é", "flat", "Upper", ""]

_AUTHORS = ["QuorvelWire"] * 10 + [None, "", " ann", "Émile", "émile"]
_AUTHORS += [f"user{i}" for i in range(25)]
_SENTIMENT_TAGS = (
    ["bullish"] * 5
    + ["bearish"] * 4
    + ["BULLISH", "Bearish", "neutral", " bullish", "", None]
)
_BODIES = [
    None,
    "",
    'a "quoted",\nline',
    "$ZQVU, $zqvu and $BRK.B. up 🚀",
    "US$flat $5 $0007-",
]
_UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "Tue, 30 Feb 2016 10:00:00 -0000",
    "Mon, 07 Mar 2016 10:00:00 +0000",
]
_TIME_GAPS = [
    SECOND * 0,
    SECOND,
    HOUR / 2,
    HOUR / 2 + SECOND,
    4 * HOUR,
    8 * HOUR,
    DAY,
    -HOUR,
] * 5
_TIME_GAPS += [2 * DAY - SECOND, 2 * DAY, 3 * DAY - SECOND, 3 * DAY, -2 * DAY]
_INVALID_PRICES = [None, math.nan, math.inf, 0.0, -3.0]
_BAD_PAYLOADS = [
    None,
    "",
    "<html>",
    '{"errors": []}',
    '{"messages": null}',
    '{"messages": [{"id":',
]

_START_TIME = datetime(2017, 1, 20, 12)
_DST_GAP_TIME = datetime(2017, 3, 12, 2, 30)
_ID_STEP = 3_000_000


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(5)
    ticker_messages = _generate_messages(rng)
    return {
        "ticker_messages": ticker_messages
        + _generate_long_history_messages(first_seq=len(ticker_messages)),
        "user_messages": _generate_user_messages(rng, ticker_messages),
        "feed_replies": _generate_replies(rng),
        "price_bars": _downloads(rng)
        + make_daily_bars("Veteran", [9, 12, math.nan, 10, 10] * 16, 240),
        "symbol_pages": _generate_pages(rng),
        "store_collections": [
            *((name, "ticker") for name in [*TICKERS[:-3], "flat", "vacant"]),
            *((name, "user") for name in ["quorvelwire", "silent", "zqvu"]),
        ],
        "list_lines": [
            (list_name, line)
            for list_name in ("export", "chart", "scrape", "users")
            for line in [
                "ZQVU\r",
                "zqvu",
                "\t0007 ",
                "",
                " \r",
                "A/B=C",
                "É",
                "vacant",
                "no\rne",
            ]
            + ["QuorvelWire", "silent"]
        ],
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for ticker in TICKERS:
        time = _START_TIME
        for step in sorted(
            rng.sample(range(-300, 900), 700 if ticker == "zqvu" else 150)
        ):
            time += rng.choice(_TIME_GAPS)
            created_at = (
                rng.choice(_UNPARSEABLE_TIMESTAMPS) if rng.random() < 0.03 else time
            )
            body = rng.choice(_BODIES)
            rows.append(
                make_message(
                    ticker,
                    step * _ID_STEP,
                    rng.choice(_SENTIMENT_TAGS),
                    created_at,
                    rng.choice(_AUTHORS),
                    body,
                )
            )
    rows += [
        make_message("zqvu", step, time=datetime(2017, 4, 1, 9, step))
        for step in range(1, 40)
    ]
    rows += [
        make_message("zqvu", 2**63 - 1, time=datetime(2017, 7, 9)),
        make_message("zqvu", -(2**63), time=_DST_GAP_TIME),
        make_message("single", 0),
        make_message("unreadable", 0, time=None),
        make_message("0007", -(10**12), time=datetime(2007, 1, 1)),
    ]
    rng.shuffle(rows)
    return [{**row, "ingest_seq": seq} for seq, row in enumerate(rows)]


def _generate_long_history_messages(first_seq: int) -> list[dict]:
    """Generate messages across a year boundary, in a repeating pattern so that spans tie."""
    messages = make_daily_messages(
        "veteran", dict(enumerate(["+", "-", "++"] * 27, start=240))
    )
    return [{**row, "ingest_seq": first_seq + row["id"]} for row in messages]


def _generate_user_messages(
    rng: random.Random, ticker_messages: list[dict]
) -> list[dict]:
    rows = []
    for source in rng.sample(ticker_messages, 120):
        row = {
            **source,
            "author": rng.choice(["quorvelwire"] * 3 + ["QuorvelWire", "émile", ""]),
        }
        overrides = rng.choice([{}, {}, {"id": None}, {"id": 77}, {"sentiment": None}])
        rows += [row, {**row, **overrides}][: rng.randint(1, 2)]
    return rows


def _generate_replies(rng: random.Random) -> list[dict]:
    def generate_element() -> dict | None:
        step = rng.randrange(-300, 0, 3)
        time = rng.choice(
            [_START_TIME + step * HOUR * 9, _START_TIME - step * HOUR * 9, None]
        )
        well_formed = element(
            step * _ID_STEP, rng.choice(_SENTIMENT_TAGS), time, body=str(rng.random())
        )
        malformed = [None, {**well_formed, "id": None}, {"id": step, "sentiment": {}}]
        return rng.choice([well_formed] * 8 + malformed)

    rows = []
    for reply_id in range(-200_000, 200_000, 5_000):
        elements = [generate_element() for _ in range(rng.randint(0, 6))]
        row = make_reply(
            reply_id,
            rng.choice(["ZQVU", "zqvu", "0007", "É", "brand-new"]),
            rng.choice(_BAD_PAYLOADS) if rng.random() < 0.15 else elements,
            run_id=rng.randint(1, 3),
            max_id=rng.choice([None, -150 * _ID_STEP, 0]),
            fetched_at=_DST_GAP_TIME + timedelta(minutes=rng.uniform(-90, 90)),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _downloads(rng: random.Random) -> list[dict]:
    days = [date(2017, 1, 2) + DAY * offset for offset in range(190)]
    rows = []
    for ticker in [*TICKERS, "unstored"]:
        halt_start = rng.choice(days)
        trading_days = [
            day
            for day in days
            if day.weekday() < 5 and not halt_start <= day < halt_start + 9 * DAY
        ]
        for fetch_id, fetched_at, fraction in [
            (1, _START_TIME, 0.95),
            (2, datetime(2017, 7, 12), 0.2),
        ]:
            for day in rng.sample(trading_days, int(fraction * len(trading_days))):
                prices = [
                    10.0 if ticker == "flat" else rng.uniform(9, 11) for _ in range(2)
                ]
                row = make_bar(
                    rng.choice([ticker, ticker.upper()]),
                    day,
                    *prices,
                    fetch_id=fetch_id,
                    fetched_at=fetched_at,
                    volume=rng.choice([None, -1, 0, 5, 5, 9, 700, 701]),
                )
                if rng.random() < 0.08:
                    row[rng.choice(["open_price", "close_price", "low_price"])] = (
                        rng.choice(_INVALID_PRICES)
                    )
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_pages(rng: random.Random) -> list[dict]:
    rows = []
    for snapshot_id in range(120):
        row = make_page_snapshot(
            snapshot_id,
            rng.choice([str.upper, str.lower])(rng.choice([*TICKERS, "unstored"])),
            watchers=rng.choice(
                ["20,000", "20,001", "20,001", "1,234,567", "n/a", "21.5k"]
            ),
            stream=rng.choice(["", "12", "0345", "9"]),
            fetched_at=_START_TIME + rng.randint(0, 6) * 12 * HOUR,
        )
        html = row["html"]
        variants = [
            html,
            html.replace('"', "'"),
            html.replace("\n", "\r\n"),
            f"<!--{html}-->",
        ]
        rows.append({**row, "html": rng.choices([*variants, None], [4, 2, 2, 1, 1])[0]})
    latest_fetched_at = _START_TIME + 9 * DAY
    return [
        *rows,
        make_page_snapshot(-1, "ZQVU", "20,001", fetched_at=latest_fetched_at),
        make_page_snapshot(-2, "flat", "20,000", fetched_at=latest_fetched_at),
    ]
