"""Explicit schemas for all inputs. Schema inference is never used."""

SENTIMENT = "struct<class: string>"

# One row per ticker and message id. ingest_seq is the ingestion order.
TICKER_MESSAGES = f"""
    ingest_seq bigint, ticker string, id bigint, author string, created_at string,
    sentiment {SENTIMENT}, body string
"""

# One collection per followed author, without a unique key.
USER_MESSAGES = (
    f"author string, id bigint, created_at string, sentiment {SENTIMENT}, body string"
)

# One row per call to the paginated feed. max_id is the request's pagination cursor.
FEED_REPLIES = """
    reply_id bigint, run_id bigint, ticker string, max_id bigint, fetched_at timestamp_ntz,
    payload string
"""

# One element of a payload's messages array.
FEED_MESSAGE = (
    f"id bigint, author string, created_at string, sentiment {SENTIMENT}, body string"
)

# Raw daily price bars. Within a ticker, a higher fetch_id means a newer download.
PRICE_DOWNLOADS = """
    fetch_id bigint, ticker string, bar_date date, open_price double, high_price double,
    low_price double, close_price double, volume bigint, fetched_at timestamp_ntz
"""

# One row per snapshot of a symbol's web page.
SYMBOL_PAGES = """
    snapshot_id bigint, ticker string, url string, fetched_at timestamp_ntz, html string
"""

# The names of all collections. store_kind is "ticker" or "user".
CATALOGUE = "collection_name string, store_kind string"

# Raw lines of manually maintained lists.
LIST_LINES = "list_name string, line_text string"
