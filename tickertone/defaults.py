"""Default analysis parameters: date ranges, size thresholds and smoothing windows."""

from datetime import date, timedelta

# Date ranges for prices in the standard reports and for the activity charts.
STUDY_START = date(2015, 6, 1)
STUDY_END = date(2017, 6, 21)
CHART_START = date(2016, 1, 1)
CHART_END = date(2017, 6, 1)

# A collection or symbol is considered large when it exceeds these thresholds.
LARGE_TICKER_MESSAGES = 100
LARGE_USER_MESSAGES = 50
HIGH_WATCHER_THRESHOLD = 20_000

# Minimum gap between messages to flag as unusual, to require mining, and to end a usable history.
UNUSUAL_GAP_THRESHOLD = timedelta(days=2)
MINING_GAP_THRESHOLD = timedelta(days=3)
HISTORY_BREAK_THRESHOLD = timedelta(days=101)

# Sentiment smoothing windows (in days that have counts) and the forward growth horizon (in bars).
SHORT_WINDOW = 3
LONG_WINDOW = 7
GROWTH_BARS = 7

# Candidate smoothing spans and horizons, tuned on observations before the split date.
TUNING_CHOICES = (1, 2, 3, 4, 5, 6, 7)
TUNING_SPLIT_DATE = date(2017, 1, 1)

# Maximum number of feed calls per backfill run.
BACKFILL_CALLS = 2000

# Tables read only by the job that writes them are compacted after this many appends.
COMPACTION_INTERVAL = 32
