"""Default keyword and date ranges for the queries."""

KEYWORD = "climate"

# Start date of the API feeds.
START = "2021-07-01"

# The end of the last full year in the store, and the store's last harvest date.
YEAR_END = "2023-12-31"
STORE_END = "2024-06-30"

# End date of the backfill, and date range of the daily feed.
BACKFILL_END = "2024-08-31"
DAILY_START = "2024-06-01"
DAILY_END = "2024-09-30"
