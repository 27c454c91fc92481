"""Fixed reporting dates for the standard analyses. No query depends on the system clock."""

from datetime import date

AS_OF = date(2024, 7, 1)
LAST_DAY = date(2024, 6, 30)
LAST_MONTH = date(2024, 6, 1)
LAST_QUARTER = date(2024, 4, 1)
# Start dates of the feed and messenger logs, and of the tracker log.
FEED_START = date(2024, 5, 1)
TRACKER_START = date(2024, 1, 1)
