"""Batch intervals for each stored feed, and the plans' default timestamps within the recorded data."""

from datetime import UTC, datetime

BATCH_SECONDS = {
    "course_lines": 10,
    "auction_lines": 10,
    "click_messages": 10,
    "txn_messages": 1,
    "profile_messages": 1,
}

JOBS_STARTED = datetime(2024, 1, 31, 18, tzinfo=UTC)
JOBS_STOPPED = datetime(2024, 1, 31, 21, tzinfo=UTC)
JOBS_RESTARTED = datetime(2024, 1, 31, 22, tzinfo=UTC)
FEEDS_ENDED = datetime(2024, 2, 1, tzinfo=UTC)
