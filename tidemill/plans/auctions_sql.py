"""DuckDB reference queries for ``plans.auctions``."""

from tidemill.plans.shared_sql import floor_time, split_text, to_utc

_BIDS_CTE = f"""
lines AS (SELECT {to_utc("arrived_at")} AS arrived_at, line_text, {split_text("line_text", "~")} AS fields FROM auction_lines),
bids AS (
    SELECT arrived_at, {floor_time("arrived_at", 10)} AS batch_start,
           fields[1] AS auction_id, fields[2] AS bid, fields[4] AS bidder, fields[8] AS item
    FROM lines WHERE len(fields) >= 8),
counts AS (
    SELECT batch_start, item, count(*) AS n,
           CAST(sum(count(*)) OVER (PARTITION BY batch_start) AS BIGINT) AS totalitems
    FROM bids GROUP BY batch_start, item)"""

ITEM_COUNTS_BY_BATCH = f"WITH {_BIDS_CTE} SELECT * FROM counts"

ITEM_COUNT_LINES = f"WITH {_BIDS_CTE} SELECT batch_start, '(' || item || ',' || n || ')' AS out_line FROM counts"

VALIDATED_LINES = f"""
WITH {_BIDS_CTE}
SELECT arrived_at, line_text, CAST(len(fields) AS INTEGER) AS field_count, len(fields) >= 8 AS is_valid,
       CASE WHEN is_valid THEN fields[1] END AS auction_id, CASE WHEN is_valid THEN fields[8] END AS item
FROM lines
"""

LEADING_ITEMS = f"""
WITH {_BIDS_CTE}
SELECT batch_start, item, n, n / totalitems AS share FROM counts
QUALIFY n = max(n) OVER (PARTITION BY batch_start)
"""

ITEM_SUMMARY = f"""
WITH {_BIDS_CTE},
peaks AS (
    SELECT item, n AS peak_bids, batch_start AS peak_batch FROM counts
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY n DESC, batch_start) = 1)
SELECT item, count(*) AS bids, count(DISTINCT nullif(auction_id, '')) AS auctions, peak_bids, peak_batch
FROM bids JOIN peaks USING (item) GROUP BY ALL
"""

HIGH_BIDS = f"""
WITH {_BIDS_CTE}
SELECT auction_id, item, bidder, TRY_CAST(bid AS DOUBLE) AS high_bid, arrived_at AS bid_at,
       count(*) OVER (PARTITION BY auction_id) AS bids
FROM bids WHERE auction_id <> '' AND regexp_full_match(bid, '[0-9]+(\\.[0-9]+)?')
QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY high_bid DESC, arrived_at, bidder, item) = 1
"""
