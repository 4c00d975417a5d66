"""DuckDB reference queries for ``plans.clicks``."""

from tidemill.plans.shared_sql import (
    COMMITTED_OFFSETS_CTE,
    floor_time,
    split_text,
    to_utc,
    words,
)

_TOKENS = split_text("msg_value", " ")

TOKEN_COUNTS_BY_BATCH = f"""
SELECT batch_start, token, count(*) AS n
FROM (SELECT {floor_time("arrived_at", 10)} AS batch_start, unnest({_TOKENS}) AS token FROM click_messages)
GROUP BY ALL
"""

RUNNING_TOKEN_COUNTS = f"""
SELECT *, CAST(sum(n) OVER (PARTITION BY token ORDER BY batch_start) AS BIGINT) AS running_n
FROM ({TOKEN_COUNTS_BY_BATCH})
"""

SLIDING_TOKEN_COUNTS = f"""
WITH placed AS (SELECT *, unnest([0, 10, 20, 30, 40, 50]) AS back FROM click_messages)
SELECT window_start, token, count(*) AS n
FROM (SELECT {floor_time("arrived_at", 10)} - to_seconds(back) AS window_start, unnest({_TOKENS}) AS token
      FROM placed)
GROUP BY ALL
"""

TRENDING_WORDS = f"""
WITH counts AS (
    SELECT window_start, token, count(*) AS n
    FROM (SELECT {floor_time("arrived_at", 600)} AS window_start, unnest({words("msg_value")}) AS token
          FROM click_messages)
    GROUP BY ALL),
compared AS (
    SELECT later.*, coalesce(earlier.n, 0) AS previous_n
    FROM counts later LEFT JOIN counts earlier
      ON earlier.token = later.token AND earlier.window_start + INTERVAL 10 MINUTE = later.window_start)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n - previous_n DESC, token) AS INTEGER) AS place,
       token, n, previous_n
FROM compared WHERE n > previous_n QUALIFY place <= 10
"""

SESSIONS = f"""
WITH clicks AS (
    SELECT msg_key AS visitor, {to_utc("arrived_at")} AS clicked_at FROM click_messages WHERE msg_key IS NOT NULL),
marked AS (
    SELECT *, clicked_at > lag(clicked_at) OVER (PARTITION BY visitor ORDER BY clicked_at)
                           + INTERVAL 30 MINUTE AS starts
    FROM clicks),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY visitor ORDER BY clicked_at) AS session_no FROM marked)
SELECT visitor, min(clicked_at) AS session_start, max(clicked_at) AS last_click, count(*) AS messages
FROM numbered GROUP BY visitor, session_no
"""

PURCHASE_FUNNEL = f"""
WITH actions AS (
    SELECT visitor, session_start, {to_utc("arrived_at")} AS clicked_at, {words("msg_value")}[1] AS action
    FROM click_messages JOIN ({SESSIONS})
      ON visitor = msg_key AND {to_utc("arrived_at")} BETWEEN session_start AND last_click),
viewed AS (
    SELECT *, min(clicked_at) FILTER (action = 'view') OVER (PARTITION BY visitor, session_start) AS viewed_at
    FROM actions),
visits AS (
    SELECT session_start, viewed_at, min(clicked_at) FILTER (action = 'cart' AND clicked_at > viewed_at) AS carted_at,
           max(clicked_at) FILTER (action = 'buy') AS bought_at
    FROM viewed GROUP BY visitor, session_start, viewed_at)
SELECT {floor_time("session_start", 3600)} AS hour_start, count(*) AS sessions, count(viewed_at) AS viewed,
       count(carted_at) AS carted, count(*) FILTER (bought_at > carted_at) AS bought
FROM visits GROUP BY ALL
"""

READ_SINCE_COMMITS = f"""
WITH {COMMITTED_OFFSETS_CTE},
marked AS (
    SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS is_read
    FROM click_messages
    LEFT JOIN (SELECT * FROM positions WHERE group_id = 'click_counter') USING (topic, partition_no))
SELECT topic, partition_no, committed_offset,
       min(msg_offset) FILTER (is_read) AS from_offset, max(msg_offset) FILTER (is_read) + 1 AS until_offset,
       count(*) FILTER (is_read) AS messages,
       CAST(coalesce(sum(len({_TOKENS})) FILTER (is_read), 0) AS BIGINT) AS tokens
FROM marked GROUP BY ALL
"""
