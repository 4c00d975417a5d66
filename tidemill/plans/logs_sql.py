"""DuckDB reference queries for ``plans.logs``."""

from tidemill.plans.shared_sql import (
    COMMITTED_OFFSETS_CTE,
    PROFILES_CTE,
    TRANSACTIONS_CTE,
    floor_time,
    json_integer,
    to_utc,
)

_LOG_BATCH_SECONDS = {"click_messages": 10, "txn_messages": 1, "profile_messages": 1}
_FEED_BATCH_SECONDS = {"course_lines": 10, "auction_lines": 10, **_LOG_BATCH_SECONDS}


def _union_feeds_sql(batch_seconds_by_feed: dict[str, int], columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, {floor_time('arrived_at', seconds)} AS batch_start, {seconds} AS seconds, "
        f"{columns} FROM {feed}"
        for feed, seconds in batch_seconds_by_feed.items()
    )


_MESSAGES_CTE = f"messages AS ({_union_feeds_sql(_LOG_BATCH_SECONDS, 'topic, partition_no, msg_offset, arrived_at, msg_key')})"

OFFSET_RANGES = f"""
WITH {_MESSAGES_CTE}
SELECT feed, batch_start, topic, partition_no,
       min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS n
FROM messages GROUP BY ALL
"""

OFFSET_GAPS = f"""
WITH {_MESSAGES_CTE}
SELECT feed, topic, partition_no,
       lag(msg_offset) OVER (PARTITION BY feed, topic, partition_no ORDER BY msg_offset) + 1 AS from_offset,
       msg_offset AS until_offset, until_offset - from_offset AS missing, {to_utc("arrived_at")} AS resumed_at
FROM messages QUALIFY missing > 0
"""

PARTITION_SKEW = f"""
WITH {_MESSAGES_CTE},
sizes AS (SELECT feed, topic, partition_no, count(*) AS messages FROM messages GROUP BY ALL),
top_keys AS (
    SELECT feed, topic, partition_no, msg_key, count(*) AS n FROM messages WHERE msg_key IS NOT NULL
    GROUP BY feed, topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY feed, topic, partition_no ORDER BY n DESC, msg_key) = 1)
SELECT feed, topic, partition_no, messages, messages / avg(messages) OVER (PARTITION BY feed, topic) AS load_ratio,
       msg_key AS top_key, coalesce(n, 0) AS top_key_messages
FROM sizes LEFT JOIN top_keys USING (feed, topic, partition_no)
"""

CONSUMER_LAG = f"""
WITH {_MESSAGES_CTE}, {COMMITTED_OFFSETS_CTE}
SELECT group_id, topic, partition_no, committed_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= committed_offset) AS pending,
       min({to_utc("arrived_at")}) FILTER (msg_offset >= committed_offset) AS oldest_pending
FROM positions LEFT JOIN messages USING (topic, partition_no) GROUP BY ALL
"""

LAG_BY_MINUTE = f"""
WITH {_MESSAGES_CTE},
arrivals AS (SELECT *, {floor_time("arrived_at", 60)} AS step_start FROM messages),
commits AS (SELECT *, {floor_time("committed_at", 60)} AS step_start FROM offset_commits),
steps AS (
    SELECT group_id, topic, partition_no, step_start FROM commits
    UNION
    SELECT group_id, topic, partition_no, step_start
    FROM arrivals JOIN (SELECT DISTINCT group_id, topic, partition_no FROM commits) USING (topic, partition_no)),
offsets AS (
    SELECT *,
           (SELECT first(next_offset ORDER BY committed_at DESC, next_offset DESC) FROM commits c
            WHERE c.group_id = s.group_id AND c.topic = s.topic AND c.partition_no = s.partition_no
              AND c.step_start <= s.step_start) AS committed_offset,
           (SELECT max(msg_offset) + 1 FROM arrivals a
            WHERE a.topic = s.topic AND a.partition_no = s.partition_no
              AND a.step_start <= s.step_start) AS end_offset
    FROM steps s)
SELECT *, greatest(end_offset - committed_offset, 0) AS lag FROM offsets WHERE committed_offset IS NOT NULL
"""

COMMIT_REWINDS = f"""
SELECT group_id, topic, partition_no, {to_utc("committed_at")} AS committed_at, next_offset,
       lag(next_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY committed_at) AS previous_offset,
       previous_offset - next_offset AS rewound
FROM (SELECT * EXCLUDE (next_offset), max(next_offset) AS next_offset FROM offset_commits GROUP BY ALL)
QUALIFY rewound > 0
"""

MULTI_PARTITION_KEYS = f"""
WITH {_MESSAGES_CTE}
SELECT feed, topic, msg_key, count(DISTINCT partition_no) AS partitions,
       first(partition_no ORDER BY here DESC, partition_no) AS main_partition,
       count(*) AS messages, count(*) - max(here) AS strays
FROM (SELECT *, count(*) OVER (PARTITION BY feed, topic, msg_key, partition_no) AS here FROM messages)
WHERE msg_key IS NOT NULL GROUP BY ALL HAVING partitions > 1
"""

BATCH_ACTIVITY = f"""
SELECT feed, batch_start, count(*) AS records,
       date_diff('second', lag(batch_start) OVER (PARTITION BY feed ORDER BY batch_start), batch_start)
           // seconds - 1 AS idle_before
FROM ({_union_feeds_sql(_FEED_BATCH_SECONDS, "arrived_at")}) GROUP BY feed, batch_start, seconds
"""

_BODIES_CTE = f"""{TRANSACTIONS_CTE}, {PROFILES_CTE},
bodies AS (
    SELECT 'txn_messages' AS feed, *, false AS is_mistyped FROM txn_bodies
    UNION ALL BY NAME
    SELECT 'profile_messages' AS feed, * FROM profile_bodies)"""

MALFORMED_MESSAGES = f"""
WITH {_BODIES_CTE}
SELECT feed, topic, partition_no, msg_offset,
       CASE WHEN msg_value IS NULL OR regexp_full_match(msg_value, '[ \\t\\r\\n]*') THEN 'empty'
            WHEN NOT json_valid(msg_value) THEN 'not_json'
            WHEN documents IS NULL THEN 'not_object'
            ELSE 'wrong_type' END AS reason,
       msg_value
FROM bodies WHERE documents IS NULL OR is_mistyped
"""

SCHEMAS_BY_BATCH = f"""
WITH RECURSIVE {_BODIES_CTE},
nodes(feed, batch_start, path, node) AS (
    SELECT feed, {floor_time("arrived_at", 1)}, CAST(NULL AS VARCHAR), unnest(documents) FROM bodies
    UNION ALL
    SELECT feed, batch_start,
           CASE WHEN json_type(node) = 'ARRAY' THEN nodes.path || '[]'
                ELSE concat_ws('.', nodes.path, member.key) END,
           member.value
    FROM nodes, json_each(node) AS member WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
scalars AS (
    SELECT feed, batch_start, path, nullif(json_type(node), 'NULL') AS kind, {json_integer("node")} AS whole
    FROM nodes WHERE coalesce(json_type(node), 'NULL') NOT IN ('OBJECT', 'ARRAY'))
SELECT feed, batch_start, path,
       CASE WHEN count(kind) = 0 THEN 'string'
            WHEN count(whole) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS data_type
FROM scalars GROUP BY ALL
"""
