"""DuckDB reference queries for ``plans.transactions``."""

from tidemill.plans.shared_sql import (
    LOG_ORDER_DESC,
    LOG_ORDER,
    TRANSACTIONS_CTE,
    floor_time,
    to_utc,
)

DECODED_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE}
SELECT topic, partition_no, msg_offset, pos, custid, city, firstname, transactamt, false AS malformed
FROM transactions
UNION ALL
SELECT topic, partition_no, msg_offset, 0, NULL, NULL, NULL, NULL, true FROM txn_bodies WHERE documents IS NULL
"""

SCHEMA_DRIFT = f"""
WITH {TRANSACTIONS_CTE},
declared AS (SELECT ['custid', 'transactamt', 'firstname', 'city', 'createdt', 'updts'] AS names),
fields AS (
    SELECT *, unnest(list_distinct(names || json_keys(document))) AS field_name FROM transactions, declared),
judged AS (
    SELECT arrived_at, field_name,
           CASE WHEN NOT list_contains(names, field_name) THEN 'undeclared'
                WHEN NOT list_contains(json_keys(document), field_name) THEN 'missing'
                WHEN json_type(document, '$.' || field_name) = 'NULL' THEN 'null'
                WHEN CASE field_name WHEN 'custid' THEN custid IS NULL
                                     WHEN 'transactamt' THEN transactamt IS NULL
                                     ELSE json_type(document, '$.' || field_name) <> 'VARCHAR' END
                THEN 'wrong_type' END AS problem
    FROM fields)
SELECT {floor_time("arrived_at", 3600)} AS hour_start, field_name, problem,
       count(*) AS n, min(arrived_at) AS first_seen
FROM judged WHERE problem IS NOT NULL GROUP BY ALL
"""

CITY_STAYS = f"""
WITH {TRANSACTIONS_CTE},
visits AS (
    SELECT custid, city, updated_at,
           row_number() OVER (PARTITION BY custid ORDER BY updated_at, {LOG_ORDER}) AS place,
           place - row_number() OVER (PARTITION BY custid, city ORDER BY updated_at, {LOG_ORDER}) AS stay
    FROM transactions WHERE custid IS NOT NULL AND city IS NOT NULL AND updated_at IS NOT NULL)
SELECT custid, row_number() OVER in_order AS version, city, min(updated_at) AS valid_from,
       lead(min(updated_at)) OVER in_order AS valid_to, count(*) AS transactions
FROM visits GROUP BY custid, city, stay WINDOW in_order AS (PARTITION BY custid ORDER BY min(place))
"""

LATEST_CUSTOMER_STATES = f"""
WITH {TRANSACTIONS_CTE}
SELECT custid, firstname, city, transactamt, updated_at FROM transactions WHERE custid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY custid ORDER BY updated_at DESC NULLS LAST, {LOG_ORDER_DESC}) = 1
"""

EVENT_TIME_TOTALS = f"""
WITH {TRANSACTIONS_CTE}
SELECT {floor_time("updated_at", 60)} AS minute_start, city,
       count(*) FILTER (NOT is_late) AS on_time_n, sum(transactamt) FILTER (NOT is_late) AS on_time_sum,
       count(*) FILTER (is_late) AS late_n, sum(transactamt) FILTER (is_late) AS late_sum
FROM (SELECT *, arrived_at > updated_at + INTERVAL 10 MINUTE AS is_late FROM transactions)
WHERE updated_at IS NOT NULL GROUP BY ALL
"""

LATENESS_BY_ALLOWANCE = f"""
WITH {TRANSACTIONS_CTE},
tried AS (SELECT *, unnest([1, 10, 60, 600, 3600, 21600, 86400]) AS allowed_seconds FROM transactions)
SELECT allowed_seconds, count(*) FILTER (is_late) AS late_n, sum(transactamt) FILTER (is_late) AS late_sum,
       late_n / count(updated_at) AS late_share
FROM (SELECT *, arrived_at > updated_at + to_seconds(allowed_seconds) AS is_late FROM tried)
GROUP BY allowed_seconds
"""

DEDUPLICATED_MESSAGES = f"""
SELECT topic, partition_no, msg_offset, {to_utc("arrived_at")} AS arrived_at, msg_key, msg_value,
       count(*) OVER (PARTITION BY topic, msg_key, msg_value) AS copies
FROM txn_messages WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, msg_key, msg_value ORDER BY arrived_at, partition_no, msg_offset) = 1
"""

LAST_CLICKS = f"""
WITH {TRANSACTIONS_CTE},
clicks AS (SELECT *, {to_utc("arrived_at")} AS click_at FROM click_messages)
SELECT t.topic, t.partition_no, t.msg_offset, pos, custid, click_at, c.msg_value AS click_text
FROM transactions t LEFT JOIN clicks c
  ON c.msg_key = CAST(custid AS VARCHAR) AND click_at BETWEEN t.arrived_at - INTERVAL 30 MINUTE AND t.arrived_at
WHERE custid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.topic, t.partition_no, t.msg_offset, pos
                           ORDER BY click_at DESC, c.topic DESC, c.partition_no DESC, c.msg_offset DESC) = 1
"""

TOP_CUSTOMERS_BY_HOUR = f"""
WITH {TRANSACTIONS_CTE}
SELECT batch_start, city, count(*) AS customers, max(total) AS top_total
FROM (SELECT {floor_time("arrived_at", 3600)} AS batch_start, city, custid, sum(transactamt) AS total
      FROM transactions WHERE custid IS NOT NULL AND transactamt IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""
