"""DuckDB reference queries for ``plans.enrichment``."""

from tidemill.plans.shared_sql import (
    LOG_ORDER_DESC,
    LOG_ORDER,
    PAIRS_CTE,
    COMMITTED_OFFSETS_CTE,
    TRANSACTIONS_CTE,
    floor_time,
    to_utc,
    with_documents,
)

_IS_LATEST_WRITE = f"row_number() OVER (PARTITION BY txnno ORDER BY {LOG_ORDER_DESC}, amount DESC NULLS LAST) = 1"
_PAIR_COLUMNS = "txnno, custid, city, firstname, amount, transactamt"

HISTORY_PAIRS = (
    f"WITH {PAIRS_CTE} SELECT second AS batch_start, {_PAIR_COLUMNS} FROM pairs"
)

CITY_TOTALS = f"""
WITH {PAIRS_CTE} SELECT second AS batch_start, city, sum(transactamt) AS transactsum FROM pairs GROUP BY ALL
"""

TRANSACTION_INDEX = f"WITH {PAIRS_CTE} SELECT {_PAIR_COLUMNS} FROM pairs WHERE txnno IS NOT NULL QUALIFY {_IS_LATEST_WRITE}"

OUTPUTS_BY_CITY = f"""
WITH documents AS ({TRANSACTION_INDEX})
SELECT city, count(*) AS total_rows, sum(transactsum) AS transactsum,
       (SELECT count(*) FROM documents WHERE documents.city IS NOT DISTINCT FROM totals.city) AS documents
FROM ({CITY_TOTALS}) AS totals GROUP BY city
"""

CITY_TOTALS_SINCE_COMMITS = f"""
WITH {PAIRS_CTE}, {COMMITTED_OFFSETS_CTE}
SELECT second AS batch_start, city, sum(transactamt) AS transactsum
FROM pairs LEFT JOIN (SELECT * FROM positions WHERE group_id = 'txn_loader') USING (topic, partition_no)
WHERE CASE WHEN committed_offset IS NULL THEN arrived_at >= TIMESTAMP '2024-01-31 22:00:00'
           ELSE msg_offset >= committed_offset END
GROUP BY ALL
"""

CITY_TOTALS_AS_LOADED = f"""
WITH {TRANSACTIONS_CTE},
history AS (
    SELECT custno, NULL AS loaded_at FROM txn_history
    UNION ALL
    SELECT custno, {to_utc("loaded_at")} FROM history_appends)
SELECT second AS batch_start, city, sum(transactamt) AS transactsum
FROM transactions JOIN history ON custno = custid WHERE loaded_at IS NULL OR loaded_at <= second GROUP BY ALL
"""

LATE_HISTORY_MATCHES = f"""
WITH {TRANSACTIONS_CTE},
first_loads AS (SELECT custno, min({to_utc("loaded_at")}) AS loaded_at FROM history_appends GROUP BY custno)
SELECT topic, partition_no, msg_offset, pos, custid,
       CASE WHEN loaded_at IS NULL THEN 'waiting' WHEN loaded_at <= arrived_at THEN 'on_arrival'
            ELSE 'released' END AS status,
       CASE WHEN loaded_at IS NOT NULL THEN greatest(loaded_at, arrived_at) END AS matched_at
FROM transactions LEFT JOIN first_loads ON custno = custid
WHERE custid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM txn_history h WHERE h.custno = custid)
"""

MERGED_JOINED_TABLE = f"""
WITH {PAIRS_CTE}
SELECT {_PAIR_COLUMNS},
       CASE WHEN max(arrived_at) OVER (PARTITION BY txnno) < TIMESTAMP '2024-01-31 21:00:00' THEN 'kept'
            WHEN min(arrived_at) OVER (PARTITION BY txnno) >= TIMESTAMP '2024-01-31 21:00:00' THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM pairs
WHERE txnno IS NOT NULL AND coalesce(length(city), 0) <= 100 AND coalesce(length(firstname), 0) <= 100
QUALIFY {_IS_LATEST_WRITE}
"""

REJECTS_BY_REASON = f"""
WITH {PAIRS_CTE}
SELECT CASE WHEN txnno IS NULL THEN 'no_txnno' WHEN length(city) > 100 THEN 'city_too_long'
            WHEN length(firstname) > 100 THEN 'firstname_too_long' END AS reason,
       count(*) AS pairs, count(DISTINCT (topic, partition_no, msg_offset, pos)) AS transactions,
       count(DISTINCT custid) AS customers
FROM pairs WHERE reason IS NOT NULL GROUP BY ALL
"""

ANOMALY_ALERTS = f"""
WITH {TRANSACTIONS_CTE},
baselines AS (
    SELECT custno, avg(amount) AS usual, stddev_samp(amount) AS spread FROM txn_history WHERE isfinite(amount)
    GROUP BY custno HAVING count(*) >= 5 AND count(DISTINCT amount) > 1)
SELECT topic, partition_no, msg_offset, pos, custid, transactamt, usual, spread,
       (transactamt - usual) / spread AS score
FROM transactions JOIN baselines ON custno = custid WHERE abs(score) > 3
"""

PREDICTED_AMOUNTS = f"""
WITH {TRANSACTIONS_CTE},
means AS (SELECT custno, avg(amount) AS history_mean FROM txn_history WHERE isfinite(amount) GROUP BY custno),
known AS (
    SELECT *, arrived_at < TIMESTAMP '2024-01-31 22:00:00' AS is_early
    FROM transactions JOIN means ON custno = custid),
line AS (
    SELECT CASE WHEN count(DISTINCT history_mean) > 1 THEN regr_slope(transactamt, history_mean)
                ELSE 0 END AS slope,
           avg(transactamt) - slope * avg(history_mean) AS intercept
    FROM known WHERE is_early AND transactamt IS NOT NULL)
SELECT topic, partition_no, msg_offset, pos, history_mean, transactamt,
       intercept + slope * history_mean AS predicted
FROM known, line WHERE NOT is_early
"""

CITY_TOTALS_WITHOUT_FANOUT = f"""
WITH {TRANSACTIONS_CTE},
weighted AS (SELECT *, (SELECT count(*) FROM txn_history WHERE custno = custid) AS weight FROM transactions)
SELECT second AS batch_start, city, count(*) AS transactions, CAST(sum(weight) AS BIGINT) AS joined_rows,
       sum(transactamt) AS once_sum, sum(transactamt * weight) AS joined_sum
FROM weighted WHERE weight > 0 GROUP BY ALL
"""

CITY_TOTALS_ROLLUP = f"""
WITH {PAIRS_CTE}
SELECT ['hour_city', 'hour', 'city', 'all'][1 + grouping(hour_start, city)] AS grain, hour_start, city,
       sum(transactamt) AS transactsum, count(DISTINCT second) AS batches
FROM (SELECT *, {floor_time("arrived_at", 3600)} AS hour_start FROM pairs)
GROUP BY CUBE (hour_start, city) HAVING count(*) > 0
"""

UNMATCHED_TRANSACTIONS = f"""
WITH {TRANSACTIONS_CTE}
SELECT topic, partition_no, msg_offset, pos, custid, city, transactamt,
       CASE WHEN custid IS NULL THEN 'no_custid' ELSE 'no_history' END AS reason
FROM transactions WHERE NOT EXISTS (SELECT 1 FROM txn_history WHERE custno = custid)
"""

SPEND_VS_HISTORY = f"""
WITH {TRANSACTIONS_CTE},
recent AS (SELECT custid, count(*) AS n, sum(transactamt) AS total FROM transactions GROUP BY custid),
past AS (SELECT custno AS custid, count(*) AS n, sum(amount) AS total FROM txn_history GROUP BY custno)
SELECT custid, coalesce(recent.n, 0) AS current_n, recent.total AS current_sum,
       coalesce(past.n, 0) AS history_n, past.total AS history_sum,
       CASE WHEN past.n IS NULL THEN 'new' WHEN recent.n IS NULL THEN 'dormant' ELSE 'returning' END AS status
FROM recent FULL JOIN past USING (custid) WHERE custid IS NOT NULL
"""

SNAPSHOT_DRIFT = f"""
SELECT batch_start, (SELECT count(*) FROM txn_history) AS snapshot_rows, table_rows,
       table_rows <> (SELECT count(*) FROM txn_history) AS is_stale
FROM (SELECT batch_start, (SELECT count(*) FROM txn_history)
             + (SELECT count(*) FROM history_appends WHERE {to_utc("loaded_at")} <= batch_start) AS table_rows
      FROM (SELECT DISTINCT {floor_time("arrived_at", 1)} AS batch_start FROM txn_messages))
"""

OUTPUTS_AS_LOADED = f"""
WITH {TRANSACTIONS_CTE},
history AS (
    SELECT txnno, custno, NULL AS loaded_at FROM txn_history
    UNION ALL
    SELECT txnno, custno, {to_utc("loaded_at")} FROM history_appends),
pairs AS (SELECT * FROM transactions JOIN history ON custno = custid WHERE loaded_at IS NULL OR loaded_at <= second),
totals AS (
    SELECT second AS batch_start, count(DISTINCT [city]) AS total_rows, sum(transactamt) AS transactsum
    FROM pairs GROUP BY ALL),
documents AS (
    SELECT batch_start, count(*) AS documents
    FROM (SELECT max(second) AS batch_start FROM pairs WHERE txnno IS NOT NULL GROUP BY txnno) GROUP BY ALL)
SELECT batch_start, coalesce(lag(table_rows) OVER (ORDER BY batch_start), snapshot_rows) AS snapshot_rows, table_rows,
       coalesce(total_rows, 0) AS total_rows, transactsum, coalesce(documents, 0) AS documents
FROM ({SNAPSHOT_DRIFT}) LEFT JOIN totals USING (batch_start) LEFT JOIN documents USING (batch_start)
"""

REPAIRED_TOTALS = f"""
WITH repairs AS (
    SELECT topic, partition_no, msg_offset, msg_value AS repair
    FROM {with_documents("(SELECT *, repaired_value AS msg_value FROM txn_repairs)")} WHERE documents IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset ORDER BY repaired_at, msg_value) = 1),
mended AS (
    SELECT topic, partition_no, msg_offset, arrived_at, documents IS NULL AS is_repaired,
           if(documents IS NULL, repair, msg_value) AS msg_value
    FROM {with_documents("txn_messages")} LEFT JOIN repairs USING (topic, partition_no, msg_offset)),
{PAIRS_CTE.replace("txn_messages", "mended")}
SELECT second AS batch_start, city, sum(transactamt) AS transactsum,
       count(*) FILTER (is_repaired) AS repaired_pairs, count(txnno) FILTER (is_last) AS documents
FROM (SELECT *, {_IS_LATEST_WRITE} AS is_last FROM pairs) JOIN mended USING (topic, partition_no, msg_offset)
GROUP BY ALL
"""

CLOSED_HISTORY = f"""
WITH {TRANSACTIONS_CTE},
history AS (
    SELECT txnno, custno, amount, txndate, category FROM txn_history
    UNION ALL
    SELECT txnno, custno, amount, txndate, category FROM history_appends)
SELECT *, false AS added FROM history
UNION ALL
SELECT (SELECT coalesce(max(txnno), 0) FROM history) + row_number() OVER (ORDER BY {LOG_ORDER}),
       custid, transactamt, CAST(arrived_at AS DATE), NULL, true
FROM transactions WHERE custid IS NOT NULL
"""
