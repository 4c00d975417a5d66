"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries favor clarity over performance: they enumerate every join pair and use windows over all rows
of a key, so they share no optimizations with the Spark code they validate.
"""


def floor_time(column: str, seconds: int) -> str:
    """Return SQL that floors a time to the start of its interval, as a UTC timestamp."""
    return f"make_timestamp(CAST(floor(epoch_us({column}) / {seconds}e6) AS BIGINT) * {seconds}000000)"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def split_text(text: str, delimiter: str) -> str:
    """Return SQL that splits a string on ``delimiter`` and drops trailing empty elements."""
    return f"""CASE WHEN {text} <> '' AND replace({text}, '{delimiter}', '') = '' THEN []
        ELSE string_split(regexp_replace({text}, '{delimiter}+$', ''), '{delimiter}') END"""


def words(text: str) -> str:
    return f"list_filter(string_split({text}, ' '), lambda word: word <> '')"


def json_integer(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({value} AS BIGINT) END"


def with_documents(table: str) -> str:
    """Return a subquery that adds each message's parsed JSON ``body`` and its ``documents`` (null if malformed)."""
    return f"""(
    SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN [body]
                   WHEN json_type(body) = 'ARRAY'
                        AND len(list_filter(json_type(body, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
                   THEN json_extract(body, '$[*]') END AS documents
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN CAST(msg_value AS JSON) END AS body FROM {table}))"""


LOG_ORDER = "second, topic, partition_no, msg_offset, pos"
LOG_ORDER_DESC = "second DESC, topic DESC, partition_no DESC, msg_offset DESC, pos DESC"

TRANSACTIONS_CTE = f"""
txn_bodies AS {with_documents("txn_messages")},
txn_documents AS (
    SELECT topic, partition_no, msg_offset, {to_utc("arrived_at")} AS arrived_at,
           unnest(documents) AS document, CAST(unnest(range(len(documents))) AS INTEGER) AS pos
    FROM txn_bodies),
transactions AS (
    SELECT *, {floor_time("arrived_at", 1)} AS second,
           {json_integer("document -> 'custid'")} AS custid,
           document ->> 'city' AS city,
           document ->> 'firstname' AS firstname,
           CASE WHEN json_type(document -> 'transactamt') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(document ->> 'transactamt' AS DOUBLE) END AS transactamt,
           CASE WHEN regexp_full_match(document ->> 'updts', '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d\\.\\d')
                     AND (document ->> 'updts') NOT LIKE '0000%'
                THEN try_strptime(document ->> 'updts', '%Y-%m-%d %H:%M:%S.%f') END AS updated_at
    FROM txn_documents)"""

PAIRS_CTE = f"""{TRANSACTIONS_CTE},
pairs AS (SELECT t.*, h.txnno, h.amount FROM transactions t JOIN txn_history h ON h.custno = t.custid)"""


def _is_mistyped(value: str, expected_type: str) -> str:
    return f"coalesce(json_type({value}) NOT IN ('{expected_type}', 'NULL'), false)"


def _is_non_integer(value: str) -> str:
    return f"coalesce(json_type({value}) <> 'NULL' AND {json_integer(value)} IS NULL, false)"


_PROFILE_OBJECT_PATHS = (
    "$",
    "$.name",
    "$.location",
    "$.location.coordinates",
    "$.login",
    "$.dob",
)
_PROFILE_IS_MISTYPED = " OR ".join(
    [
        _is_mistyped(f"json_extract(p, '{path}')", "OBJECT")
        for path in _PROFILE_OBJECT_PATHS
    ]
    + [_is_non_integer("json_extract(p, '$.dob.age')")]
)

PROFILES_CTE = f"""
profile_bodies AS (
    SELECT *, len(list_filter(documents, lambda d:
               {_is_mistyped("json_extract(d, '$.results')", "ARRAY")}
               OR {_is_mistyped("json_extract(d, '$.info')", "OBJECT")}
               OR {_is_non_integer("json_extract(d, '$.info.page')")}
               OR len(list_filter(json_extract(d, '$.results[*]'), lambda p: {_PROFILE_IS_MISTYPED})) > 0
           )) > 0 AS is_mistyped
    FROM {with_documents("profile_messages")}),
answers AS (
    SELECT topic, partition_no, msg_offset, {to_utc("arrived_at")} AS arrived_at,
           flatten(list_transform(documents, lambda d: list_transform(json_extract(d, '$.results[*]'),
               lambda p: {{'page': json_extract(d, '$.info.page'), 'res': p}}))) AS found
    FROM profile_bodies WHERE documents IS NOT NULL AND NOT is_mistyped),
profiles AS (
    SELECT topic, partition_no, msg_offset, pos, arrived_at, {floor_time("arrived_at", 1)} AS second,
           {json_integer("one.page")} AS page,
           one.res ->> '$.login.username' AS custid,
           one.res ->> '$.cell' AS cell,
           one.res ->> '$.name.first' AS "first",
           {json_integer("one.res -> '$.dob.age'")} AS age,
           one.res ->> '$.email' AS email,
           one.res ->> '$.location.city' AS uscity,
           one.res ->> '$.location.state' AS state,
           one.res ->> '$.location.country' AS country,
           one.res ->> '$.location.coordinates.latitude' AS latitude,
           one.res ->> '$.location.coordinates.longitude' AS longitude,
           left(one.res ->> '$.dob.date', 10) AS born,
           CASE WHEN regexp_full_match(born, '\\d{{4}}-\\d\\d-\\d\\d') AND born NOT LIKE '0000%'
                THEN TRY_CAST(born AS DATE) END AS dobdt
    FROM (SELECT *, unnest(found) AS one, CAST(unnest(range(len(found))) AS INTEGER) AS pos FROM answers)),
kept AS (SELECT * FROM profiles WHERE age > 25 AND custid IS NOT NULL),
indexed AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY custid ORDER BY {LOG_ORDER_DESC}) = 1)"""

COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT group_id, topic, partition_no, next_offset AS committed_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1)"""
