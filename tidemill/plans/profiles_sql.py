"""DuckDB reference queries for ``plans.profiles``."""

from tidemill.plans.shared_sql import (
    LOG_ORDER_DESC,
    LOG_ORDER,
    COMMITTED_OFFSETS_CTE,
    PROFILES_CTE,
    floor_time,
)


def _curated_columns_sql(as_of: str) -> str:
    return f"""custid, page, cell, "first", age, email, uscity, latitude || ',' || longitude AS coordinates,
       regexp_replace(cell, '[ ()-]', '', 'g') AS cellnumber, country, state, dobdt,
       if(trunc((CAST({as_of} AS DATE) - dobdt) / 365) = age, 'valid', 'invalid') AS ageflag,
       CAST({as_of} AS DATE) AS curdt, {as_of} AS curts"""


_MIDNIGHT = "TIMESTAMP '2024-02-01 00:00:00'"

CURATED_INDEX = (
    f"WITH {PROFILES_CTE} SELECT {_curated_columns_sql(_MIDNIGHT)} FROM indexed"
)

CURATED_PAGED_PROFILES = f"""
WITH {PROFILES_CTE}
SELECT topic, partition_no, msg_offset, pos, {_curated_columns_sql("arrived_at")}
FROM profiles WHERE age > 25 AND page IS NOT NULL
"""

VERSIONED_INDEX = f"""
WITH {PROFILES_CTE}
SELECT custid, topic, partition_no, msg_offset, pos, age, email, version
FROM indexed JOIN (SELECT custid, count(*) AS version FROM kept GROUP BY custid) USING (custid)
"""

RESUMED_INDEX = f"""
WITH {PROFILES_CTE}, {COMMITTED_OFFSETS_CTE}
SELECT custid, topic, partition_no, msg_offset, pos, age, email,
       coalesce(msg_offset >= committed_offset, true) AS resumed
FROM kept LEFT JOIN (SELECT * FROM positions WHERE group_id = 'profile_loader') USING (topic, partition_no)
WHERE committed_offset IS NOT NULL OR arrived_at >= TIMESTAMP '2024-01-31 22:00:00'
QUALIFY row_number() OVER (PARTITION BY custid ORDER BY {LOG_ORDER_DESC}) = 1
"""

COMPACTED_VERSIONS = f"""
WITH {PROFILES_CTE}
SELECT custid, second AS batch_start, age, email, cell, uscity FROM kept
QUALIFY row_number() OVER (
    PARTITION BY custid, CASE WHEN second >= TIMESTAMP '2024-01-31 22:00:00' THEN second END
    ORDER BY {LOG_ORDER_DESC}) = 1
"""

EARLIER_INDEX = f"""
WITH {PROFILES_CTE}
SELECT custid, second AS batch_start, age, email, cell, uscity FROM kept
WHERE second <= TIMESTAMP '2024-01-31 22:00:00'
QUALIFY row_number() OVER (PARTITION BY custid ORDER BY {LOG_ORDER_DESC}) = 1
"""

FIRST_USERNAMES = f"""
WITH {PROFILES_CTE}
SELECT topic, partition_no, msg_offset, found[1].res ->> '$.login.username' AS username,
       CAST(len(found) AS INTEGER) AS profiles
FROM answers
"""

INGESTION_FUNNEL = f"""
WITH {PROFILES_CTE},
events AS (
    SELECT epoch_us(arrived_at) AS micros, if(documents IS NULL OR is_mistyped, 'malformed', 'message') AS fate
    FROM profile_bodies
    UNION ALL
    SELECT epoch_us(arrived_at), if(age > 25, 'no_key', 'age_dropped') FROM profiles
    WHERE age IS NULL OR age <= 25 OR custid IS NULL
    UNION ALL
    SELECT epoch_us(arrived_at),
           if(row_number() OVER (PARTITION BY custid ORDER BY {LOG_ORDER}) = 1, 'inserted', 'updated')
    FROM kept)
SELECT {floor_time("make_timestamp(micros)", 3600)} AS hour_start,
       count(*) FILTER (fate IN ('message', 'malformed')) AS messages,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate NOT IN ('message', 'malformed')) AS profiles,
       count(*) FILTER (fate = 'age_dropped') AS age_dropped, count(*) FILTER (fate = 'no_key') AS no_key,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'updated') AS updated
FROM events GROUP BY ALL
"""

_CHANGED_FIELD_EXPRS = ", ".join(
    f"""CASE WHEN "{name}" IS DISTINCT FROM lag("{name}") OVER writes THEN '{name}' END"""
    for name in ("age", "cell", "country", "email", "first", "state", "uscity")
)

CHANGE_FEED = f"""
WITH {PROFILES_CTE}
SELECT custid, version, arrived_at,
       CASE WHEN version = 1 THEN 'insert' WHEN differences = '' THEN 'same' ELSE 'update' END AS change_type,
       CASE WHEN version > 1 THEN differences END AS changed
FROM (SELECT custid, arrived_at, row_number() OVER writes AS version, concat_ws(',', {_CHANGED_FIELD_EXPRS}) AS differences
      FROM kept WINDOW writes AS (PARTITION BY custid ORDER BY {LOG_ORDER}))
"""

AGE_AUDIT = f"""
WITH {PROFILES_CTE}
SELECT country, count(*) AS profiles, count(*) FILTER (verdict = 0) AS no_birth_date,
       count(*) FILTER (verdict = 1) AS flag_valid, count(*) FILTER (verdict = 2) AS false_alarm,
       count(*) FILTER (verdict = 3) AS wrong_age
FROM (SELECT country, CASE WHEN dobdt IS NULL THEN 0
                           WHEN trunc((DATE '2024-02-01' - dobdt) / 365) = indexed.age THEN 1
                           WHEN year(age({_MIDNIGHT}, CAST(dobdt AS TIMESTAMP))) = indexed.age THEN 2
                           ELSE 3 END AS verdict
      FROM indexed)
GROUP BY ALL
"""

VISITOR_COUNTS = f"""
WITH {PROFILES_CTE},
banded AS (SELECT country, state, age, age // 10 * 10 AS age_band FROM indexed)
SELECT 'country_state' AS grain, country, state, NULL AS age_band, count(*) AS visitors, avg(age) AS mean_age
FROM banded GROUP BY country, state
UNION ALL SELECT 'country_age', country, NULL, age_band, count(*), avg(age) FROM banded GROUP BY country, age_band
UNION ALL SELECT 'country', country, NULL, NULL, count(*), avg(age) FROM banded GROUP BY country
UNION ALL SELECT 'age', NULL, NULL, age_band, count(*), avg(age) FROM banded GROUP BY age_band
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), avg(age) FROM banded HAVING count(*) > 0
"""

_DECIMAL_PATTERN = "'-?[0-9]+(\\.[0-9]+)?'"

GRID_CELLS = f"""
WITH {PROFILES_CTE},
places AS (
    SELECT TRY_CAST(latitude AS DOUBLE) AS north, TRY_CAST(longitude AS DOUBLE) AS east,
           unnest([1, 10]) AS cell_degrees
    FROM indexed
    WHERE regexp_full_match(latitude, {_DECIMAL_PATTERN}) AND regexp_full_match(longitude, {_DECIMAL_PATTERN}))
SELECT cell_degrees, CAST(floor(north / cell_degrees) * cell_degrees AS INTEGER) AS south,
       CAST(floor(east / cell_degrees) * cell_degrees AS INTEGER) AS west,
       count(*) AS visitors, avg(north) AS mean_latitude, avg(east) AS mean_longitude
FROM places WHERE abs(north) <= 90 AND abs(east) <= 180 GROUP BY ALL
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {PROFILES_CTE},
people AS (
    SELECT DISTINCT custid,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS mail,
           regexp_replace(cell, '[ ()-]', '', 'g') AS phone
    FROM profiles WHERE custid IS NOT NULL),
links AS (
    SELECT a.custid AS one, b.custid AS other FROM people a JOIN people b USING (mail)
    UNION
    SELECT a.custid, b.custid FROM people a JOIN people b USING (phone) WHERE replace(phone, '0', '') <> ''),
reach(username, other) AS (
    SELECT custid, custid FROM people
    UNION
    SELECT username, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT username, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY username
"""
