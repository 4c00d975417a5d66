"""DuckDB reference queries for ``plans.weblog``."""

from tidemill.operators.weblog import FIELDS
from tidemill.plans.shared_sql import PROFILES_CTE, floor_time, to_utc

_NAMED_FIELDS = ", ".join(
    f"""nullif(fields[{index}], '') AS "{name}\""""
    for index, name in enumerate(FIELDS, 1)
)

VALID_REQUESTS = f"""
SELECT {to_utc("arrived_at")} AS arrived_at, {_NAMED_FIELDS}
FROM (SELECT arrived_at, string_split(line_text, ',') AS fields FROM weblog_lines)
WHERE len(fields) = 18 AND fields[2] <> ''
"""

VISITS_BY_COUNTRY = f"""
WITH {PROFILES_CTE}, requests AS ({VALID_REQUESTS})
SELECT {floor_time("requests.arrived_at", 3600)} AS hour_start, custid IS NOT NULL AS known, country,
       count(*) AS requests, count(DISTINCT username) AS users,
       count(*) FILTER (regexp_full_match(statuscd, '[45][0-9][0-9]')) AS errors
FROM requests LEFT JOIN indexed ON custid = username GROUP BY ALL
"""

_PAGERANK_ITERATION_CTES = ",".join(
    f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT page, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores_{iteration} WHERE page NOT IN (SELECT referrer FROM moves)
           ) / n) AS score
    FROM pages LEFT JOIN (
        SELECT moves.page, sum(score / exits) AS received
        FROM moves JOIN scores_{iteration} AS old ON old.page = referrer GROUP BY moves.page) USING (page))"""
    for iteration in range(20)
)

PAGE_RANKS = f"""
WITH moves AS MATERIALIZED (
    SELECT referrer, page, count(*) OVER (PARTITION BY referrer) AS exits FROM ({VALID_REQUESTS})
    WHERE referrer LIKE '/%' AND page LIKE '/%' AND referrer <> page),
pages AS MATERIALIZED (
    SELECT page, count(*) OVER () AS n FROM (SELECT page FROM moves UNION SELECT referrer FROM moves)),
scores_0 AS MATERIALIZED (SELECT page, 1 / n AS score FROM pages),
{_PAGERANK_ITERATION_CTES}
SELECT page, score FROM scores_20
"""
