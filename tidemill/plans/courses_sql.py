"""DuckDB reference queries for ``plans.courses``."""

from tidemill.plans.shared_sql import floor_time, split_text, to_utc, words

_NAMES_CTE = f"""
names AS (
    SELECT {to_utc("arrived_at")} AS arrived_at, {floor_time("arrived_at", 10)} AS batch_start,
           unnest({split_text("line_text", " ")}) AS coursename
    FROM course_lines)"""

NAME_COUNTS_BY_BATCH = f"WITH {_NAMES_CTE} SELECT batch_start, coursename, count(*) AS n FROM names GROUP BY ALL"

NAME_COUNTS_BY_RUN = f"""
WITH {_NAMES_CTE}
SELECT CASE WHEN arrived_at < TIMESTAMP '2024-01-31 21:00:00' THEN 1 ELSE 2 END AS run_no,
       coursename, count(*) AS n
FROM names WHERE arrived_at >= TIMESTAMP '2024-01-31 18:00:00' GROUP BY ALL
"""

NAME_COUNTS = (
    f"WITH {_NAMES_CTE} SELECT coursename, count(*) AS n FROM names GROUP BY ALL"
)

TOP_NAMES_BY_BATCH = f"""
SELECT batch_start,
       CAST(row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, coursename) AS INTEGER) AS place,
       coursename, n
FROM ({NAME_COUNTS_BY_BATCH}) QUALIFY place <= 50
"""

FREQUENT_NAME_ITEMSETS = f"""
WITH entries AS (SELECT DISTINCT file_id, line_no, unnest({words("line_text")}) AS name FROM course_lines),
sizes AS (
    SELECT count(*) AS total, greatest(3, count(*) / 500) AS needed
    FROM (SELECT DISTINCT file_id, line_no FROM entries)),
common AS (SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY name) >= (SELECT needed FROM sizes)),
twos AS (
    SELECT file_id, line_no, a.name || ' ' || b.name AS courses, b.name AS last_name
    FROM common a JOIN common b USING (file_id, line_no) WHERE a.name < b.name),
found AS (
    SELECT courses, 2 AS set_size FROM twos
    UNION ALL
    SELECT courses || ' ' || name, 3 FROM twos JOIN common USING (file_id, line_no) WHERE last_name < name)
SELECT courses, set_size, count(*) AS baskets, count(*) / (SELECT total FROM sizes) AS support
FROM found GROUP BY courses, set_size HAVING count(*) >= (SELECT needed FROM sizes)
"""
