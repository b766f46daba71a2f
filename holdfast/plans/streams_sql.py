"""DuckDB reference queries for the final results of the jobs in `streams`, over full tables."""

from holdfast.plans.datasets_sql import LOAD_CSV_DATASET
from holdfast.plans.shared_sql import (
    UTC_DATE,
    VISIT_TEXT,
    category_rows_sql,
    gap_statistics_sql,
    event_gaps_sql,
    members,
    text_vectors_sql,
    visit_summary_sql,
)

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS ok_rows,
       count(*) FILTER (status = 'malformed') AS malformed_rows,
       count(*) FILTER (status = 'bad_value') AS bad_value_rows
FROM csv_lines LEFT JOIN ({LOAD_CSV_DATASET}) USING (file_name, line_no) GROUP BY file_name
"""

STREAM_USAGE_GAP_FEATURES = f"""
SELECT * FROM (
    SELECT member_id, count(*) AS session_count, max(event_time) AS last_session
    FROM app_usage GROUP BY member_id
) JOIN ({gap_statistics_sql("app_usage", "usage")}) USING (member_id)
"""

STREAM_MEMBER_COUNTS = f"""
SELECT member_id, kind, category, count(*) AS row_count
FROM ({category_rows_sql()}) WHERE member_id IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_ENGAGEMENT = f"""
SELECT {UTC_DATE} AS event_date, count(*) FILTER (is_visit) AS visit_count,
       count(*) FILTER (NOT is_visit) AS session_count, count(DISTINCT member_id) AS active_members
FROM (
    SELECT member_id, event_time, true AS is_visit FROM web_visits
    UNION ALL SELECT member_id, event_time, false FROM app_usage
) WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_INACTIVITY_SPELLS = f"""
SELECT member_id, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY member_id ORDER BY event_time) AS returned_at,
       (epoch_us(coalesce(returned_at, TIMESTAMPTZ '2025-07-28 00:00:00+00'))
        - epoch_us(event_time)) / 1e6 AS silent_seconds
FROM app_usage
WHERE member_id IS NOT NULL AND {UTC_DATE} BETWEEN DATE '2025-06-02' AND DATE '2025-07-27'
QUALIFY silent_seconds >= 604800
"""

STREAM_VISIT_SESSIONS = f"""
SELECT member_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS visit_count
FROM (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY member_id ORDER BY seq) AS session
    FROM ({event_gaps_sql("web_visits")}) WHERE event_time IS NOT NULL
) GROUP BY member_id, session
"""

INCREMENTAL_TEXT_EMBEDDINGS = f"""
WITH texts AS (
    SELECT {VISIT_TEXT} AS visit_text, min(number) AS first_load, count(*) AS visit_count
    FROM (SELECT *, 1 AS number FROM web_visits UNION ALL SELECT *, 2 FROM test_web_visits)
    GROUP BY ALL
)
SELECT texts.*, embedding FROM texts JOIN ({text_vectors_sql("texts")}) USING (visit_text)
"""

REFRESH_FEATURES = f"""
SELECT member_id, coalesce(COLUMNS('^(title|claim|usage)_'), 0)
FROM ({members(labels=False)})
LEFT JOIN ({visit_summary_sql("web_visits")}) USING (member_id)
LEFT JOIN (
    SELECT member_id, count(icd_code) AS claim_count FROM claims GROUP BY member_id
) USING (member_id)
LEFT JOIN ({gap_statistics_sql("app_usage", "usage")}) USING (member_id)
"""

MERGE_LABELS = f"""
SELECT dataset, member_id, signup_date, churn, outreach, file_name, line_no,
       count(*) OVER member AS versions
FROM ({LOAD_CSV_DATASET}) WHERE table_name = 'churn_labels' AND member_id IS NOT NULL
WINDOW member AS (PARTITION BY dataset, member_id)
QUALIFY row_number() OVER (member ORDER BY file_name DESC, line_no DESC) = 1
"""
