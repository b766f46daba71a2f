"""DuckDB reference queries for the jobs in `features`."""

from holdfast.plans.shared_sql import (
    UTC_DATE,
    gap_statistics_sql,
    event_gaps_sql,
    members,
    visit_summary_sql,
)

USAGE_GAP_FEATURES = gap_statistics_sql("app_usage", "usage")

VISIT_FEATURES = visit_summary_sql("web_visits")

VISIT_GAPS = f"""
SELECT member_id, seq, event_time, gap / 1e6 AS gap_seconds
FROM ({event_gaps_sql("web_visits")}) WHERE event_time IS NOT NULL
"""

PAGE_VISIT_COUNTS = """
SELECT member_id, title, count(*) AS visit_count
FROM web_visits WHERE member_id IS NOT NULL AND title IS NOT NULL GROUP BY ALL
"""

CLAIM_CODE_COUNTS = """
SELECT member_id, icd_code, count(*) AS claim_count
FROM claims WHERE member_id IS NOT NULL AND icd_code IS NOT NULL GROUP BY ALL
"""

MEMBER_CUSTOM_STATISTICS = f"""
WITH days AS (
    SELECT member_id, day,
           day - CAST(row_number() OVER (PARTITION BY member_id ORDER BY day) AS INT) AS streak
    FROM (SELECT DISTINCT member_id, {UTC_DATE} AS day FROM app_usage)
), streaks AS (
    SELECT member_id, CAST(sum(length) AS BIGINT) AS active_days, max(length) AS longest_streak
    FROM (SELECT member_id, streak, count(day) AS length FROM days GROUP BY ALL) GROUP BY ALL
), spreads AS (
    SELECT member_id, coalesce(mad(CAST(gap AS DOUBLE)) / 1e6, 0) AS gap_mad
    FROM ({event_gaps_sql("app_usage")}) GROUP BY ALL
)
SELECT * FROM streaks JOIN spreads USING (member_id)
"""


def _days_since_sql(table: str, date_expr: str) -> str:
    return f"""(
        SELECT CAST(DATE '2025-07-28' - max({date_expr}) AS INT) FROM {table} t
        WHERE t.member_id = l.member_id AND {date_expr} < DATE '2025-07-28'
    )"""


MEMBER_TENURE_RECENCY = f"""
SELECT member_id, CAST(DATE '2025-07-28' - signup_date AS INT) AS tenure_days,
       {_days_since_sql("claims", "diagnosis_date")} AS days_since_claim,
       {_days_since_sql("web_visits", UTC_DATE)} AS days_since_visit,
       {_days_since_sql("app_usage", UTC_DATE)} AS days_since_session
FROM churn_labels l
"""

WEEKLY_FEATURE_SNAPSHOTS = f"""
WITH mondays AS (
    SELECT DATE '2025-06-02' + CAST(7 * range AS INT) AS as_of FROM range(1, 9)
), activity AS (
    SELECT member_id, {UTC_DATE} AS day, title FROM web_visits
    UNION ALL BY NAME
    SELECT member_id, {UTC_DATE} AS day, epoch_us(event_time) AS opened FROM app_usage
    UNION ALL BY NAME
    SELECT member_id, diagnosis_date AS day, icd_code FROM claims
), seen AS (
    SELECT *, opened - lag(opened) OVER (PARTITION BY member_id, as_of ORDER BY opened) AS gap
    FROM activity JOIN mondays ON day < as_of WHERE member_id IS NOT NULL
)
SELECT member_id, as_of, count(title) AS title_count, count(DISTINCT title) AS title_nunique,
       count(icd_code) AS claim_count, coalesce(avg(gap) / 1e6, 0) AS usage_gap_mean,
       coalesce(median(CAST(gap AS DOUBLE)) / 1e6, 0) AS usage_gap_median,
       coalesce(max(gap) / 1e6, 0) AS usage_gap_max
FROM seen GROUP BY member_id, as_of
"""


def _mean_gaps_sql(table: str) -> str:
    return f"(SELECT member_id, avg(gap) / 1e6 AS mean FROM ({event_gaps_sql(table)}) GROUP BY ALL)"


IMPUTED_GAP_FEATURES = f"""
SELECT member_id,
       coalesce(v.mean, (SELECT median(mean) FROM {_mean_gaps_sql("web_visits")}), 0)
           AS visits_gap_mean,
       v.mean IS NULL AS visits_gap_missing,
       coalesce(u.mean, (SELECT median(mean) FROM {_mean_gaps_sql("app_usage")}), 0)
           AS usage_gap_mean,
       u.mean IS NULL AS usage_gap_missing
FROM ({members("test_")})
LEFT JOIN {_mean_gaps_sql("test_web_visits")} v USING (member_id)
LEFT JOIN {_mean_gaps_sql("test_app_usage")} u USING (member_id)
"""
