"""DuckDB reference queries for the jobs in `exploration`."""

from holdfast.plans.shared_sql import (
    UTC_DATE,
    category_rows_sql,
    gap_statistics_sql,
    members,
    visit_summary_sql,
)

_ARM_COUNTS = """
count(*) FILTER (outreach = 0) AS n_no, count(*) FILTER (outreach = 0 AND churn = 1) AS churn_no,
count(*) FILTER (outreach = 1) AS n_yes, count(*) FILTER (outreach = 1 AND churn = 1) AS churn_yes
"""

_Z_SCORE = """
(churn_no / nullif(n_no, 0) - churn_yes / nullif(n_yes, 0)) / nullif(
    sqrt(avg(churn) * (1 - avg(churn)) * (1 / nullif(n_no, 0) + 1 / nullif(n_yes, 0))), 0) AS z
"""


def _with_p_value(query: str) -> str:
    """Add a two-sided p-value and verdict for `z`, using the midpoint rule on the normal tail."""
    return f"""
    SELECT * EXCLUDE (p), round(p, 3) AS p_value,
           if(p < 0.05, if(z > 0, 'reduces', 'increases'), 'no significant difference') AS verdict
    FROM (
        SELECT *, list_sum(list_transform(
            range(100000), lambda step: exp(-pow(abs(z) + (step + 0.5) / 10000, 2) / 2)
        )) / 10000 * sqrt(2 / pi()) AS p
        FROM ({query})
    )
    """


OUTREACH_EFFECT_REPORT = _with_p_value(f"""
SELECT {_ARM_COUNTS}, churn_no / nullif(n_no, 0) AS rate_no, churn_yes / nullif(n_yes, 0) AS rate_yes,
       nullif(corr(churn, outreach), 'NaN') AS correlation, {_Z_SCORE}
FROM churn_labels
""")

OUTREACH_EFFECT_BY_DIAGNOSIS = _with_p_value(f"""
SELECT icd_code, {_ARM_COUNTS}, {_Z_SCORE}
FROM (SELECT DISTINCT member_id, icd_code FROM claims) JOIN churn_labels USING (member_id)
WHERE icd_code IS NOT NULL GROUP BY icd_code
""")

CHURN_OUTREACH_CROSSTAB = """
SELECT outreach, count(*) AS members, nullif(avg(1 - churn), 0) AS share_stayed,
       nullif(avg(churn), 0) AS share_churned
FROM churn_labels GROUP BY outreach
"""

CLAIM_CODE_DISTRIBUTION = """
SELECT icd_code, count(*) AS claim_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, icd_code) AS rank
FROM claims WHERE icd_code IS NOT NULL GROUP BY icd_code
"""

_CHURN_AGGREGATES = """
count(*) AS members, count(*) FILTER (churn = 1) AS churners,
count(*) FILTER (outreach = 1) AS contacted, avg(churn) AS churn_rate
"""

CHURN_BY_SIGNUP_MONTH = f"""
SELECT coalesce(strftime(signup_date, '%Y-%m'), 'unknown') AS signup_month, {_CHURN_AGGREGATES},
       churn_rate / nullif((SELECT avg(churn) FROM churn_labels), 0) AS lift
FROM churn_labels GROUP BY signup_month
"""

_CLAIMS_OF_MEMBER = "FROM claims c WHERE c.member_id = l.member_id"

OUTREACH_EFFECT_ADJUSTED = _with_p_value(f"""
WITH described AS (
    SELECT churn, outreach,
           (SELECT length(bin(count(*))) FROM web_visits t WHERE t.member_id = l.member_id) AS v,
           (SELECT length(bin(count(*))) FROM app_usage t WHERE t.member_id = l.member_id) AS u,
           (SELECT list(DISTINCT icd_code ORDER BY icd_code) {_CLAIMS_OF_MEMBER}
            AND icd_code IN ('E11.9', 'I10', 'Z71.3')) AS codes
    FROM churn_labels l
), strata AS (
    SELECT {_ARM_COUNTS}, count(*) AS n, avg(churn) AS rate
    FROM described GROUP BY v, u, codes HAVING n_no > 0 AND n_yes > 0
)
SELECT count(*) AS strata, CAST(coalesce(sum(n), 0) AS BIGINT) AS members,
       sum((churn_no * n_yes - churn_yes * n_no) / n) / sum(n_no * n_yes / n) AS churn_reduction,
       sum(churn_yes * (n_no - churn_no) / n)
           / nullif(sum(churn_no * (n_yes - churn_yes) / n), 0) AS odds_ratio,
       sum(churn_no - n_no * rate)
           / nullif(sqrt(sum(n_no * n_yes * rate * (1 - rate) / (n - 1))), 0) AS z
FROM strata
""")

PRIORITY_COHORT_CHURN = f"""
SELECT has_diabetes, has_hypertension, has_diet_counseling, {_CHURN_AGGREGATES}
FROM (
    SELECT *, EXISTS ({_CLAIMS_OF_MEMBER} AND icd_code = 'E11.9') AS has_diabetes,
           EXISTS ({_CLAIMS_OF_MEMBER} AND icd_code = 'I10') AS has_hypertension,
           EXISTS ({_CLAIMS_OF_MEMBER} AND icd_code = 'Z71.3') AS has_diet_counseling
    FROM churn_labels l
) GROUP BY ALL
"""

VISITS_AROUND_DIAGNOSIS = f"""
WITH diagnoses AS (
    SELECT member_id, icd_code, diagnosis_date,
           count(*) FILTER (diagnosis_date - {UTC_DATE} BETWEEN 1 AND 7) AS earlier,
           count(*) FILTER ({UTC_DATE} - diagnosis_date BETWEEN 1 AND 7) AS later
    FROM (SELECT DISTINCT * FROM claims WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN web_visits USING (member_id) GROUP BY ALL
)
SELECT icd_code, count(*) AS diagnoses, CAST(sum(earlier) AS BIGINT) AS visits_before,
       CAST(sum(later) AS BIGINT) AS visits_after, count(*) FILTER (later > 0) AS diagnoses_followed
FROM diagnoses GROUP BY icd_code
"""

WEEKLY_ENGAGEMENT_BY_OUTCOME = f"""
WITH member_weeks AS (
    SELECT member_id, churn, DATE '2025-06-02' + CAST(7 * range AS INT) AS week_start
    FROM churn_labels, range(8)
), events AS (
    SELECT member_id AS actor, {UTC_DATE} AS day, 'visit' AS kind FROM web_visits
    UNION ALL
    SELECT member_id, {UTC_DATE}, 'session' FROM app_usage
)
SELECT week_start, churn, count(DISTINCT member_id) AS members,
       count(DISTINCT actor) AS active_members, count(*) FILTER (kind = 'visit') AS visit_count,
       count(*) FILTER (kind = 'session') AS session_count,
       active_members / members AS active_share
FROM member_weeks
LEFT JOIN events ON actor = member_id AND day BETWEEN week_start AND week_start + 6
GROUP BY week_start, churn
"""

FEATURE_SCREENING = f"""
WITH counts AS (
    SELECT kind, category, member_id, count(*) AS n FROM ({category_rows_sql()}) GROUP BY ALL
), matrix AS (
    SELECT kind, category, churn, coalesce(n, 0) AS value
    FROM (FROM churn_labels, (SELECT DISTINCT kind, category FROM counts))
    LEFT JOIN counts USING (kind, category, member_id)
), placed AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS place FROM matrix
    WINDOW by_value AS (PARTITION BY kind, category ORDER BY value)
)
SELECT kind, category, count(*) FILTER (value > 0) AS members_with,
       avg(value) FILTER (churn = 1) AS mean_churned, avg(value) FILTER (churn = 0) AS mean_stayed,
       nullif(corr(value, churn), 'NaN') AS correlation,
       (sum(place * churn) - sum(churn) * (sum(churn) + 1) / 2)
           / nullif(sum(churn) * sum(1 - churn), 0) AS roc_auc
FROM placed GROUP BY kind, category
"""

HOLDOUT_CATEGORY_DRIFT = f"""
SELECT *, train_rows / nullif(sum(train_rows) OVER (PARTITION BY kind), 0) AS train_share,
       test_rows / nullif(sum(test_rows) OVER (PARTITION BY kind), 0) AS test_share,
       if(test_rows = 0, 'train_only', if(train_rows = 0, 'test_only', 'both')) AS presence
FROM (
    SELECT kind, category, count(*) FILTER (trained) AS train_rows,
           count(*) FILTER (NOT trained) AS test_rows
    FROM (
        SELECT *, true AS trained FROM ({category_rows_sql()})
        UNION ALL SELECT *, false FROM ({category_rows_sql("test_")})
    ) GROUP BY ALL
)
"""


def _drift_features_sql(prefix: str) -> str:
    return f"""
    SELECT feature, coalesce(value, 0) AS value
    FROM (
        SELECT CAST(COLUMNS('title_|_median|_max') AS DOUBLE) FROM ({members(prefix)})
        LEFT JOIN ({visit_summary_sql(f"{prefix}web_visits")}) USING (member_id)
        LEFT JOIN ({gap_statistics_sql(f"{prefix}app_usage", "usage")}) USING (member_id)
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    """


HOLDOUT_FEATURE_DRIFT = f"""
SELECT feature, avg(value) FILTER (trained) AS train_mean,
       avg(value) FILTER (NOT trained) AS test_mean, max(abs(distance)) AS ks
FROM (
    SELECT *, count(*) FILTER (trained) OVER up_to / count(*) FILTER (trained) OVER whole
              - count(*) FILTER (NOT trained) OVER up_to / count(*) FILTER (NOT trained) OVER whole
              AS distance
    FROM (
        SELECT *, true AS trained FROM ({_drift_features_sql("")})
        UNION ALL SELECT *, false FROM ({_drift_features_sql("test_")})
    )
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
) GROUP BY feature
"""
