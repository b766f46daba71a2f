"""DuckDB reference queries that define the exact expected results of the jobs in `evaluation`."""

from holdfast.plans.shared_sql import POPULATION, RANKED


def _segment_auc_sql(scored_sql: str) -> str:
    """Build a query for ROC AUC per `segment_kind` and `segment` from churners' mid-rank sums."""
    return f"""
    SELECT segment_kind, segment, count(*) AS members, count(*) FILTER (churn = 1) AS churners,
           (sum(place * churn) - churners * (churners + 1) / 2)
               / nullif(churners * (members - churners), 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS place FROM ({scored_sql})
        WINDOW by_score AS (PARTITION BY segment_kind, segment ORDER BY prioritization_score)
    )
    GROUP BY segment_kind, segment
    """


_OVERALL_SEGMENT = (
    "SELECT *, 'all' AS segment_kind, 'all' AS segment FROM scored_members"
)

ROC_AUC = f"""
SELECT churners AS positives, members - churners AS negatives,
       (SELECT roc_auc FROM ({_segment_auc_sql(_OVERALL_SEGMENT)})) AS roc_auc
FROM ({POPULATION})
"""

AUC_BY_SEGMENT = _segment_auc_sql("""
SELECT *, 'outreach' AS segment_kind, CAST(outreach AS VARCHAR) AS segment FROM scored_members
UNION ALL
SELECT *, 'signup_year', coalesce(CAST(year(signup_date) AS VARCHAR), 'unknown') FROM scored_members
""")

CLASSIFICATION_REPORT = """
WITH outcomes AS (
    SELECT churn, CAST(prioritization_score > 0.5 AS INT) AS guess FROM scored_members
), classes AS (
    SELECT CAST(class AS VARCHAR) AS label,
           coalesce(avg(CAST(churn = class AS INT)) FILTER (guess = class), 0) AS "precision",
           coalesce(avg(CAST(guess = class AS INT)) FILTER (churn = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (churn = class) AS support
    FROM outcomes, (SELECT churn AS class FROM outcomes UNION SELECT guess FROM outcomes)
    GROUP BY class
)
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, avg(CAST(churn = guess AS INT)), count(*) FROM outcomes
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), CAST(sum(support) AS BIGINT)
FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), CAST(sum(support) AS BIGINT)
FROM classes
"""

PUBLISH_METRICS = f"""
WITH report AS ({CLASSIFICATION_REPORT})
SELECT 'roc_auc' AS metric, 'all' AS label, roc_auc AS metric_value FROM ({ROC_AUC})
UNION ALL
SELECT 'accuracy', 'all', f1 FROM report WHERE label = 'accuracy'
UNION ALL
SELECT unnest(['precision', 'recall', 'f1', 'support']), label,
       unnest(["precision", recall, f1, support])
FROM report WHERE label <> 'accuracy'
"""

THRESHOLD_CURVE = f"""
SELECT threshold, tp, fp, churners - tp AS fn, members - churners - fp AS tn,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision"
FROM (
    SELECT prioritization_score AS threshold, min(captured - churn) AS tp, min(rank) - 1 - tp AS fp
    FROM ({RANKED}) GROUP BY threshold
), ({POPULATION})
"""

CUMULATIVE_CAPTURE = f"""
SELECT rank, member_id, churn, captured, churners - captured AS missed,
       captured / nullif(churners, 0) AS capture_rate
FROM ({RANKED}), ({POPULATION})
"""

PRECISION_LIFT_AT_K = f"""
SELECT *, captured / nullif(k, 0) AS precision_at_k, churners / nullif(members, 0) AS base_rate,
       precision_at_k / nullif(base_rate, 0) AS lift_at_k
FROM (
    SELECT *, (SELECT count(*) FROM ({RANKED}) WHERE churn = 1 AND rank <= k) AS captured
    FROM (SELECT *, CAST(floor(CAST(0.29 AS DOUBLE) * members) AS BIGINT) AS k FROM ({POPULATION}))
)
"""

RISK_DECILE_REPORT = f"""
SELECT CAST(10 * (rank - 1) // p.members + 1 AS INT) AS decile, count(*) AS members,
       count(*) FILTER (churn = 1) AS churners, avg(prioritization_score) AS mean_score,
       avg(churn) AS churn_rate, avg(churn) / nullif(max(p.churners / p.members), 0) AS lift,
       max(captured / nullif(p.churners, 0)) AS capture_rate,
       avg(churn) FILTER (outreach = 0) AS rate_no, avg(churn) FILTER (outreach = 1) AS rate_yes
FROM ({RANKED}), ({POPULATION}) p GROUP BY decile
"""
