"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

Each reference query defines a job's exact expected output in single-node SQL, over views named
after the tables. Jobs never run these queries; the tests compare each job's output against them.
"""

from holdfast.dataset import ACTIVITY_TABLES

VISIT_TEXT = "coalesce(title, '') || ' ' || coalesce(description, '')"
UTC_DATE = "CAST(make_timestamp(epoch_us(event_time)) AS DATE)"

RANKED = """
SELECT *, row_number() OVER best_first AS rank,
       CAST(sum(churn) OVER best_first AS BIGINT) AS captured
FROM scored_members
WINDOW best_first AS (ORDER BY prioritization_score DESC, member_id)
"""

POPULATION = """
SELECT count(*) AS members, count(*) FILTER (churn = 1) AS churners FROM scored_members
"""


def members(prefix: str = "", labels: bool = True) -> str:
    """Build a query for the distinct member IDs across a dataset's tables."""
    tables = [*ACTIVITY_TABLES, *(["churn_labels"] if labels else [])]
    return " UNION ".join(
        f"SELECT member_id FROM {prefix}{table} WHERE member_id IS NOT NULL"
        for table in tables
    )


def event_gaps_sql(table: str) -> str:
    """Build a query for each member's events, with the microseconds since their previous event."""
    return f"""
    SELECT member_id, event_time, row_number() OVER history AS seq,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER history AS gap
    FROM {table} WHERE member_id IS NOT NULL
    WINDOW history AS (PARTITION BY member_id ORDER BY event_time NULLS LAST)
    """


def gap_statistics_sql(table: str, prefix: str) -> str:
    """Build a query for each member's six gap features."""
    return f"""
    SELECT member_id,
           coalesce(avg(gap) / 1e6, 0) AS {prefix}_gap_mean,
           coalesce(median(CAST(gap AS DOUBLE)) / 1e6, 0) AS {prefix}_gap_median,
           coalesce(min(gap) / 1e6, 0) AS {prefix}_gap_min,
           coalesce(max(gap) / 1e6, 0) AS {prefix}_gap_max,
           if(count(gap) >= 3 AND max(excess) > 0, skewness(excess), 0) AS {prefix}_gap_skew,
           if(count(gap) >= 4 AND max(excess) > 0, kurtosis(excess), 0) AS {prefix}_gap_kurt
    FROM (SELECT *, gap - min(gap) OVER (PARTITION BY member_id) AS excess FROM ({event_gaps_sql(table)}))
    GROUP BY member_id
    """


def visit_summary_sql(table: str) -> str:
    """Build a query for each member's title counts and visit gap features."""
    return f"""
    SELECT * FROM (
        SELECT member_id, count(title) AS title_count, count(DISTINCT title) AS title_nunique
        FROM {table} GROUP BY member_id
    ) JOIN ({gap_statistics_sql(table, "visits")}) USING (member_id)
    """


def category_rows_sql(prefix: str = "") -> str:
    """Build a query that unions non-null visit titles and claim codes into a common schema."""
    return f"""
    SELECT 'page' AS kind, title AS category, member_id
    FROM {prefix}web_visits WHERE title IS NOT NULL
    UNION ALL
    SELECT 'icd_code', icd_code, member_id FROM {prefix}claims WHERE icd_code IS NOT NULL
    """


def text_vectors_sql(relation: str) -> str:
    """Build a query for each `visit_text`'s in-vocabulary word count and word-vector embedding."""
    return f"""
    WITH words AS (
        SELECT visit_text, lower(unnest(regexp_extract_all(visit_text, '[A-Za-z0-9]+'))) AS word
        FROM {relation}
    ), totals AS (
        SELECT visit_text, position, CAST(sum(uses) AS BIGINT) AS known_words,
               sum(uses * CAST(value AS DOUBLE)) AS total
        FROM (
            SELECT visit_text, uses, unnest(embedding) AS value,
                   generate_subscripts(embedding, 1) AS position
            FROM (SELECT *, count(*) AS uses FROM words GROUP BY ALL) JOIN word_vectors USING (word)
        ) GROUP BY ALL
    ), sums AS (
        SELECT visit_text, max(known_words) AS known_words, sqrt(sum(total * total)) AS norm,
               list(total ORDER BY position) AS totals
        FROM totals GROUP BY visit_text
    )
    SELECT visit_text, coalesce(known_words, 0) AS known_words,
           if(norm > 0, list_transform(totals, lambda total: total / norm),
              list_resize(CAST([] AS DOUBLE[]), 384, 0)) AS embedding
    FROM {relation} LEFT JOIN sums USING (visit_text)
    """
