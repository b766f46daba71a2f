"""DuckDB reference queries for the jobs in `texts`."""

from holdfast.plans.shared_sql import UTC_DATE, VISIT_TEXT, text_vectors_sql

# Mask characters outside printable ASCII before lowercasing, so only ASCII case is ignored.
_MENTIONS_TERMS = f"""
regexp_matches(lower(regexp_replace({VISIT_TEXT}, '[^ -~]', '?', 'g')),
               '(^|[^a-z0-9])(' || terms || ')($|[^a-z0-9])')
"""

VISIT_TEXT_DICTIONARY = f"""
SELECT {VISIT_TEXT} AS visit_text, count(*) AS visit_count,
       count(DISTINCT member_id) AS member_count
FROM web_visits GROUP BY ALL
"""

EMBED_VISIT_TEXTS = text_vectors_sql(f"({VISIT_TEXT_DICTIONARY})")

MEMBER_EMBEDDING_STATS = f"""
WITH numbers AS (
    SELECT member_id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS position
    FROM web_visits JOIN ({EMBED_VISIT_TEXTS}) ON visit_text = {VISIT_TEXT}
    WHERE member_id IS NOT NULL
), dimensions AS (
    SELECT member_id, position, count(*) AS visit_count, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS deviation
    FROM numbers GROUP BY ALL
)
SELECT member_id, visit_count, list(mean ORDER BY position) AS emb_mean,
       list(deviation ORDER BY position) AS emb_std
FROM dimensions GROUP BY ALL
"""

MEMBER_TOPIC_EXPOSURE = f"""
WITH topics(topic, terms) AS (VALUES
    ('nutrition', 'nutrition|diet|fiber'),
    ('activity', 'exercise|cardio|strength'),
    ('sleep', 'sleep|apnea'),
    ('stress', 'stress|mindfulness|meditation'),
    ('diabetes', 'diabetes|glucose|insulin|hba1c'),
    ('heart', 'heart|hypertension|cholesterol|blood pressure')
)
SELECT member_id, topic, count(*) FILTER ({_MENTIONS_TERMS}) AS visit_count,
       visit_count / count(*) AS visit_share
FROM web_visits, topics WHERE member_id IS NOT NULL
GROUP BY member_id, topic HAVING visit_count > 0
"""

COHORT_CONTENT_GAPS = f"""
WITH conditions(icd_code, terms) AS (VALUES
    ('E11.9', 'diabetes|glucose|insulin|hba1c'),
    ('I10', 'hypertension|blood pressure'),
    ('Z71.3', 'nutrition|diet|fiber')
), diagnoses AS (
    SELECT member_id, icd_code, terms, min(diagnosis_date) AS first_diagnosis
    FROM claims JOIN conditions USING (icd_code)
    WHERE member_id IS NOT NULL AND diagnosis_date IS NOT NULL GROUP BY ALL
), visits AS (
    SELECT *, {UTC_DATE} >= first_diagnosis AND {_MENTIONS_TERMS} AS relevant
    FROM diagnoses LEFT JOIN web_visits USING (member_id)
)
SELECT member_id, icd_code, first_diagnosis, count(*) FILTER (relevant) AS relevant_visits,
       min(event_time) FILTER (relevant) AS first_relevant_visit
FROM visits GROUP BY ALL
"""
