"""DuckDB reference queries that define the exact expected results of the jobs in `datasets`."""

from holdfast.dataset import ACTIVITY_TABLES
from holdfast.plans.shared_sql import UTC_DATE, members
from holdfast.sources.schemas import DATASET_PREFIXES, DATASET_SCHEMAS

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'

LOAD_CSV_DATASET = rf"""
WITH layouts(table_name, names) AS (VALUES
    ('web_visits', ['member_id', 'url', 'title', 'description', 'event_time']),
    ('app_usage', ['member_id', 'event_type', 'event_time']),
    ('claims', ['member_id', 'icd_code', 'diagnosis_date']),
    ('churn_labels', ['member_id', 'signup_date', 'churn', 'outreach'])
), lines AS (
    SELECT file_name, line_no, split_part(file_name, '/', -1) AS base,
           if(starts_with(base, 'test_'), 'test', 'train') AS dataset,
           regexp_replace(base, '^test_|\.csv$', '', 'g') AS table_name,
           regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+') AS closed,
           list_transform(
               regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
               lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           ) AS fields
    FROM csv_lines WHERE line_no <> 1
), records AS (
    SELECT *, CASE WHEN closed AND len(fields) = len(names)
                   THEN map(names, list_transform(fields, lambda f: if(f IN {_NULL_TOKENS}, NULL, f)))
              END AS texts
    FROM lines LEFT JOIN layouts USING (table_name)
), checked AS (
    SELECT *, coalesce(texts['diagnosis_date'], texts['signup_date']) AS day,
           CASE WHEN texts IS NULL THEN 'malformed'
                WHEN (texts['member_id'] IS NULL
                      OR regexp_full_match(texts['member_id'], '\d+')
                      AND TRY_CAST(texts['member_id'] AS BIGINT) IS NOT NULL)
                 AND (day IS NULL
                      OR regexp_full_match(day, '\d{{4}}-\d\d-\d\d')
                      AND year(TRY_CAST(day AS DATE)) > 0)
                 AND (texts['event_time'] IS NULL
                      OR regexp_full_match(
                          texts['event_time'],
                          '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                      AND year(TRY_CAST(texts['event_time'] AS TIMESTAMP)) > 0)
                 AND coalesce(texts['churn'], '0') IN ('0', '1')
                 AND coalesce(texts['outreach'], '0') IN ('0', '1') THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM records
)
SELECT file_name, line_no, dataset, table_name, status,
       CAST(kept['member_id'] AS BIGINT) AS member_id, kept['event_type'] AS event_type,
       kept['url'] AS url, kept['title'] AS title, kept['description'] AS description,
       CAST(kept['event_time'] || '+00' AS TIMESTAMPTZ) AS event_time,
       kept['icd_code'] AS icd_code, CAST(kept['diagnosis_date'] AS DATE) AS diagnosis_date,
       CAST(kept['signup_date'] AS DATE) AS signup_date,
       CAST(kept['churn'] AS INT) AS churn, CAST(kept['outreach'] AS INT) AS outreach
FROM (SELECT *, CASE WHEN status = 'ok' THEN texts END AS kept FROM checked)
"""

_ALL_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{dataset}' AS dataset, '{table}' AS table_name, * FROM {prefix}{table}"
    for dataset, prefix in DATASET_PREFIXES.items()
    for table in DATASET_SCHEMAS
)

EXPORT_AND_RELOAD_DATASET = f"""
SELECT dataset, table_name, member_id,
       if(event_type IN {_NULL_TOKENS}, NULL, event_type) AS event_type,
       if(url IN {_NULL_TOKENS}, NULL, url) AS url,
       if(title IN {_NULL_TOKENS}, NULL, title) AS title,
       if(description IN {_NULL_TOKENS}, NULL, description) AS description,
       event_time,
       if(icd_code IN {_NULL_TOKENS}, NULL, icd_code) AS icd_code,
       diagnosis_date, signup_date, churn, outreach
FROM ({_ALL_ROWS})
"""


def _failure_conditions(prefix: str, table: str) -> dict[str, str]:
    """Map each of a table's quality checks to the SQL predicate that matches failing rows."""
    checks = {
        f"null_{column}": f"{column} IS NULL" for column in DATASET_SCHEMAS[table].names
    }
    if table in ACTIVITY_TABLES:
        day = "diagnosis_date" if table == "claims" else UTC_DATE
        checks["repeated_row"] = "copy > 1"
        checks["outside_window"] = (
            f"{day} NOT BETWEEN DATE '2025-06-02' AND DATE '2025-07-27'"
        )
        checks["no_label"] = (
            f"member_id NOT IN (SELECT member_id FROM {prefix}churn_labels)"
        )
        checks["no_label"] += " AND member_id IS NOT NULL"
    else:
        other_labels_table = "churn_labels" if prefix else "test_churn_labels"
        checks["no_activity"] = f"member_id NOT IN ({members(prefix, labels=False)})"
        checks["in_both_datasets"] = (
            f"member_id IN (SELECT member_id FROM {other_labels_table})"
        )
    if table == "app_usage":
        checks["not_session"] = "event_type <> 'session'"
    return checks


DATASET_QUALITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{prefix}{table}' AS table_name, '{check}' AS check_name, count(*) AS total_rows,
           count(*) FILTER ({condition}) AS failed_rows
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {", ".join(schema.names)}) AS copy
        FROM {prefix}{table}
    )
    """
    for prefix in DATASET_PREFIXES.values()
    for table, schema in DATASET_SCHEMAS.items()
    for check, condition in _failure_conditions(prefix, table).items()
)

MEMBER_SOURCE_COVERAGE = f"""
SELECT *, in_visits OR in_usage OR in_claims AS in_universe
FROM (
    SELECT member_id,
           EXISTS (FROM web_visits t WHERE t.member_id = m.member_id) AS in_visits,
           EXISTS (FROM app_usage t WHERE t.member_id = m.member_id) AS in_usage,
           EXISTS (FROM claims t WHERE t.member_id = m.member_id) AS in_claims,
           EXISTS (FROM churn_labels t WHERE t.member_id = m.member_id) AS in_labels
    FROM ({members()}) m
)
"""

CLASS_BALANCE = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS members,
           count(*) FILTER (churn IS NULL) AS unlabelled, count(*) FILTER (churn = 1) AS churners,
           members - churners AS non_churners, churners / nullif(members, 0) AS churn_rate,
           non_churners / nullif(churners, 0) AS positive_weight
    FROM ({members(prefix)}) LEFT JOIN {prefix}churn_labels USING (member_id)
    """ for dataset, prefix in DATASET_PREFIXES.items())
