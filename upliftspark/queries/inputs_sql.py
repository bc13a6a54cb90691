"""DuckDB SQL for the input queries. CSV text is tokenized, then numbered by record and field."""

TABLE_COLUMNS = {
    "churn_labels": ["member_id", "signup_date", "churn", "outreach"],
    "app_usage": ["member_id", "ts"],
    "claims": ["member_id", "diagnosis_date", "icd_code"],
    "web_visits": ["member_id", "ts", "url", "title", "description"],
    "scoring_members": ["member_id", "signup_date"],
    "scoring_app_usage": ["member_id", "ts"],
    "scoring_claims": ["member_id", "diagnosis_date", "icd_code"],
    "scoring_web_visits": ["member_id", "ts", "url", "title", "description"],
}

# One row per CSV field in the input's schema, with raw text, null-normalized value and error flag.
CSV_FIELDS = r"""
    WITH tokens AS (
        SELECT file_id, file_name, unnest(pieces) AS token,
               generate_subscripts(pieces, 1) AS token_no
        FROM (SELECT *, regexp_extract_all(
                         csv_text || if(suffix(csv_text, chr(10)), '', chr(10)),
                         '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS pieces
              FROM csv_files)),
    counted AS (
        SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS field,
               count(*) FILTER (suffix(token, chr(10))) OVER (
                   PARTITION BY file_id ORDER BY token_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
        FROM tokens),
    cells AS (
        SELECT file_id, file_name, record_no,
               row_number() OVER (PARTITION BY file_id, record_no ORDER BY token_no) AS field_no,
               if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field) AS raw_value
        FROM counted),
    headers AS (SELECT file_id, field_no, raw_value AS column_name FROM cells WHERE record_no = 0)
    SELECT file_id, file_name, record_no, column_name, raw_value,
           if(raw_value IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, raw_value) AS content,
           CASE WHEN column_name IN ('churn', 'outreach') THEN raw_value NOT IN ('0', '1')
                WHEN content IS NULL THEN false
                WHEN column_name = 'member_id' THEN
                    NOT regexp_full_match(content, '-?\d+') OR try_cast(content AS BIGINT) IS NULL
                WHEN column_name IN ('signup_date', 'timestamp', 'diagnosis_date') THEN
                    NOT regexp_full_match(content, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                    OR try_strptime(content, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NULL
                ELSE false END AS is_bad
    FROM cells JOIN headers USING (file_id, field_no)
    WHERE record_no > 0 AND (column_name = 'member_id' OR list_contains(
        CASE WHEN file_name LIKE '%churn_labels.csv' THEN ['signup_date', 'churn', 'outreach']
             WHEN file_name LIKE '%members.csv' THEN ['signup_date']
             WHEN file_name LIKE '%app_usage.csv' THEN ['timestamp']
             WHEN file_name LIKE '%claims.csv' THEN ['diagnosis_date', 'icd_code']
             ELSE ['timestamp', 'url', 'title', 'description'] END, column_name))"""

CSV_RECORDS = f"""
    SELECT file_id, file_name,
           try_cast(max(content) FILTER (column_name = 'member_id') AS BIGINT) AS member_id,
           try_cast(max(content) FILTER (
               column_name IN ('signup_date', 'timestamp', 'diagnosis_date')) AS TIMESTAMP) AS ts,
           try_cast(max(content) FILTER (column_name = 'churn') AS INT) AS churn,
           try_cast(max(content) FILTER (column_name = 'outreach') AS INT) AS outreach,
           max(content) FILTER (column_name = 'icd_code') AS icd_code,
           max(content) FILTER (column_name = 'url') AS url,
           max(content) FILTER (column_name = 'title') AS title,
           max(content) FILTER (column_name = 'description') AS description,
           bool_or(is_bad) AS is_bad
    FROM ({CSV_FIELDS}) GROUP BY file_id, file_name, record_no"""

LOAD_TRAINING_CSV = f"""
    SELECT * EXCLUDE (is_bad) FROM ({CSV_RECORDS}) WHERE NOT is_bad AND file_name LIKE 'train/%'"""

LOAD_SCORING_CSV = f"""
    SELECT * EXCLUDE (is_bad, churn, outreach) FROM ({CSV_RECORDS})
    WHERE NOT is_bad AND file_name LIKE 'test/%'"""

CSV_REJECTED_VALUES = f"""
    SELECT file_id, file_name, column_name, raw_value, count(*) AS records
    FROM ({CSV_FIELDS}) WHERE is_bad GROUP BY ALL"""

DATA_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {len(columns)} AS column_count,
           {" + ".join(f"count(*) FILTER ({name} IS NULL)" for name in columns)} AS null_values,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
    FROM {table}""" for table, columns in TABLE_COLUMNS.items())

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           count(*) FILTER ({name} IS NULL) AS null_count, count(*) AS row_count,
           null_count / row_count AS null_share
    FROM {table} HAVING null_count > 0"""
    for table, columns in TABLE_COLUMNS.items()
    for name in columns
)

ROSTER_LOG_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{prefix}{log}' AS log_name, count(*) AS row_count,
           count(*) - count(entry.member_id) AS null_id_rows,
           count(entry.member_id) - count(roster.member_id) AS off_roster_rows,
           count(roster.member_id) AS matched_rows,
           count(DISTINCT entry.member_id) - count(DISTINCT roster.member_id) AS off_roster_members,
           count(DISTINCT roster.member_id) AS covered_members,
           (SELECT count(*) FROM {roster_table}) - covered_members AS silent_members
    FROM {prefix}{log} AS entry
    LEFT JOIN {roster_table} AS roster ON entry.member_id = roster.member_id"""
    for prefix, roster_table in (("", "churn_labels"), ("scoring_", "scoring_members"))
    for log in ("app_usage", "claims", "web_visits")
)
