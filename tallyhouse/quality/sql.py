"""DuckDB SQL that states the result of each quality check. The tests compare the two."""

from tallyhouse.functions.sql import (
    CALENDAR,
    CALENDAR_COLUMNS,
    DECIMAL_PATTERN,
    DELIVERY_TIME,
    LANDING_OBJECTS,
    TRANSACTION_TIME,
    json_field_type,
    json_field_text,
    json_kind,
)
from tallyhouse.plans.sql import STORED_MEMBERS
from tallyhouse.schemas import (
    CATEGORY_COLUMNS,
    FACT,
    FEED_FIELDS,
    INT,
    NUMERIC_COLUMNS,
    NUMERIC_FIELDS,
    SILVER,
    TEXT,
    FeedField,
)


def _lenient_cast_sql(field: FeedField) -> str:
    text = json_field_text(field.name)
    number = f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN {text}::DOUBLE END"
    return f"TRY_CAST(trunc({number}) AS INT)" if field.kind == INT else number


def _is_recovered_sql(field: FeedField) -> str:
    kinds = "'string', 'decimal'" if field.kind == INT else "'string'"
    return f"({_lenient_cast_sql(field)} IS NOT NULL AND {json_field_type(field.name)} IN ({kinds}))::INT"


def _has_wrong_type_sql(field: FeedField) -> str:
    number = f"TRY_CAST({json_field_text(field.name)} AS DOUBLE)"
    is_no_int = f"TRY_CAST({number} AS INT) IS DISTINCT FROM {number}"
    misfit = is_no_int if field.kind == INT else "false"
    return f"({json_field_type(field.name)} IN ('string', 'boolean', 'object', 'array') OR {misfit})"


def _column_profile_sql(field: FeedField) -> str:
    name, is_text = field.column, field.kind == TEXT
    text, number = (
        (name, "NULL::DOUBLE") if is_text else ("NULL::VARCHAR", f"{name}::DOUBLE")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
           count(*) FILTER (isnan({number})) AS nan_rows,
           count(*) FILTER ({text} = '') AS empty_rows,
           count(DISTINCT {text}) + count(DISTINCT {number}) FILTER (NOT isnan({number}))
               AS distinct_values,
           min({number}) FILTER (isfinite({number})) AS min_value,
           max({number}) FILTER (isfinite({number})) AS max_value,
           max(length({text}))::INT AS max_length
    FROM bronze_transactions"""


def _format_columns(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in columns)


LANDING_LENIENT_CAST = f"""
SELECT line_id, {", ".join(f"{_lenient_cast_sql(f)} AS {f.column}" for f in NUMERIC_FIELDS)},
       {" + ".join(map(_is_recovered_sql, NUMERIC_FIELDS))} AS recovered_fields
FROM {LANDING_OBJECTS} WHERE doc IS NOT NULL
"""

LANDING_QUARANTINE = f"""
SELECT line_id, file_name,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN coalesce({json_field_text("TransactionID")}, '') = '' THEN 'missing_id'
            WHEN coalesce({json_field_text("AccountID")}, '') = '' THEN 'missing_account'
            WHEN {" OR ".join(map(_has_wrong_type_sql, NUMERIC_FIELDS))} THEN 'wrong_type'
            WHEN {TRANSACTION_TIME} IS NULL THEN 'bad_date' END AS reason,
       line_text
FROM (SELECT *, {json_field_text("TransactionDate")} AS transaction_date FROM {LANDING_OBJECTS})
WHERE reason IS NOT NULL
"""

LANDING_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT *, {[field.name for field in FEED_FIELDS]} AS declared
    FROM {LANDING_OBJECTS} WHERE doc IS NOT NULL
),
fields AS (
    SELECT file_name, declared, entry.key AS field_name, {json_kind("entry.value")} AS json_kind
    FROM objects, json_each(doc) entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY line_id, entry.key)
    UNION ALL
    SELECT file_name, declared,
           unnest([name FOR name IN declared IF NOT list_contains(json_keys(doc), name)]), 'missing'
    FROM objects
)
SELECT file_name, field_name, json_kind, list_contains(declared, field_name) AS is_declared,
       count(*) AS line_count
FROM fields GROUP BY ALL
"""

DEDUP_STATS = """
SELECT batch_id, sum(copies)::BIGINT AS rows_before,
       count(DISTINCT [transaction_id]) AS rows_after, rows_before - rows_after AS rows_removed,
       rows_before - count(*) AS identical_copies
FROM (SELECT *, count(*) AS copies FROM bronze_transactions GROUP BY ALL)
GROUP BY batch_id
"""

_CONFLICTING_COLUMNS = _format_columns(
    "CASE WHEN count(DISTINCT [{0}]) > 1 THEN '{0}' END", SILVER.names[1:]
)

CONFLICTING_DUPLICATES = f"""
SELECT transaction_id, count(*) AS deliveries,
       count(DISTINCT ({", ".join(SILVER.names[1:])})) AS versions,
       count(DISTINCT batch_id) AS batches, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM bronze_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING versions > 1
"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, FEED_FIELDS))

BATCH_QUALITY_REPORT = f"""
SELECT batch_id, count(*) AS row_count, count(*) - count(transaction_id) AS null_ids,
       count(*) - count(account_id) AS null_accounts,
       5 * count(*) - {_format_columns("count({0}) FILTER (NOT isnan({0}))", NUMERIC_COLUMNS, " - ")}
           AS filled_numbers,
       5 * count(*) - {_format_columns("count({0})", CATEGORY_COLUMNS, " - ")} AS filled_categories,
       count(*) - count(transaction_date) AS null_dates,
       count(transaction_date) - count(time) AS unreadable_dates,
       count(*) FILTER (year(time) NOT BETWEEN 2019 AND 2030) AS dates_outside_calendar
FROM (SELECT *, {TRANSACTION_TIME} AS time FROM bronze_transactions)
GROUP BY batch_id
"""

DELIVERY_LAGS = f"""(
    SELECT *, ({TRANSACTION_TIME})::DATE AS transaction_day,
           ({DELIVERY_TIME})::DATE AS delivery_date, delivery_date - transaction_day AS lag_days
    FROM bronze_transactions WHERE lag_days IS NOT NULL
)"""

LATE_ARRIVAL_REPORT = f"""
SELECT delivery_date, count(*) AS row_count, count(*) FILTER (lag_days > 1) AS late_rows,
       count(*) FILTER (lag_days < 0) AS future_rows, max(lag_days)::INT AS max_lag_days,
       count(DISTINCT transaction_day) FILTER (lag_days > 1) AS reopened_days
FROM {DELIVERY_LAGS} GROUP BY delivery_date
"""

FACT_ORPHAN_KEYS = f"""
SELECT dimension, key_value, count(*) AS fact_rows FROM (
    SELECT 'dim_date' AS dimension, date_key::VARCHAR AS key_value
    FROM fact_published ANTI JOIN {CALENDAR} USING (date_key)
    UNION ALL SELECT 'dim_customer', customer_key
    FROM fact_published ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'dim_transaction_type', transaction_type_key
    FROM fact_published ANTI JOIN dim_transaction_type USING (transaction_type_key)
    UNION ALL SELECT 'dim_location', location_key
    FROM fact_published ANTI JOIN dim_location USING (location_key)
    UNION ALL SELECT 'dim_junk', junk_key FROM fact_published ANTI JOIN dim_junk USING (junk_key)
)
GROUP BY ALL
"""

JUNK_KEY_COLLISIONS = """
WITH arriving AS (
    SELECT coalesce(channel, 'Unknown') AS channel, coalesce(merchant_id, 'Unknown') AS merchant_id,
           count(*) AS bronze_rows
    FROM bronze_transactions GROUP BY ALL
),
pairs AS (
    SELECT channel, merchant_id, md5(channel || '|' || merchant_id) AS computed_key,
           coalesce(bronze_rows, 0) AS bronze_rows, junk_key IS NOT NULL AS is_stored
    FROM arriving FULL JOIN dim_junk USING (channel, merchant_id)
)
SELECT channel, merchant_id, computed_key AS junk_key,
       count(*) OVER (PARTITION BY computed_key) AS pairs_with_key, bronze_rows, is_stored
FROM pairs QUALIFY pairs_with_key > 1
"""

DIMENSION_SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, spelling,
           regexp_replace(trim(lower(nfc_normalize(spelling)), ' '), ' +', ' ', 'g') AS normal_form,
           count(*) AS row_count
    FROM bronze_transactions UNPIVOT (spelling FOR column_name IN ({", ".join(CATEGORY_COLUMNS)}))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (
    PARTITION BY column_name, normal_form ORDER BY row_count DESC, spelling) AS preferred_spelling
FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) > 1
"""

_CHANGED_COLUMNS = _format_columns(
    "CASE WHEN bool_or(p.{0} IS DISTINCT FROM s.{0}) THEN '{0}' END", FACT.names[1:]
)

MERGE_CHANGE_FEED = f"""
WITH matches AS (
    SELECT transaction_id, count(*) AS matched, concat_ws(',', {_CHANGED_COLUMNS}) AS changed
    FROM fact_staged s JOIN fact_published p USING (transaction_id) GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN matched IS NULL THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END
           AS action,
       coalesce(matched, 0) AS matched_rows, coalesce(changed, '') AS changed_columns
FROM fact_staged LEFT JOIN matches USING (transaction_id)
"""

SILVER_FACT_RECONCILIATION = """
WITH counts AS (
    SELECT transaction_id, coalesce(s.n, 0) AS silver_rows, coalesce(f.n, 0) AS fact_rows
    FROM (SELECT transaction_id, count(*) AS n FROM silver_history GROUP BY ALL) s
    FULL JOIN (SELECT transaction_id, count(*) AS n FROM fact_published GROUP BY ALL) f
        USING (transaction_id)
    WHERE transaction_id IS NOT NULL
),
agreeing AS (
    SELECT transaction_id FROM fact_published JOIN silver_history USING (
        transaction_id, transaction_amount, transaction_duration, account_balance, login_attempts)
)
SELECT * FROM (
    SELECT transaction_id,
           CASE WHEN fact_rows = 0 THEN 'missing_in_fact'
                WHEN silver_rows = 0 THEN 'missing_in_silver'
                WHEN fact_rows > 1 THEN 'repeated_in_fact'
                WHEN transaction_id NOT IN (FROM agreeing) THEN 'measures_differ' END AS finding,
           silver_rows, fact_rows
    FROM counts
)
WHERE finding IS NOT NULL
"""

DIMENSION_KEY_AUDIT = f"""
SELECT dimension, member_key,
       CASE WHEN member_key IS NULL THEN 'null_key'
            WHEN count(*) FILTER (md5(member) IS DISTINCT FROM member_key) > 0 THEN 'wrong_key'
            WHEN count(*) > 1 THEN 'repeated_key' END AS finding,
       count(*) AS stored_rows
FROM {STORED_MEMBERS} GROUP BY dimension, member_key HAVING finding IS NOT NULL
"""

CALENDAR_COVERAGE = f"""
WITH runs AS (
    SELECT logical_date::DATE - 1 AS date, bool_or(run_state = 'success') AS succeeded
    FROM batch_runs WHERE logical_date::DATE - DATE '2026-05-07' BETWEEN 0 AND 999 GROUP BY ALL
), counted AS (
    SELECT date_key, date, count(junk_key) AS fact_rows
    FROM {CALENDAR} LEFT JOIN fact_published USING (date_key) GROUP BY ALL
), days AS (
    SELECT *, median(fact_rows) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) usual
    FROM counted LEFT JOIN runs USING (date)
)
SELECT *, gap_reason IS NOT NULL AS is_gap FROM (
    SELECT {CALENDAR_COLUMNS}, fact_rows, usual AS usual_rows, CASE
        WHEN succeeded IS NOT TRUE AND date >= (SELECT min(date) FROM runs)
             AND date < (SELECT max(date) FROM days WHERE succeeded AND fact_rows > 0)
        THEN 'no_successful_run'
        WHEN fact_rows < 0.2 * usual AND usual - fact_rows > 4 * sqrt(usual) THEN 'low_volume'
    END AS gap_reason
    FROM days
)
"""
