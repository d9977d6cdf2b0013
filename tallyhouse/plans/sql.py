"""DuckDB reference queries that the tests compare with the output of each load job."""

from tallyhouse.functions.sql import (
    AMOUNT,
    CALENDAR,
    CALENDAR_COLUMNS,
    TRANSACTION_TIME,
)
from tallyhouse.reports.sql import CUSTOMERS
from tallyhouse.schemas import (
    BRONZE,
    FACT,
    COLUMN_TO_FEED_NAME,
    MEASURE_COLUMNS,
    SILVER,
    TABLE_SCHEMAS,
)
from tallyhouse.sources.sql import LANDING_RECORDS


def _order_by_desc(columns: list[str]) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def latest_versions_sql(bronze: str, per: str = "transaction_id") -> str:
    return f"""(
        SELECT * FROM {bronze} QUALIFY 1 = row_number() OVER (
            PARTITION BY {per} ORDER BY {_order_by_desc(["batch_id", *BRONZE.names])})
    )"""


def cleaned_sql(bronze: str) -> str:
    return f"""(
        SELECT * REPLACE (
            coalesce(if(isnan(transaction_amount), 0, transaction_amount), 0)
                AS transaction_amount,
            coalesce(if(isnan(account_balance), 0, account_balance), 0) AS account_balance,
            coalesce(transaction_duration, 0) AS transaction_duration,
            coalesce(customer_age, 0) AS customer_age,
            coalesce(login_attempts, 0) AS login_attempts,
            coalesce(transaction_type, 'Unknown') AS transaction_type,
            coalesce(channel, 'Unknown') AS channel,
            coalesce(location, 'Unknown') AS location,
            coalesce(merchant_id, 'Unknown') AS merchant_id,
            coalesce(customer_occupation, 'Unknown') AS customer_occupation,
            {TRANSACTION_TIME} AS transaction_date)
        FROM {bronze}
    )"""


def fact_rows(silver: str) -> str:
    return f"""(
        SELECT transaction_id, md5(account_id) AS customer_key,
               md5(transaction_type) AS transaction_type_key,
               strftime(transaction_date, '%Y%m%d')::INT AS date_key,
               md5(location) AS location_key, md5(channel || '|' || merchant_id) AS junk_key,
               transaction_amount, transaction_duration, account_balance, login_attempts
        FROM {silver}
    )"""


def merged_fact_sql(staged: str) -> str:
    columns = [
        f"CASE WHEN s.is_staged THEN s.{c} ELSE p.{c} END AS {c}" for c in FACT.names
    ]
    return f"""(
        SELECT {", ".join(columns)}
        FROM fact_published p FULL JOIN (SELECT *, true AS is_staged FROM {staged}) s
          ON p.transaction_id = s.transaction_id
    )"""


def missing_members_sql(silver: str) -> str:
    return f"""(
        WITH filled AS (SELECT * FROM {silver}),
        offered AS (
            SELECT 'dim_customer' AS dimension, account_id AS member FROM filled
            UNION SELECT 'dim_location', location FROM filled
            UNION SELECT 'dim_transaction_type', transaction_type FROM filled
            UNION SELECT 'dim_junk', channel || '|' || merchant_id FROM filled
        )
        SELECT * FROM (SELECT dimension, md5(member) AS member_key, member FROM offered)
        ANTI JOIN {STORED_MEMBERS} USING (dimension, member_key)
        WHERE member_key IS NOT NULL
    )"""


STORED_MEMBERS = """(
    SELECT 'dim_customer' AS dimension, customer_key AS member_key, account_id AS member
    FROM dim_customer
    UNION ALL SELECT 'dim_location', * FROM dim_location
    UNION ALL SELECT 'dim_transaction_type', * FROM dim_transaction_type
    UNION ALL SELECT 'dim_junk', junk_key, channel || '|' || merchant_id FROM dim_junk
)"""

_CLEANED_BRONZE = cleaned_sql(latest_versions_sql("bronze_transactions"))

_RUNS = """(
    SELECT *, (logical_date::DATE - DATE '2026-05-07' + 1)::INT AS batch_number FROM batch_runs
)"""

_SUCCESSFUL_BATCHES = f"""(
    SELECT DISTINCT printf('BANK-BATCH-%04d', batch_number) AS done_id FROM {_RUNS}
    WHERE run_state = 'success' AND batch_number BETWEEN 1 AND 1000
)"""

_SCHEDULED_FILES = (
    "(SELECT printf('bank_batch_%04d.json', n) FROM generate_series(1, 1000) t(n))"
)

RESOLVE_BATCH = f"""
SELECT run_id, batch_number, coalesce(batch_number BETWEEN 1 AND 1000, false) AS in_range,
       CASE WHEN in_range THEN printf('bank_batch_%04d.json', batch_number) END AS batch_file
FROM {_RUNS}
"""

# Omits ``ingested_at`` because its value depends on when the job runs.
BATCH_ASSIGNMENTS = r"""
SELECT line_id, place // 50 + 1 AS batch_number, (place % 50 + 1)::INT AS batch_position,
       printf('BANK-BATCH-%04d', batch_number) AS batch_id,
       printf('bank_batch_%04d.json', batch_number) AS batch_file, 'bank_transactions' AS source
FROM (
    SELECT line_id, row_number() OVER (ORDER BY file_name, line_id) - 1 AS place FROM export_lines
    WHERE regexp_matches(line_text, '\S')
      AND trim(split_part(line_text, ',', 1), ' ') <> 'TransactionID'
)
"""

EXTRACT_TO_BRONZE = LANDING_RECORDS

CLEAN_TO_SILVER = f"SELECT {', '.join(SILVER.names)} FROM {_CLEANED_BRONZE}"

TRANSFORM_TO_GOLD = f"SELECT * FROM {fact_rows(_CLEANED_BRONZE)}"

ARCHIVE_BRONZE = f"""
SELECT batch_id, count(*) - count(done_id) AS live_rows, count(done_id) AS archived_rows
FROM bronze_transactions LEFT JOIN {_SUCCESSFUL_BATCHES} ON batch_id = done_id
GROUP BY batch_id
"""

FACT_MERGE_UPSERT = f"SELECT * FROM {merged_fact_sql('fact_staged')}"

PUBLISH_WAREHOUSE = f"""
SELECT transaction_id, date, account_id, transaction_type, location, channel, merchant_id,
       transaction_amount
FROM {merged_fact_sql("fact_staged")}
LEFT JOIN {CALENDAR} USING (date_key)
LEFT JOIN (SELECT customer_key, min(account_id) AS account_id FROM dim_customer GROUP BY ALL)
    USING (customer_key)
LEFT JOIN dim_transaction_type USING (transaction_type_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_junk USING (junk_key)
"""

DAILY_WAREHOUSE_LOAD = f"""
WITH landed AS (SELECT * FROM ({LANDING_RECORDS}) WHERE file_name IN {_SCHEDULED_FILES}),
final_versions AS (
    SELECT * FROM {latest_versions_sql("landed", "file_name, transaction_id")}
    QUALIFY transaction_id IS NULL OR file_name = max(file_name) OVER (PARTITION BY transaction_id)
)
SELECT * FROM {merged_fact_sql(fact_rows(cleaned_sql("final_versions")))}
"""

DAILY_LOAD_RESTART = f"""
WITH landed AS (
    SELECT file_name, transaction_id, count(*) AS lines FROM ({LANDING_RECORDS})
    WHERE file_name IN {_SCHEDULED_FILES} GROUP BY ALL
),
files AS (SELECT DISTINCT file_name FROM landing_lines WHERE file_name IN {_SCHEDULED_FILES})
SELECT f.file_name,
       coalesce(sum(lines) FILTER (l.file_name = f.file_name), 0)::BIGINT AS bronze_rows,
       count(*) FILTER (l.file_name = f.file_name) AS silver_rows,
       count(DISTINCT transaction_id) + count(lines) FILTER (transaction_id IS NULL)
           AS published_rows
FROM files f LEFT JOIN landed l ON l.file_name <= f.file_name
GROUP BY f.file_name
"""

CATCH_UP_PENDING_BATCHES = f"""
WITH ids AS (
    SELECT batch_id, transaction_id, count(*) AS copies,
           row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id NULLS FIRST) AS sighting
    FROM bronze_transactions ANTI JOIN {_SUCCESSFUL_BATCHES} ON batch_id = done_id
    GROUP BY batch_id, transaction_id
),
batches AS (
    SELECT batch_id, sum(copies)::BIGINT AS rows_read, count(*) AS rows_kept,
           count(transaction_id) FILTER (
               sighting > 1 OR transaction_id IN (SELECT transaction_id FROM fact_published)
           ) AS ids_updated
    FROM ids GROUP BY batch_id
)
SELECT *, rows_kept - ids_updated AS ids_inserted,
       ((SELECT count(*) FROM fact_published)
        + sum(rows_kept - ids_updated) OVER (ORDER BY batch_id NULLS FIRST))::BIGINT
           AS published_rows
FROM batches
"""

DIM_CUSTOMER_LOAD = f"""
SELECT *, false AS is_new FROM dim_customer
UNION ALL
SELECT md5(k.account_id), k.account_id, k.customer_age, k.customer_occupation, true
FROM {_CLEANED_BRONZE} k ANTI JOIN dim_customer d ON d.customer_key = md5(k.account_id)
WHERE k.account_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY k.account_id ORDER BY batch_id NULLS LAST, transaction_id NULLS LAST)
"""

DIM_LOCATION_AND_TYPE_LOAD = f"""
WITH kept AS {_CLEANED_BRONZE},
stored AS (
    SELECT 'dim_location' AS dimension, location_key AS member_key, location AS member
    FROM dim_location
    UNION ALL SELECT 'dim_transaction_type', * FROM dim_transaction_type
),
offered AS (
    SELECT 'dim_location' AS dimension, md5(location) AS member_key, location AS member FROM kept
    UNION SELECT 'dim_transaction_type', md5(transaction_type), transaction_type FROM kept
)
SELECT *, false AS is_new FROM stored
UNION ALL SELECT *, true FROM offered ANTI JOIN stored USING (dimension, member_key)
"""

DIM_JUNK_LOAD = f"""
SELECT *, false AS is_new FROM dim_junk
UNION ALL
SELECT junk_key, min(channel), arg_min(merchant_id, channel), true
FROM (SELECT md5(channel || '|' || merchant_id) AS junk_key, channel, merchant_id FROM {_CLEANED_BRONZE})
WHERE junk_key NOT IN (SELECT junk_key FROM dim_junk)
GROUP BY junk_key
"""

FACT_DIMENSION_LOOKUP = f"""
SELECT transaction_id, batch_id, customer_key, transaction_type_key, location_key, junk_key,
       customer_key || transaction_type_key || location_key || junk_key IS NOT NULL AS resolved
FROM {cleaned_sql("bronze_transactions")}
LEFT JOIN (SELECT account_id, min(customer_key) AS customer_key FROM dim_customer GROUP BY ALL)
    USING (account_id)
LEFT JOIN dim_transaction_type USING (transaction_type)
LEFT JOIN dim_location USING (location)
LEFT JOIN dim_junk USING (channel, merchant_id)
"""

DIMENSION_SWAP_PUBLISH = f"""
SELECT md5(account_id) AS customer_key, account_id, customer_age, customer_occupation
FROM silver_history WHERE account_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id
    ORDER BY {_order_by_desc(["transaction_date", "customer_age", "customer_occupation"])})
"""

TABLE_ROW_COUNTS = """
SELECT *, row_count > 0 AS is_populated FROM (
    SELECT 'DIM_DATE' AS table_name, false AS table_exists, 0::BIGINT AS row_count
    UNION ALL SELECT 'DIM_CUSTOMER', true, count(*) FROM dim_customer
    UNION ALL SELECT 'DIM_LOCATION', true, count(*) FROM dim_location
    UNION ALL SELECT 'DIM_TRANSACTION_TYPE', true, count(*) FROM dim_transaction_type
    UNION ALL SELECT 'DIM_JUNK', true, count(*) FROM dim_junk
    UNION ALL SELECT 'FACT_PUBLISHED', true, count(*) FROM fact_published
    UNION ALL SELECT 'FACT_STAGED', true, count(*) FROM fact_staged
)
"""

FACT_BACKFILL_FROM_SILVER = f"""
WITH missing AS (
    SELECT * FROM silver_history ANTI JOIN (SELECT transaction_id FROM fact_published)
        USING (transaction_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY {_order_by_desc(["transaction_date", *SILVER.names])})
)
SELECT * FROM {fact_rows("missing")}
"""

DIMENSION_BACKFILL_FROM_SILVER = (
    f"SELECT * FROM {missing_members_sql('silver_history')}"
)

SILVER_COMPACTION = """
SELECT date_trunc('month', transaction_date)::DATE AS transaction_month,
       sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(DISTINCT transaction_id) AS distinct_ids
FROM (SELECT *, count(*) AS copies FROM silver_history GROUP BY ALL)
GROUP BY ALL
"""

DAILY_SUMMARY_REFRESH = f"""
SELECT date_key,
       count(*) FILTER (NOT is_after) AS rows_before,
       round(coalesce(sum({AMOUNT}) FILTER (NOT is_after), 0), 2) AS amount_before,
       count(*) FILTER (is_after) AS rows_after,
       round(coalesce(sum({AMOUNT}) FILTER (is_after), 0), 2) AS amount_after
FROM (
    SELECT *, false AS is_after FROM fact_published
    UNION ALL SELECT *, true FROM {merged_fact_sql("fact_staged")}
)
GROUP BY date_key
"""

CUSTOMER_VERSION_HISTORY = """
WITH observations AS (
    SELECT account_id, transaction_date, customer_age, customer_occupation FROM silver_history
    WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
      AND customer_age <> 0 AND customer_occupation <> 'Unknown'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id, transaction_date
        ORDER BY customer_age DESC, customer_occupation DESC)
),
changes AS (
    SELECT * FROM observations WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date)
    QUALIFY customer_age IS DISTINCT FROM lag(customer_age) OVER w
         OR customer_occupation IS DISTINCT FROM lag(customer_occupation) OVER w
)
SELECT account_id, (row_number() OVER w)::INT AS version, customer_age, customer_occupation,
       transaction_date AS valid_from, lead(transaction_date) OVER w AS valid_to,
       lead(transaction_date) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date)
"""

STALE_CUSTOMER_ATTRIBUTES = f"""
WITH latest AS (
    SELECT md5(account_id) AS customer_key, customer_age AS latest_age,
           customer_occupation AS latest_occupation, transaction_date AS observed_at
    FROM silver_history
    WHERE transaction_date IS NOT NULL AND customer_age <> 0 AND customer_occupation <> 'Unknown'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id
        ORDER BY {_order_by_desc(["transaction_date", "customer_age", "customer_occupation"])})
)
SELECT customer_key, customer_age AS stored_age, customer_occupation AS stored_occupation,
       latest_age, latest_occupation, observed_at
FROM {CUSTOMERS} JOIN latest USING (customer_key)
WHERE (customer_age, customer_occupation) <> (latest_age, latest_occupation)
"""

PENDING_BATCHES = f"""
SELECT batch_id, waiting_rows, count(*) FILTER (run_state = 'failed') AS failed_runs,
       count(*) FILTER (run_state = 'running') AS running_runs
FROM (SELECT batch_id, count(*) AS waiting_rows FROM bronze_transactions GROUP BY batch_id)
LEFT JOIN (SELECT * FROM {_RUNS} WHERE batch_number BETWEEN 1 AND 1000)
    ON batch_id = printf('BANK-BATCH-%04d', batch_number)
GROUP BY batch_id, waiting_rows HAVING count(*) FILTER (run_state = 'success') = 0
"""


def _import_table_sql(name: str, source: str) -> str:
    legacy_exprs = COLUMN_TO_FEED_NAME | {
        "transaction_date": "timezone('Europe/Berlin', TransactionDate)"
    }
    columns = ", ".join(
        f"{legacy_exprs.get(column, column)} AS {column}"
        for column in TABLE_SCHEMAS[name].names
    )
    return f"SELECT '{name}' AS table_name, {columns} FROM {source}"


LEGACY_TABLE_IMPORT = " UNION ALL BY NAME ".join(
    [
        _import_table_sql("silver_history", "legacy_silver"),
        _import_table_sql("fact_published", "legacy_fact"),
        _import_table_sql("dim_customer", "legacy_dim_customer"),
        _import_table_sql("dim_location", "legacy_dim_location"),
        "SELECT 'dim_transaction_type' AS table_name, * FROM dim_transaction_type",
        _import_table_sql("dim_junk", "legacy_dim_junk"),
    ]
)

GOLD_PARQUET_EXPORT = f"""
SELECT 'fact_transactions' AS table_name, * FROM fact_published
UNION ALL BY NAME SELECT 'dim_customer' AS table_name, * FROM dim_customer
UNION ALL BY NAME SELECT 'dim_location' AS table_name, * FROM dim_location
UNION ALL BY NAME SELECT 'dim_transaction_type' AS table_name, * FROM dim_transaction_type
UNION ALL BY NAME SELECT 'dim_junk' AS table_name, * FROM dim_junk
UNION ALL BY NAME SELECT 'dim_date' AS table_name, {CALENDAR_COLUMNS} FROM {CALENDAR}
"""

_FACT_METRICS = f"""
'fact_transactions', count(*), count(DISTINCT transaction_id), coalesce(sum({AMOUNT}), 0)
"""

CATALOG_SCHEMA_PUBLISH = f"""
SELECT * FROM (VALUES ('gold_layer'), ('gold_trial')) schemas(schema_name), (
    SELECT 'dim_date' AS table_name, count(*) AS row_count,
           count(DISTINCT date_key) AS distinct_keys, NULL::DOUBLE AS total_amount FROM {CALENDAR}
    UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_key), NULL FROM dim_customer
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT location_key), NULL FROM dim_location
    UNION ALL SELECT 'dim_junk', count(*), count(DISTINCT junk_key), NULL FROM dim_junk
    UNION ALL SELECT 'dim_transaction_type', count(*), count(DISTINCT transaction_type_key), NULL
    FROM dim_transaction_type
)
UNION ALL SELECT 'gold_layer', {_FACT_METRICS} FROM {merged_fact_sql("fact_staged")}
UNION ALL SELECT 'gold_trial', {_FACT_METRICS} FROM fact_staged
"""

_IS_ROLLED_BACK = "coalesce(regexp_full_match(batch_id, 'BANK-BATCH-057[0-6]'), false)"
_VALID_VERSIONS = latest_versions_sql(
    f"(FROM bronze_transactions WHERE NOT {_IS_ROLLED_BACK})",
    per="transaction_id, if(transaction_id IS NULL, batch_id, NULL)",
)

BATCH_ROLLBACK = f"""
SELECT transaction_id, {", ".join(MEASURE_COLUMNS)}, {_IS_ROLLED_BACK} AS is_restored
FROM {merged_fact_sql(fact_rows(cleaned_sql(_VALID_VERSIONS)))}
LEFT JOIN (SELECT transaction_id, max(batch_id) AS batch_id FROM bronze_transactions GROUP BY ALL)
    USING (transaction_id)
"""

EXPIRED_ACCOUNT_ERASURE = f"""
SELECT customer_key, max(day) AS last_date_key, count(*) FILTER (place = 1) AS bronze_rows,
       count(*) FILTER (place = 2) AS silver_rows, count(*) FILTER (place = 3) AS staged_rows,
       count(*) FILTER (place = 4) AS published_rows, count(*) FILTER (place = 5) AS dimension_rows
FROM (
    SELECT 1 AS place, md5(account_id) AS customer_key,
           strftime({TRANSACTION_TIME}, '%Y%m%d')::INT AS day FROM bronze_transactions
    UNION ALL SELECT 2, md5(account_id), strftime(transaction_date, '%Y%m%d')::INT
    FROM silver_history
    UNION ALL SELECT 3, customer_key, date_key FROM fact_staged
    UNION ALL SELECT 4, customer_key, date_key FROM fact_published
    UNION ALL SELECT 5, customer_key, NULL FROM dim_customer
)
WHERE customer_key IS NOT NULL GROUP BY ALL HAVING last_date_key < 20270701
"""
