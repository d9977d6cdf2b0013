"""DuckDB reference queries that give the tests the expected final result of each streaming job."""

from tallyhouse.functions.sql import AMOUNT, TRANSACTION_TIME
from tallyhouse.plans.sql import (
    cleaned_sql,
    fact_rows,
    latest_versions_sql,
    merged_fact_sql,
    missing_members_sql,
)
from tallyhouse.quality.sql import DELIVERY_LAGS
from tallyhouse.schemas import SILVER
from tallyhouse.sources.sql import LANDING_RECORDS

STREAM_LANDING_INGEST = LANDING_RECORDS

STREAM_SILVER_DEDUP = f"""
SELECT DISTINCT {", ".join(SILVER.names)} FROM {cleaned_sql("bronze_transactions")}
"""

STREAM_FACT_UPSERT = f"""
WITH identified AS (SELECT * FROM bronze_transactions WHERE transaction_id IS NOT NULL)
SELECT * FROM {merged_fact_sql(fact_rows(cleaned_sql(latest_versions_sql("identified"))))}
"""

STREAM_DIMENSION_INSERTS = (
    f"SELECT * FROM {missing_members_sql(cleaned_sql('bronze_transactions'))}"
)

STREAM_DAILY_TOTALS_LATE_SPLIT = f"""
SELECT transaction_day,
       count(*) FILTER (lag_days <= 1) AS on_time_rows,
       coalesce(sum({AMOUNT}) FILTER (lag_days <= 1), 0) AS on_time_amount,
       count(*) FILTER (lag_days > 1) AS late_rows,
       coalesce(sum({AMOUNT}) FILTER (lag_days > 1), 0) AS late_amount
FROM {DELIVERY_LAGS} GROUP BY transaction_day
"""

STREAM_SLIDING_CHANNEL_TOTALS = f"""
SELECT window_start, channel, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS transactions, sum({AMOUNT}) AS total_amount,
       count(*) FILTER (login_attempts > 1) AS login_retries
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, transaction_date)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM silver_history WHERE transaction_date IS NOT NULL
)
GROUP BY window_start, channel
"""

STREAM_ACCOUNT_SESSIONS = f"""
WITH paused AS (
    SELECT *, transaction_date > INTERVAL 30 MINUTES + lag(transaction_date) OVER (
        PARTITION BY account_id ORDER BY transaction_date) AS after_pause
    FROM silver_history WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY account_id ORDER BY transaction_date) AS session
    FROM paused
)
SELECT account_id, min(transaction_date) AS first_time, max(transaction_date) AS last_time,
       count(*) AS transactions, sum({AMOUNT}) AS total_amount,
       max(login_attempts) AS max_login_attempts
FROM numbered GROUP BY account_id, session
"""

STREAM_LATEST_BALANCE = f"""
SELECT account_id, account_balance, transaction_id, {TRANSACTION_TIME} AS balance_time
FROM bronze_transactions
WHERE account_id IS NOT NULL AND isfinite(account_balance)
  AND year(balance_time) BETWEEN 2019 AND 2030
QUALIFY 1 = row_number() OVER (
    PARTITION BY account_id
    ORDER BY balance_time DESC, transaction_id DESC NULLS LAST, batch_id DESC NULLS LAST,
             account_balance DESC)
"""
