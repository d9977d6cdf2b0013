"""DuckDB SQL that states the result of each risk query. The tests compare the two."""

from tallyhouse.functions.sql import AMOUNT

BALANCE_CONTINUITY_BREAKS = """
WITH bookings AS (
    SELECT DISTINCT account_id, transaction_id, transaction_date, transaction_type,
           transaction_amount, account_balance
    FROM silver_history
    WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
      AND isfinite(transaction_amount) AND isfinite(account_balance)
)
SELECT *, CASE transaction_type WHEN 'Debit' THEN previous_balance - transaction_amount
                                WHEN 'Credit' THEN previous_balance + transaction_amount END
              AS expected_balance
FROM (
    SELECT *, lag(account_balance) OVER (
        PARTITION BY account_id ORDER BY transaction_date, transaction_id, transaction_type,
                                         transaction_amount, account_balance) AS previous_balance
    FROM bookings
)
WHERE abs(account_balance - expected_balance) > 0.005
"""

ACCOUNT_VELOCITY = f"""
SELECT account_id, transaction_date,
       count(*) OVER last_hour AS transactions_1h,
       round(sum({AMOUNT}) OVER last_hour, 2) AS amount_1h,
       count(*) OVER last_day AS transactions_24h,
       round(sum({AMOUNT}) OVER last_day, 2) AS amount_24h
FROM (SELECT DISTINCT * FROM silver_history)
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW last_hour AS (
           PARTITION BY account_id ORDER BY epoch_us(transaction_date) RANGE 3599999999 PRECEDING),
       last_day AS (
           PARTITION BY account_id ORDER BY epoch_us(transaction_date) RANGE 86399999999 PRECEDING)
QUALIFY 1 = row_number() OVER (PARTITION BY account_id, transaction_date)
"""

ACCOUNT_AMOUNT_OUTLIERS = """
WITH centred AS (
    SELECT *, median(transaction_amount) OVER alike AS median_amount, count(*) OVER alike AS size
    FROM (SELECT DISTINCT * FROM silver_history)
    WHERE account_id IS NOT NULL AND isfinite(transaction_amount) AND transaction_amount <> 0
    WINDOW alike AS (PARTITION BY account_id, transaction_type)
),
measured AS (
    SELECT *, median(abs(transaction_amount - median_amount)) OVER (
        PARTITION BY account_id, transaction_type) AS spread
    FROM centred
)
SELECT transaction_id, account_id, transaction_type, transaction_amount, median_amount,
       0.6745 * (transaction_amount - median_amount) / spread AS score
FROM measured WHERE size >= 10 AND spread > 0 AND abs(score) > 3.5
"""

REPEATED_CHARGES = """
WITH charges AS (
    SELECT account_id, merchant_id, transaction_amount, transaction_id,
           min(transaction_date) AS transaction_date
    FROM silver_history
    WHERE transaction_type = 'Debit' AND merchant_id <> 'Unknown'
      AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND transaction_date IS NOT NULL
      AND isfinite(transaction_amount) AND transaction_amount > 0
    GROUP BY ALL
)
SELECT *, lag(transaction_id) OVER w AS previous_transaction_id,
       (epoch_us(transaction_date) - lag(epoch_us(transaction_date)) OVER w) // 1000000
           AS gap_seconds
FROM charges
WINDOW w AS (
    PARTITION BY account_id, merchant_id, transaction_amount
    ORDER BY transaction_date, transaction_id)
QUALIFY transaction_date <= lag(transaction_date) OVER w + INTERVAL 600 SECONDS
"""

SHARED_DEVICES_AND_ADDRESSES = """
WITH uses AS (
    SELECT * FROM (
        SELECT 'device' AS kind, device_id AS shared_value, account_id, transaction_id
        FROM bronze_transactions
        UNION SELECT 'ip', ip_address, account_id, transaction_id FROM bronze_transactions
    )
    WHERE account_id <> '' AND shared_value <> ''
)
SELECT kind, shared_value, count(DISTINCT account_id) AS accounts,
       count(DISTINCT transaction_id) AS transactions,
       first(account_id ORDER BY ids DESC, account_id) AS main_account
FROM (
    SELECT *, count(transaction_id) OVER (PARTITION BY kind, shared_value, account_id) AS ids
    FROM uses
)
GROUP BY kind, shared_value HAVING accounts > 1
"""

_ACCOUNT_DEVICES = """(
    SELECT DISTINCT account_id, device_id FROM bronze_transactions
    WHERE account_id <> '' AND device_id <> ''
)"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE uses AS {_ACCOUNT_DEVICES},
reach(origin, account_id) AS (
    SELECT account_id, account_id FROM bronze_transactions WHERE account_id <> ''
    UNION
    SELECT origin, other.account_id
    FROM reach JOIN uses own USING (account_id) JOIN uses other USING (device_id)
    WHERE other.account_id > origin
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY account_id
"""

RISK_LINK_DISTANCE = f"""
WITH RECURSIVE uses AS {_ACCOUNT_DEVICES},
found(account_id, hops, nearest_flagged) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id FROM bronze_transactions
    WHERE account_id <> '' AND login_attempts >= 5
    UNION ALL
    SELECT other.account_id, min(hops) + 1, min(nearest_flagged)
    FROM found JOIN uses own USING (account_id) JOIN uses other USING (device_id)
    WHERE other.account_id NOT IN (SELECT account_id FROM recurring.found)
    GROUP BY other.account_id
)
SELECT * FROM found
"""
