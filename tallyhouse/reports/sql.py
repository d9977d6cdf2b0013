"""DuckDB SQL that states the result of each report. The tests compare the two."""

from tallyhouse.functions.sql import AMOUNT, CALENDAR

CUSTOMERS = """(
    SELECT * FROM dim_customer QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_key ORDER BY customer_age, customer_occupation)
)"""

_FACT_WITH_DATE = f"fact_published JOIN {CALENDAR} USING (date_key)"

STAR_FLAT_EXTRACT = f"""
SELECT transaction_id, date, dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
       customer_key, customer_age, customer_occupation, transaction_type, location, channel,
       merchant_id, transaction_amount, transaction_duration, account_balance, login_attempts
FROM fact_published
LEFT JOIN {CALENDAR} USING (date_key)
LEFT JOIN {CUSTOMERS} USING (customer_key)
LEFT JOIN dim_transaction_type USING (transaction_type_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_junk USING (junk_key)
"""

DAILY_TOTALS_CALENDAR = f"""
WITH days AS (
    SELECT date, count(junk_key) AS transactions, sum({AMOUNT}) AS total_amount,
           count(DISTINCT customer_key) AS customers
    FROM {CALENDAR} LEFT JOIN fact_published USING (date_key) GROUP BY date
)
SELECT *, avg(total_amount) OVER (ORDER BY date ROWS 6 PRECEDING) AS amount_7d_mean,
       sum(total_amount) OVER (PARTITION BY year(date) ORDER BY date) AS amount_ytd
FROM days
WHERE date BETWEEN (SELECT min(date) FROM days WHERE transactions > 0)
               AND (SELECT max(date) FROM days WHERE transactions > 0)
"""

MONTHLY_TYPE_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', date) AS start, transaction_type, count(*) AS transactions,
           round(sum({AMOUNT}), 2) AS total_amount
    FROM {_FACT_WITH_DATE} LEFT JOIN dim_transaction_type USING (transaction_type_key) GROUP BY ALL
)
SELECT year(m.start)::INT AS year, month(m.start)::INT AS month, m.transaction_type,
       m.transactions, m.total_amount,
       m.total_amount / nullif(p.total_amount, 0) AS ratio_to_prior_month,
       m.total_amount / nullif(y.total_amount, 0) AS ratio_to_prior_year
FROM months m
LEFT JOIN months p ON p.start = m.start - INTERVAL 1 MONTH
    AND p.transaction_type IS NOT DISTINCT FROM m.transaction_type
LEFT JOIN months y ON y.start = m.start - INTERVAL 1 YEAR
    AND y.transaction_type IS NOT DISTINCT FROM m.transaction_type
"""

YEAR_CHANNEL_TYPE_CUBE = f"""
SELECT grouping(year, channel, transaction_type)::INT AS grouping_level, year, channel,
       transaction_type, count(*) AS transactions, sum({AMOUNT}) AS total_amount,
       count(DISTINCT customer_key) AS customers
FROM fact_published
LEFT JOIN (SELECT date_key, year(date)::INT AS year FROM {CALENDAR}) USING (date_key)
LEFT JOIN dim_junk USING (junk_key)
LEFT JOIN dim_transaction_type USING (transaction_type_key)
GROUP BY CUBE (year, channel, transaction_type) HAVING count(*) > 0
"""

QUARTERLY_LOCATION_RANKING = f"""
SELECT *, (rank() OVER (PARTITION BY year, quarter ORDER BY total_amount DESC))::INT AS amount_rank,
       transactions / sum(transactions) OVER (PARTITION BY year, quarter) AS transaction_share
FROM (
    SELECT year(date)::INT AS year, quarter(date)::INT AS quarter, location,
           count(*) AS transactions, round(sum({AMOUNT}), 2) AS total_amount
    FROM {_FACT_WITH_DATE} JOIN dim_location USING (location_key) GROUP BY ALL
)
"""

TOP_MERCHANTS_PER_CHANNEL = f"""
SELECT channel,
       (row_number() OVER (PARTITION BY channel ORDER BY total_amount DESC, merchant_id))::INT
           AS merchant_rank,
       merchant_id, transactions, customers, total_amount
FROM (
    SELECT channel, merchant_id, count(*) AS transactions,
           count(DISTINCT customer_key) AS customers, round(sum({AMOUNT}), 2) AS total_amount
    FROM fact_published JOIN dim_junk USING (junk_key) GROUP BY ALL
)
QUALIFY merchant_rank <= 10
"""

AGE_OCCUPATION_TOTALS = f"""
SELECT CASE WHEN customer_age > 0 THEN customer_age // 10 * 10 END AS age_band,
       customer_occupation, count(*) AS transactions, count(DISTINCT customer_key) AS customers,
       sum({AMOUNT}) AS total_amount, avg({AMOUNT}) AS mean_amount
FROM fact_published LEFT JOIN {CUSTOMERS} USING (customer_key) GROUP BY ALL
"""

WEEKDAY_HOUR_ACTIVITY = f"""
SELECT *, transactions / sum(transactions) OVER (PARTITION BY channel) AS channel_share
FROM (
    SELECT channel, (dayofweek(transaction_date) + 1)::INT AS day_of_week,
           hour(transaction_date)::INT AS hour, count(*) AS transactions,
           sum({AMOUNT}) AS total_amount
    FROM (SELECT DISTINCT * FROM silver_history) WHERE transaction_date IS NOT NULL GROUP BY ALL
)
"""

CHANNEL_SERVICE_LEVELS = f"""
SELECT * EXCLUDE (durations),
       durations[(timed_rows * 50 + 99) // 100] AS duration_p50,
       durations[(timed_rows * 95 + 99) // 100] AS duration_p95,
       durations[(timed_rows * 99 + 99) // 100] AS duration_p99
FROM (
    SELECT year(date)::INT AS year, month(date)::INT AS month, channel, count(*) AS transactions,
           avg((login_attempts > 1)::INT) AS retry_share,
           count(*) FILTER (transaction_duration > 0) AS timed_rows,
           list_sort(list(transaction_duration) FILTER (transaction_duration > 0)) AS durations
    FROM {_FACT_WITH_DATE} LEFT JOIN dim_junk USING (junk_key) GROUP BY ALL
)
"""

CUSTOMER_VALUE_SCORES = f"""
WITH customers AS (
    SELECT customer_key, (max(max(date)) OVER () - max(date))::INT AS recency_days,
           count(*) AS transactions, round(sum({AMOUNT}), 2) AS total_amount
    FROM {_FACT_WITH_DATE} WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM customers
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT DISTINCT customer_key, date_trunc('month', date)::DATE AS month,
           min(date_trunc('month', date)::DATE) OVER (PARTITION BY customer_key) AS cohort_month
    FROM {_FACT_WITH_DATE} WHERE customer_key IS NOT NULL
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, any_value(last_month))))
               AS months_since
    FROM (SELECT *, max(month) OVER () AS last_month FROM visits) GROUP BY cohort_month
)
SELECT g.cohort_month, months_since::INT AS months_since, cohort_size,
       count(customer_key) AS active_customers, count(customer_key) / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_month = g.cohort_month
    AND date_diff('month', v.cohort_month, v.month) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
"""

MONTH_END_BALANCES = """
WITH balances AS (
    SELECT account_id, transaction_date, account_balance FROM silver_history
    WHERE account_id IS NOT NULL AND year(transaction_date) BETWEEN 2019 AND 2030
      AND isfinite(account_balance) AND account_balance <> 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY account_id, transaction_date
        ORDER BY transaction_id DESC NULLS LAST, account_balance DESC)
),
months AS (
    SELECT account_id, unnest(generate_series(
        date_trunc('month', min(transaction_date)), any_value(last_time), INTERVAL 1 MONTH
    )) AS month
    FROM (SELECT *, max(transaction_date) OVER () AS last_time FROM balances) GROUP BY account_id
)
SELECT m.account_id, last_day(month) AS month_end, account_balance AS closing_balance,
       transaction_date AS balance_time, transaction_date < month AS is_carried
FROM months m ASOF JOIN balances b
  ON m.account_id = b.account_id AND month + INTERVAL 1 MONTH > transaction_date
"""
