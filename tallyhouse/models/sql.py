"""DuckDB SQL that states the forecast's result. The tests compare the two."""

from tallyhouse.functions.sql import CALENDAR

DAILY_VOLUME_FORECAST = f"""
WITH counts AS (
    SELECT channel, date - DATE '2019-01-01' AS day, count(*) AS transactions
    FROM fact_published JOIN {CALENDAR} USING (date_key) JOIN dim_junk USING (junk_key) GROUP BY ALL
),
spans AS (
    SELECT DISTINCT channel, min(day) OVER () AS first_day, max(day) OVER () AS last_day FROM counts
),
history AS (
    SELECT channel, day, coalesce(transactions, 0) AS y,
           avg(day) OVER weekday AS mean_day, avg(y) OVER weekday AS mean_y
    FROM (SELECT channel, unnest(generate_series(first_day, last_day)) AS day FROM spans)
    LEFT JOIN counts USING (channel, day)
    WINDOW weekday AS (PARTITION BY channel, day % 7)
),
slopes AS (
    SELECT channel, regr_slope(y - mean_y, day - mean_day) AS slope FROM history GROUP BY ALL
),
future AS (
    SELECT channel, unnest(generate_series(last_day + 1, last_day + 28)) AS day FROM spans
    WHERE last_day - first_day >= 13
)
SELECT f.channel, DATE '2019-01-01' + f.day::INT AS forecast_date,
       mean_y + slope * (f.day - mean_day) AS forecast
FROM future f JOIN slopes USING (channel)
JOIN (SELECT DISTINCT channel, day % 7 AS weekday, mean_day, mean_y FROM history) w
  ON w.channel = f.channel AND weekday = f.day % 7
"""
