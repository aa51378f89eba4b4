SELECT DISTINCT
    date_trunc('minute', trade_timestamp) AS minute_start,
    minute_start::DATE AS date,
    year(minute_start)::INT AS year,
    quarter(minute_start)::INT AS quarter,
    month(minute_start)::INT AS month,
    day(minute_start)::INT AS day,
    dayofweek(minute_start)::INT + 1 AS weekday,
    hour(minute_start)::INT AS hour,
    minute(minute_start)::INT AS minute,
    isoyear(minute_start)::INT AS iso_year,
    week(minute_start)::INT AS iso_week
FROM trades
WHERE trade_timestamp IS NOT NULL
