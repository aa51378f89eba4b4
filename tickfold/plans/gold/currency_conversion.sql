WITH
amounts AS (
    SELECT product_id, trade_timestamp::DATE AS trade_day, sum(value) AS value_usd
    FROM trades
    WHERE product_id LIKE '%-USD'
    GROUP BY ALL
),
rates AS (
    SELECT
        currency_id,
        if(currency_id = 'USD', 1, first(price ORDER BY ingested_at DESC, price DESC))
            AS usd_per_unit
    FROM report_currencies
    LEFT JOIN products ON product_id = currency_id || '-USD'
    GROUP BY currency_id
)
SELECT
    product_id, trade_day, currency_id, value_usd, usd_per_unit,
    value_usd / usd_per_unit AS converted_value
FROM (SELECT *, unnest((SELECT list(rates) FROM rates), recursive := true) FROM amounts)
