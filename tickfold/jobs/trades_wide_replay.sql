WITH readings AS (
    SELECT
        product_id, price, size,
        TRY_CAST(trade ->> 'price' AS DECIMAL(18, 8)) AS wide_price,
        TRY_CAST(trade ->> 'size' AS DECIMAL(18, 10)) AS wide_size,
        (price IS NOT NULL AND size > 0) IS TRUE AS narrow,
        (wide_price IS NOT NULL AND wide_size > 0) IS TRUE AS wide
    FROM typed_trades
    WHERE source = 'topic' AND product_id IS NOT NULL
)
SELECT
    product_id,
    count(*) FILTER (narrow) AS narrow_rows,
    count(*) FILTER (wide) AS wide_rows,
    count(*) FILTER (wide AND NOT narrow) AS recovered_rows,
    count(*) FILTER (wide AND narrow AND price::DECIMAL(30, 8) <> wide_price) AS rounded_rows,
    sum(if(narrow, size, 0)) AS narrow_volume,
    sum(if(wide, wide_size, 0)) AS wide_volume,
    sum(if(narrow, price::DOUBLE * size, 0)) AS narrow_value,
    sum(if(wide, wide_price::DOUBLE * wide_size, 0)) AS wide_value
FROM readings
WHERE narrow OR wide
GROUP BY product_id
