SELECT
    pair.product_id, pair.start,
    pair.close AS direct_price,
    base.close / quote.close AS implied_price,
    direct_price / implied_price AS price_ratio,
    round(price_ratio, 9) NOT BETWEEN 0.997 AND 1.003 AS is_dislocated
FROM (SELECT *, string_split(product_id, '-') AS currencies FROM closes) AS pair
JOIN closes AS base ON base.product_id = currencies[1] || '-USD' AND base.start = pair.start
JOIN closes AS quote ON quote.product_id = currencies[2] || '-USD' AND quote.start = pair.start
WHERE len(currencies) = 2 AND NOT list_contains(currencies, 'USD')
