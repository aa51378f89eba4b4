WITH
snapshots AS (
    SELECT *, (status, post_only, base_min_size, quote_min_size) AS settings
    FROM (FROM products UNION ALL BY NAME FROM topic_products)
    WHERE product_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, ingested_at
        ORDER BY status DESC, post_only DESC, base_min_size DESC, quote_min_size DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM snapshots
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER (
        PARTITION BY product_id ORDER BY ingested_at
    )
)
SELECT
    product_id,
    row_number() OVER in_order::INT AS version,
    status, post_only, base_min_size, quote_min_size,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY product_id ORDER BY ingested_at)
