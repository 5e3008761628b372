-- The step at which each delivered pair is lost, or that it becomes a brand link.
WITH dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
),
pairs AS (
    SELECT DISTINCT segment, sku_uuid_a, sku_uuid_b FROM match_deltas
),
known AS (
    SELECT uuid_n FROM product_dim
),
in_scope AS (
    SELECT product_segment, uuid_n, translate(min(brand), '"''', '') AS brand FROM product_dim
    WHERE source IN (SELECT store FROM store_priorities) GROUP BY product_segment, uuid_n
)
SELECT segment, CASE
    WHEN (sku_uuid_a IN (FROM known) AND sku_uuid_b IN (FROM known)) IS NOT true THEN 'unknown_product'
    WHEN a.uuid_n IS NULL OR b.uuid_n IS NULL THEN 'out_of_scope'
    WHEN a.brand IS NULL OR b.brand IS NULL THEN 'no_brand'
    WHEN a.brand NOT IN (FROM dictionary) OR b.brand NOT IN (FROM dictionary) THEN 'not_in_dictionary'
    WHEN a.brand = b.brand THEN 'same_brand'
    ELSE 'edge' END AS outcome,
    count(*) AS pairs
FROM pairs
LEFT JOIN in_scope a ON a.product_segment = segment AND a.uuid_n = sku_uuid_a
LEFT JOIN in_scope b ON b.product_segment = segment AND b.uuid_n = sku_uuid_b
GROUP BY 1, 2
