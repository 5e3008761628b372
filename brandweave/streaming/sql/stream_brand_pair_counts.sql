-- The distinct product pairs and the latest match of every brand edge.
WITH brands AS (
    SELECT uuid_n, min(brand) AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
)
SELECT
    least(a.brand, b.brand) AS brand_low,
    greatest(a.brand, b.brand) AS brand_high,
    count(DISTINCT (least(sku_uuid_a, sku_uuid_b), greatest(sku_uuid_a, sku_uuid_b))) AS product_pairs,
    max(matched_at) AS last_matched_at
FROM match_deltas JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b GROUP BY ALL
