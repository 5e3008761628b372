-- The distinct product matches between every two brands.
WITH brands AS (
    SELECT uuid_n, min(brand) AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
pairs AS (
    SELECT sku_uuid_a, sku_uuid_b FROM match_snapshots UNION SELECT sku_uuid_b, sku_uuid_a FROM match_snapshots
)
SELECT a.brand AS brand_a, b.brand AS brand_b, count(*) AS weight
FROM pairs JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b GROUP BY ALL
