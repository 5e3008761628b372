-- The pairs that are new in the latest snapshot, with the cleaned brands of both products.
WITH feed AS (
    SELECT *, dense_rank() OVER (ORDER BY year DESC, month DESC, day DESC) AS recency
    FROM match_snapshots WHERE segment = 'pets' AND match_source = 'fastlane'
),
delta AS (
    SELECT sku_uuid_a, sku_uuid_b FROM feed WHERE recency = 1
    EXCEPT
    SELECT sku_uuid_a, sku_uuid_b FROM feed WHERE recency = 2
),
brands AS (
    SELECT
        uuid_n,
        regexp_replace(
            regexp_replace(
                regexp_replace(
                    brand,
                    '[\x{4E00}-\x{9FA0}\x{30A1}-\x{30F4}\x{30FC}\x{3041}-\x{3094}\x{9A}-\x{BB}\x{BF}-\x{FF}'
                    || '\x{3A3}\x{2264}\x{2122},()?^]', '', 'g'),
                '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
            ' +', ' ', 'g') AS brand
    FROM product_dim WHERE product_segment = 'pets' AND source IN (SELECT store FROM store_priorities)
)
SELECT DISTINCT sku_uuid_a, sku_uuid_b, a.brand AS brand_a, b.brand AS brand_b
FROM delta JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b
