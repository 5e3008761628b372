-- The catalog products that deliveries name, with their kept and dropped matches.
WITH products AS (
    SELECT uuid, store_name, brand, sku, image_url, product_url FROM crawled_products WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY store_name, brand, sku, image_url, product_url) = 1
),
matches AS (
    SELECT *, coalesce(uuid_a IN (SELECT uuid FROM products) AND uuid_b IN (SELECT uuid FROM products), false) AS kept
    FROM match_deltas
),
mentions AS (
    SELECT uuid_a AS uuid, kept FROM matches
    UNION ALL
    SELECT uuid_b, kept FROM matches WHERE uuid_a IS DISTINCT FROM uuid_b
)
SELECT products.*, count(*) FILTER (kept) AS kept_matches, count(*) FILTER (NOT kept) AS dropped_matches
FROM products JOIN mentions USING (uuid) GROUP BY ALL
