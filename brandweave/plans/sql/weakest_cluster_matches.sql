-- The twenty least confident matches between different names of each implausibly large cluster.
WITH brands AS (
    SELECT uuid_n, translate(min(brand), '"''', '') AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
abnormal AS (
    SELECT * FROM stored QUALIFY count(*) OVER (PARTITION BY cluster_id) > 30
),
placed AS (
    SELECT uuid_n, brand, cluster_id FROM brands JOIN abnormal ON crawled_name = brand
),
pairs AS (
    SELECT sku_uuid_a, sku_uuid_b, min(score) AS score FROM match_snapshots WHERE score BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT
    a.cluster_id,
    (row_number() OVER (PARTITION BY a.cluster_id ORDER BY score, sku_uuid_a, sku_uuid_b))::INT AS place,
    sku_uuid_a, sku_uuid_b, a.brand AS brand_a, b.brand AS brand_b, score
FROM pairs
JOIN placed a ON a.uuid_n = sku_uuid_a
JOIN placed b ON b.uuid_n = sku_uuid_b AND b.cluster_id = a.cluster_id AND b.brand <> a.brand
QUALIFY place <= 20
