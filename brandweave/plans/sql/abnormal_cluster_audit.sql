-- The matches behind implausibly large clusters, with the evidence of both sides.
WITH stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
abnormal AS (
    SELECT * FROM stored QUALIFY count(*) OVER (PARTITION BY cluster_id) > 30
),
products AS (
    SELECT if(instr(uuid, '<>') = 0, '', substr(uuid, instr(uuid, '<>') + 2)) AS sku_uuid, * FROM crawled_products
)
SELECT DISTINCT
    cluster_id, sku_uuid_a, sku_uuid_b,
    a.brand AS brand_a, a.product_url AS product_url_a, a.image_url AS image_url_a,
    b.brand AS brand_b, b.product_url AS product_url_b, b.image_url AS image_url_b
FROM match_snapshots
JOIN products a ON a.sku_uuid = sku_uuid_a
JOIN products b ON b.sku_uuid = sku_uuid_b
JOIN abnormal ON crawled_name = a.brand
