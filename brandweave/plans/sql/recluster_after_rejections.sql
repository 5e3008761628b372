-- The pieces that disputed clusters fall into without the rejected matches.
WITH RECURSIVE brands AS (
    SELECT uuid_n, translate(min(brand), '"''', '') AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
rejected AS (
    SELECT sku_uuid_a, sku_uuid_b FROM match_rejections UNION SELECT sku_uuid_b, sku_uuid_a FROM match_rejections
),
placed AS (
    SELECT uuid_n, brand, cluster_id FROM brands JOIN stored ON crawled_name = brand
),
disputed AS (
    SELECT a.cluster_id FROM rejected
    JOIN placed a ON a.uuid_n = sku_uuid_a JOIN placed b ON b.uuid_n = sku_uuid_b AND b.cluster_id = a.cluster_id
),
links AS (
    SELECT a.cluster_id, a.brand AS src, b.brand AS dst
    FROM (SELECT sku_uuid_a, sku_uuid_b FROM match_snapshots EXCEPT FROM rejected)
    JOIN placed a ON a.uuid_n = sku_uuid_a JOIN placed b ON b.uuid_n = sku_uuid_b AND b.cluster_id = a.cluster_id
    UNION
    SELECT cluster_id, crawled_name, crawled_name FROM stored
),
arcs AS (
    SELECT cluster_id, src, dst FROM links UNION SELECT cluster_id, dst, src FROM links
),
reach(cluster_id, vertex, origin) AS (
    SELECT cluster_id, src, src FROM arcs
    UNION
    SELECT cluster_id, dst, origin FROM reach JOIN arcs USING (cluster_id) WHERE src = vertex AND origin < dst
),
grouped AS (
    SELECT cluster_id, vertex, min(origin) AS component, count(*) OVER (PARTITION BY cluster_id, min(origin)) AS size
    FROM reach GROUP BY cluster_id, vertex
),
pieces AS (
    SELECT *, size > 1 AND dense_rank() OVER (PARTITION BY cluster_id ORDER BY size DESC, component) > 1 AS needs_id
    FROM grouped WHERE cluster_id IN (FROM disputed)
)
SELECT cluster_id AS old_cluster_id, vertex AS crawled_name, component AS group_name, size AS group_size, CASE
    WHEN size = 1 THEN -1
    WHEN NOT needs_id THEN cluster_id
    ELSE (SELECT max(cluster_id) FROM brand_master)
        + dense_rank() OVER (PARTITION BY needs_id ORDER BY cluster_id, component) END AS new_cluster_id
FROM pieces
