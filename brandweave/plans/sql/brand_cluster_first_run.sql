-- Every dictionary name with the cluster that the newest snapshot puts it in.
WITH RECURSIVE feed AS (
    SELECT *, dense_rank() OVER (ORDER BY year DESC, month DESC, day DESC) AS recency
    FROM match_snapshots WHERE segment = 'pets' AND match_source = 'fastlane'
),
dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
),
brands AS (
    SELECT uuid_n, name FROM product_dim JOIN dictionary ON name = translate(brand, '"''', '')
),
links AS (
    SELECT a.name AS src, b.name AS dst
    FROM feed JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b WHERE recency = 1
),
arcs AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
),
reach(vertex, origin) AS (
    SELECT src, src FROM arcs
    UNION
    SELECT dst, origin FROM reach r JOIN arcs a ON src = vertex WHERE origin < dst
),
grouped AS (
    SELECT vertex, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM reach GROUP BY vertex
),
found AS (
    SELECT vertex, dense_rank() OVER (ORDER BY component) AS cluster_id FROM grouped WHERE size > 1
)
SELECT
    name AS crawled_name, cluster_id, if(cluster_id IS NULL, 'unmatched_brands', 'new_brand_cluster/insert') AS folder
FROM dictionary LEFT JOIN found ON vertex = name
