-- The stored clusters merged with the plausible groups of the raw crawl and deliveries.
WITH RECURSIVE crawls AS (
    SELECT if(instr(uuid, '<>') = 0, '', substr(uuid, instr(uuid, '<>') + 2)) AS sku_uuid, * FROM crawled_products
    WHERE uuid IS NOT NULL AND brand IS NOT NULL AND store_name IN (SELECT store FROM store_priorities)
),
stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
brands AS (
    SELECT sku_uuid AS uuid_n, min(brand) AS brand FROM crawls GROUP BY sku_uuid
),
links AS (
    SELECT a.brand AS src, b.brand AS dst
    FROM match_deltas JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b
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
    SELECT
        dense_rank() OVER (ORDER BY component) + (SELECT greatest(max(cluster_id), 0) FROM brand_master) AS cluster_id,
        vertex AS crawled_name
    FROM grouped WHERE size BETWEEN 2 AND 49
),
id_links AS (
    SELECT s.cluster_id AS src, f.cluster_id AS dst FROM stored s JOIN found f USING (crawled_name)
),
id_arcs AS (
    SELECT src, dst FROM id_links UNION SELECT dst, src FROM id_links
),
id_reach(vertex, origin) AS (
    SELECT src, src FROM id_arcs
    UNION
    SELECT dst, origin FROM id_reach r JOIN id_arcs a ON src = vertex WHERE origin < dst
),
id_grouped AS (
    SELECT vertex, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM id_reach GROUP BY vertex
),
merged AS (
    SELECT DISTINCT coalesce(component, cluster_id) AS cluster_id, crawled_name
    FROM (FROM stored UNION FROM found) LEFT JOIN id_grouped ON vertex = cluster_id
)
SELECT cluster_id, crawled_name, CASE
    WHEN (cluster_id, crawled_name) IN (SELECT cluster_id, crawled_name FROM stored) THEN NULL
    WHEN crawled_name IN (SELECT crawled_name FROM brand_master) THEN 'U'
    ELSE 'I' END AS query_type
FROM merged
