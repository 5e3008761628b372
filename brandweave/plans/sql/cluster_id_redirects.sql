-- The stored cluster ids that the merge retires, and their successors.
WITH RECURSIVE dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
),
stored AS (
    SELECT DISTINCT cluster_id, crawled_name FROM brand_master
    WHERE source = 'BC' AND cluster_id > 0 AND crawled_name IS NOT NULL
),
links AS (
    SELECT a.name AS src, b.name AS dst FROM staged_matches
    JOIN dictionary a ON a.name = translate(brand_a, '"''', '')
    JOIN dictionary b ON b.name = translate(brand_b, '"''', '')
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
    FROM grouped WHERE size > 1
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
SELECT
    vertex AS retired_id,
    component AS survivor_id,
    (SELECT count(*) FROM stored WHERE cluster_id = vertex) AS retired_size,
    (SELECT count(*) FROM merged WHERE cluster_id = component) AS merged_size
FROM id_grouped WHERE vertex <> component AND vertex IN (SELECT cluster_id FROM stored)
