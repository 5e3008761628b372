-- The clusters after all staged matches. The ids of new clusters are those that a single batch gives.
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
members AS (
    SELECT *, cluster_id AS old_id FROM stored UNION ALL SELECT *, NULL FROM found
),
all_links AS (
    SELECT crawled_name AS src, min(crawled_name) OVER (PARTITION BY cluster_id) AS dst FROM members
),
all_arcs AS (
    SELECT src, dst FROM all_links UNION SELECT dst, src FROM all_links
),
all_reach(vertex, origin) AS (
    SELECT src, src FROM all_arcs
    UNION
    SELECT dst, origin FROM all_reach r JOIN all_arcs a ON src = vertex WHERE origin < dst
),
all_grouped AS (
    SELECT vertex, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM all_reach GROUP BY vertex
)
SELECT DISTINCT
    crawled_name,
    component AS group_name,
    min(old_id) OVER (PARTITION BY component) AS old_id,
    min(cluster_id) OVER (PARTITION BY component) AS cluster_id
FROM members JOIN all_grouped ON vertex = crawled_name
