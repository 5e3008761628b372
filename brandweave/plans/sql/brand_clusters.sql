-- The clusters that the staged matches form on their own.
WITH RECURSIVE dictionary AS (
    SELECT DISTINCT translate(crawled_name, '"''', '') AS name FROM crawled_brands WHERE crawled_name IS NOT NULL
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
)
SELECT * FROM found
