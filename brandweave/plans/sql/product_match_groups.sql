-- The transitive closure of each segment's latest matches.
WITH RECURSIVE brands AS (
    SELECT uuid_n, min(brand) AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
newest AS (
    SELECT segment, sku_uuid_a AS src, sku_uuid_b AS dst FROM match_snapshots
    QUALIFY rank() OVER (PARTITION BY segment ORDER BY year DESC, month DESC, day DESC) = 1
),
links AS (
    SELECT * FROM newest WHERE src IS NOT NULL AND dst IS NOT NULL
),
arcs AS (
    SELECT segment, src, dst FROM links UNION SELECT segment, dst, src FROM links
),
reach(segment, vertex, origin) AS (
    SELECT segment, src, src FROM arcs
    UNION
    SELECT a.segment, dst, origin FROM reach r JOIN arcs a ON src = vertex AND a.segment = r.segment WHERE origin < dst
),
grouped AS (
    SELECT segment, vertex, min(origin) AS component, count(*) OVER (PARTITION BY segment, min(origin)) AS size
    FROM reach GROUP BY segment, vertex
)
SELECT
    segment, vertex AS sku_uuid, component AS group_key, size AS group_size,
    count(DISTINCT brand) OVER (PARTITION BY segment, component) AS group_brands
FROM grouped LEFT JOIN brands ON uuid_n = vertex
