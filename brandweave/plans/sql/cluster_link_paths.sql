-- Shortest chains from the main hub of each oversized group.
WITH RECURSIVE links AS (
    SELECT brand_a AS src, brand_b AS dst FROM staged_matches WHERE brand_a <> brand_b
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
hubs AS (
    SELECT vertex FROM grouped JOIN arcs ON src = vertex WHERE size > 30 GROUP BY component, vertex
    QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, vertex) = 1
),
paths(brand, root, hops, via) USING KEY (brand) AS (
    SELECT vertex, vertex, 0::BIGINT, NULL::VARCHAR FROM hubs
    UNION ALL
    SELECT dst, root, hops + 1, min(src) FROM paths JOIN arcs ON src = brand
    WHERE dst NOT IN (SELECT brand FROM recurring.paths) GROUP BY dst, root, hops
)
SELECT * FROM paths
