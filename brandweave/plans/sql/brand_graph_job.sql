-- The matched brands of the crawl with ids, stores and connected groups.
WITH RECURSIVE listings AS (
    SELECT * FROM crawled_products WHERE brand IS NOT NULL AND store_name IS NOT NULL
),
links AS (
    SELECT a.brand AS src, a.store_name AS src_store, b.brand AS dst, b.store_name AS dst_store
    FROM match_snapshots JOIN listings a ON a.uuid = uuid_a JOIN listings b ON b.uuid = uuid_b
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
vertices AS (
    SELECT row_number() OVER (ORDER BY src) - 1 AS id, src AS brand, list(src_store ORDER BY src_store) AS stores
    FROM (SELECT src, src_store FROM links UNION SELECT dst, dst_store FROM links) GROUP BY src
)
SELECT v.id, v.brand, v.stores AS source_store_list, least_vertex.id AS component, size AS component_size
FROM grouped JOIN vertices v ON v.brand = vertex JOIN vertices least_vertex ON least_vertex.brand = component
