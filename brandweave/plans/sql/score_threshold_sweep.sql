-- The clusters that remain when matches below each score are ignored.
WITH RECURSIVE brands AS (
    SELECT uuid_n, min(brand) AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
thresholds AS (
    SELECT unnest([70, 80, 90, 95]) AS threshold_pct
),
links AS (
    SELECT threshold_pct, a.brand AS src, b.brand AS dst
    FROM match_snapshots JOIN brands a ON a.uuid_n = sku_uuid_a JOIN brands b ON b.uuid_n = sku_uuid_b
    JOIN thresholds ON score BETWEEN threshold_pct / 100 AND 1
),
arcs AS (
    SELECT threshold_pct, src, dst FROM links UNION SELECT threshold_pct, dst, src FROM links
),
reach(threshold_pct, vertex, origin) AS (
    SELECT threshold_pct, src, src FROM arcs
    UNION
    SELECT threshold_pct, dst, origin FROM reach JOIN arcs USING (threshold_pct) WHERE src = vertex AND origin < dst
),
grouped AS (
    SELECT
        threshold_pct, vertex, min(origin) AS component,
        count(*) OVER (PARTITION BY threshold_pct, min(origin)) AS size
    FROM reach GROUP BY threshold_pct, vertex
)
SELECT
    threshold_pct,
    count(DISTINCT component) AS clusters,
    count(vertex) AS clustered_brands,
    count(DISTINCT component) FILTER (size > 30) AS abnormal,
    coalesce(max(size), 0) AS largest
FROM thresholds LEFT JOIN (FROM grouped WHERE size > 1) USING (threshold_pct) GROUP BY threshold_pct
