-- Each brand's first piece of plausible size as the weight demanded of a link doubles.
WITH RECURSIVE weighted AS (
    SELECT
        least(brand_a, brand_b) AS src, greatest(brand_a, brand_b) AS dst,
        count(DISTINCT (least(sku_uuid_a, sku_uuid_b), greatest(sku_uuid_a, sku_uuid_b))) AS weight
    FROM staged_matches WHERE brand_a <> brand_b GROUP BY ALL
),
demands(min_weight) AS (
    SELECT 1::BIGINT
    UNION ALL
    SELECT 2 * min_weight FROM demands WHERE min_weight <= (SELECT max(weight) FROM weighted)
),
links AS (
    SELECT min_weight, src, dst FROM weighted JOIN demands ON weight >= min_weight
    UNION
    SELECT min_weight, unnest([src, dst]), unnest([src, dst]) FROM weighted JOIN demands ON weight < min_weight
),
arcs AS (
    SELECT min_weight, src, dst FROM links UNION SELECT min_weight, dst, src FROM links
),
reach(min_weight, vertex, origin) AS (
    SELECT min_weight, src, src FROM arcs
    UNION
    SELECT min_weight, dst, origin FROM reach JOIN arcs USING (min_weight) WHERE src = vertex AND origin < dst
),
grouped AS (
    SELECT min_weight, vertex, min(origin) AS component, count(*) OVER (PARTITION BY min_weight, min(origin)) AS size
    FROM reach GROUP BY min_weight, vertex
)
SELECT vertex AS brand, component AS piece_name, size AS piece_size, min_weight FROM grouped WHERE size <= 30
QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY min_weight) = 1
