-- Last week's matches that are gone this week.
WITH feed AS (
    SELECT *, dense_rank() OVER (ORDER BY year DESC, month DESC, day DESC) AS recency
    FROM match_snapshots WHERE segment = 'pets' AND match_source = 'fastlane'
),
rejected AS (
    SELECT sku_uuid_a, sku_uuid_b FROM match_rejections UNION SELECT sku_uuid_b, sku_uuid_a FROM match_rejections
),
gone AS (
    SELECT sku_uuid_a, sku_uuid_b FROM feed WHERE recency = 2 AND sku_uuid_a IS NOT NULL AND sku_uuid_b IS NOT NULL
    EXCEPT
    SELECT sku_uuid_a, sku_uuid_b FROM feed WHERE recency = 1
)
SELECT
    sku_uuid_a,
    sku_uuid_b,
    EXISTS (FROM feed f WHERE recency = 1 AND f.sku_uuid_a = g.sku_uuid_b AND f.sku_uuid_b = g.sku_uuid_a)
        AS mirror_remains,
    EXISTS (FROM rejected r WHERE r.sku_uuid_a = g.sku_uuid_a AND r.sku_uuid_b = g.sku_uuid_b) AS rejected
FROM gone g
