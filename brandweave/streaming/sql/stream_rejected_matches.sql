-- The matches that a customer rejected within two weeks of their making.
WITH reports AS (
    SELECT report_id, sku_uuid_a, sku_uuid_b, reported_at FROM match_rejections
    UNION
    SELECT report_id, sku_uuid_b, sku_uuid_a, reported_at FROM match_rejections
)
SELECT DISTINCT report_id, sku_uuid_a, sku_uuid_b, matched_at, reported_at
FROM match_deltas JOIN reports USING (sku_uuid_a, sku_uuid_b)
WHERE reported_at BETWEEN matched_at AND matched_at + INTERVAL 336 HOURS
