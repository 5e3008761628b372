-- The pairs that each snapshot of a feed added and removed.
WITH dated AS (
    SELECT DISTINCT segment, match_source, sku_uuid_a, sku_uuid_b, make_date(year::INT, month::INT, day::INT) AS seen
    FROM match_snapshots WHERE match_source IS NOT NULL
),
snapshots AS (
    SELECT
        segment, match_source, seen AS snapshot_date, lag(seen) OVER by_date AS previous_date,
        count(sku_uuid_a || sku_uuid_b) AS pairs,
        lag(count(sku_uuid_a || sku_uuid_b), 1, 0) OVER by_date AS previous_pairs
    FROM dated GROUP BY segment, match_source, seen
    WINDOW by_date AS (PARTITION BY segment, match_source ORDER BY seen)
),
overlap AS (
    SELECT segment, match_source, a.seen AS snapshot_date, b.seen AS previous_date, count(*) AS common
    FROM dated a JOIN dated b USING (segment, match_source, sku_uuid_a, sku_uuid_b) GROUP BY ALL
)
SELECT
    segment, match_source, snapshot_date, previous_date, pairs,
    pairs - coalesce(common, 0) AS added, previous_pairs - coalesce(common, 0) AS removed
FROM snapshots LEFT JOIN overlap USING (segment, match_source, snapshot_date, previous_date)
