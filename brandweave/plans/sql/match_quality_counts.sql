-- Completeness and catalog coverage of each snapshot.
SELECT
    segment,
    make_date(year::INT, month::INT, day::INT) AS snapshot_date,
    count(*) AS row_count,
    count(uuid_a || uuid_b || sku_uuid_a || sku_uuid_b || score
        || base_source_store || comp_source_store || match_source)
        AS complete_rows,
    len(list_distinct(list(uuid_a) || list(uuid_b))) AS distinct_uuids,
    count(a.uuid) AS side_a_known,
    count(a.uuid || b.uuid) AS both_known
FROM match_snapshots
LEFT JOIN (SELECT DISTINCT uuid FROM crawled_products) a ON a.uuid = uuid_a
LEFT JOIN (SELECT DISTINCT uuid FROM crawled_products) b ON b.uuid = uuid_b
GROUP BY segment, snapshot_date
