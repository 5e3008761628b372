-- Each store's matches per day, and how many came late or without keys.
SELECT
    timezone('UTC', matched_at)::DATE AS match_day,
    segment,
    base_source_store,
    count(*) AS row_count,
    count(*) FILTER (make_date(year::INT, month::INT, day::INT) - timezone('UTC', matched_at)::DATE > 7) AS late_rows,
    count(*) FILTER (sku_uuid_a IS NULL OR sku_uuid_b IS NULL) AS keyless_rows
FROM match_deltas WHERE matched_at IS NOT NULL AND base_source_store IS NOT NULL GROUP BY 1, 2, 3
