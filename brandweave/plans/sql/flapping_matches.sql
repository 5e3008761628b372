-- The matches that are present in two or more separate spells.
WITH present AS (
    SELECT DISTINCT
        segment, sku_uuid_a, sku_uuid_b, make_date(year::INT, month::INT, day::INT) AS seen,
        dense_rank() OVER (PARTITION BY segment ORDER BY year, month, day) AS place
    FROM match_snapshots WHERE match_source = 'fastlane'
),
spelled AS (
    SELECT *, place - row_number() OVER (PARTITION BY segment, sku_uuid_a, sku_uuid_b ORDER BY place) AS spell
    FROM present WHERE sku_uuid_a IS NOT NULL AND sku_uuid_b IS NOT NULL
)
SELECT
    segment, sku_uuid_a, sku_uuid_b,
    count(DISTINCT spell) AS spells, count(*) AS dates_present, min(seen) AS first_date, max(seen) AS last_date
FROM spelled GROUP BY ALL HAVING spells > 1
