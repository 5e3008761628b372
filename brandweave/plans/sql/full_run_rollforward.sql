-- The full run of the first delivery after the newest snapshot.
WITH previous AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS dated FROM match_snapshots WHERE segment = 'pets'
    QUALIFY dated = max(dated) OVER ()
),
delivered AS (
    SELECT *, make_date(year::INT, month::INT, day::INT) AS dated FROM match_deltas
    WHERE segment = 'pets' AND dated > (SELECT max(dated) FROM previous) QUALIFY dated = min(dated) OVER ()
),
listed AS (
    SELECT uuid FROM listed_products
    WHERE segment = 'pets' AND make_date(year::INT, month::INT, day::INT) = (SELECT min(dated) FROM delivered)
),
combined AS (
    SELECT uuid_a, uuid_b, sku_uuid_a, sku_uuid_b, score, base_source_store, comp_source_store FROM previous
    UNION
    SELECT
        uuid_a, uuid_b, sku_uuid_a, sku_uuid_b,
        if(regexp_full_match(score, '[0-9]+(\.[0-9]+)?'), try_cast(score AS DOUBLE), NULL),
        base_source_store, comp_source_store
    FROM delivered
)
SELECT (SELECT min(dated) FROM delivered) AS run_date, * FROM combined
WHERE uuid_a IN (FROM listed) AND uuid_b IN (FROM listed)
