-- Each segment's full run after all deliveries: a pair lasts from an arrival if it is listed ever after.
WITH snapshot AS (
    SELECT segment, uuid_a, uuid_b, make_date(year::INT, month::INT, day::INT) AS dated FROM match_snapshots
    QUALIFY dated = max(dated) OVER (PARTITION BY segment)
),
delivered AS (
    SELECT segment, uuid_a, uuid_b, make_date(year::INT, month::INT, day::INT) AS dated FROM match_deltas d
    WHERE dated > (SELECT max(s.dated) FROM snapshot s WHERE s.segment = d.segment)
),
steps AS (
    SELECT DISTINCT segment, dated AS step FROM delivered
),
listed AS (
    SELECT DISTINCT segment, uuid, make_date(year::INT, month::INT, day::INT) AS step FROM listed_products
),
arrivals AS (
    SELECT * FROM (FROM snapshot UNION FROM delivered) WHERE uuid_a IS NOT NULL AND uuid_b IS NOT NULL
),
broken AS (
    SELECT r.* FROM arrivals r
    JOIN steps s ON s.segment = r.segment AND s.step >= r.dated
    LEFT JOIN listed a ON a.segment = r.segment AND a.step = s.step AND a.uuid = uuid_a
    LEFT JOIN listed b ON b.segment = r.segment AND b.step = s.step AND b.uuid = uuid_b
    WHERE a.uuid IS NULL OR b.uuid IS NULL
)
SELECT segment, uuid_a, uuid_b, min(dated) AS since FROM (FROM arrivals EXCEPT FROM broken) GROUP BY ALL
