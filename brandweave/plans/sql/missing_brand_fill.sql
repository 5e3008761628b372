-- The brand that most matched products of an unbranded product have.
WITH brands AS (
    SELECT uuid_n, min(brand) AS brand FROM product_dim WHERE brand IS NOT NULL GROUP BY uuid_n
),
pairs AS (
    SELECT sku_uuid_a, sku_uuid_b FROM match_snapshots UNION SELECT sku_uuid_b, sku_uuid_a FROM match_snapshots
),
unbranded AS (
    SELECT uuid_n FROM product_dim GROUP BY uuid_n HAVING count(brand) = 0
)
SELECT
    sku_uuid_a AS sku_uuid, brand, count(*) AS votes, (sum(count(*)) OVER (PARTITION BY sku_uuid_a))::BIGINT AS voters
FROM pairs JOIN brands ON uuid_n = sku_uuid_b WHERE sku_uuid_a IN (FROM unbranded) GROUP BY sku_uuid_a, brand
QUALIFY row_number() OVER (PARTITION BY sku_uuid_a ORDER BY votes DESC, brand) = 1
