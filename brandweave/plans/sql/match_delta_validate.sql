-- A verdict on the keys and the score of every delivered match.
WITH parsed AS (
    SELECT *, if(regexp_full_match(score, '[0-9]+(\.[0-9]+)?'), try_cast(score AS DOUBLE), NULL) AS number
    FROM match_deltas
)
SELECT uuid_a, uuid_b, sku_uuid_a, sku_uuid_b, if(number <= 1, number, NULL) AS score, CASE
    WHEN ('' IN (uuid_a, uuid_b, sku_uuid_a, sku_uuid_b)) IS NOT false THEN 'missing_key'
    WHEN sku_uuid_a <> if(instr(uuid_a, '<>') = 0, '', substr(uuid_a, instr(uuid_a, '<>') + 2)) THEN 'key_mismatch'
    WHEN sku_uuid_b <> if(instr(uuid_b, '<>') = 0, '', substr(uuid_b, instr(uuid_b, '<>') + 2)) THEN 'key_mismatch'
    WHEN number <= 1 THEN 'ok'
    ELSE 'bad_score' END AS verdict
FROM parsed
