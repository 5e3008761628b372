-- The delivered pairs that their segment's newest snapshot lacks.
SELECT segment, sku_uuid_a, sku_uuid_b FROM match_deltas WHERE sku_uuid_a IS NOT NULL AND sku_uuid_b IS NOT NULL
EXCEPT
SELECT segment, sku_uuid_a, sku_uuid_b FROM match_snapshots
QUALIFY rank() OVER (PARTITION BY segment ORDER BY year DESC, month DESC, day DESC) = 1
