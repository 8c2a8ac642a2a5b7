SELECT event_key, field, raw_value, decoded
FROM security_cells
LEFT JOIN hex_numbers USING (raw_value)
WHERE raw_value NOT IN ('', '-')
QUALIFY bool_and(decoded IS NOT NULL AND raw_value ILIKE '0x%') OVER (PARTITION BY field)
