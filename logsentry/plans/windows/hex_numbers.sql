-- Each Security payload value that is a hex number, with its decimal text.
SELECT DISTINCT raw_value, TRY_CAST('0x' || regexp_replace(raw_value, '^0[xX]', '') AS UBIGINT)::VARCHAR AS decoded
FROM security_cells
WHERE regexp_full_match(raw_value, '(0[xX])?[[:xdigit:]]{1,16}')
