SELECT shipper, event_key, index_name, page_id, fetched_at, ts, host
FROM page_hits
WHERE event_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shipper, event_key ORDER BY fetched_at, page_id, hit_no) = 1
