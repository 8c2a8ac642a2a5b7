WITH originals AS (
    SELECT DISTINCT shipper, event_key, index_name, ts, host FROM log_events
), incoming AS (
    SELECT shipper, event_key, index_name, ts, host
    FROM page_hits
    WHERE event_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipper, event_key ORDER BY fetched_at DESC, page_id DESC, hit_no DESC
    ) = 1
)
SELECT *, 'kept' AS outcome FROM originals ANTI JOIN incoming USING (shipper, event_key)
UNION ALL
SELECT *, 'replaced' FROM incoming SEMI JOIN originals USING (shipper, event_key)
UNION ALL
SELECT *, 'inserted' FROM incoming ANTI JOIN originals USING (shipper, event_key)
