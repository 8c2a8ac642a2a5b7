-- The saved responses; `hits` is null for a bad page.
SELECT
    page_id, scan_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    CASE WHEN json_type(response, '$.hits.hits') = 'ARRAY' THEN response -> '$.hits.hits[*]' END AS hits,
    CASE WHEN hits IS NOT NULL AND json_type(response, '$.hits.total') IN ('BIGINT', 'UBIGINT')
        THEN (response ->> '$.hits.total')::BIGINT END AS total
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS response FROM search_pages)
