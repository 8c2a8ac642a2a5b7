SELECT
    ts::DATE AS log_day, prediction,
    row_number() OVER (PARTITION BY ts::DATE, prediction ORDER BY count(*) DESC, uri_stem)::INTEGER AS path_no,
    uri_stem, count(*) AS n_attacks, count(DISTINCT client_ip) AS n_clients,
    count(*) FILTER (starts_with(status, '2')) AS n_served
FROM scored_requests
WHERE prediction <> 'clean' AND ts IS NOT NULL AND uri_stem IS NOT NULL
GROUP BY ts::DATE, prediction, uri_stem
QUALIFY path_no <= 5
