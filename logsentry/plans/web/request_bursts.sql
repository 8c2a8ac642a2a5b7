SELECT
    ends.client_ip, count(*) AS peak_requests, ends.server_time AS peak_time,
    count(DISTINCT uri_stem) AS n_paths, count(*) FILTER (contains(status, '404')) AS n_not_found
FROM (SELECT DISTINCT client_ip, server_time FROM parsed_requests) AS ends
JOIN distinct_requests AS inside ON inside.client_ip = ends.client_ip
    AND inside.server_time BETWEEN ends.server_time - INTERVAL 59 SECOND AND ends.server_time
GROUP BY ends.client_ip, ends.server_time
HAVING count(*) >= 8
QUALIFY row_number() OVER (PARTITION BY ends.client_ip ORDER BY count(*) DESC, ends.server_time) = 1
