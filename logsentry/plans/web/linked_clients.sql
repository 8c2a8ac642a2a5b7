WITH RECURSIVE uses AS (
    SELECT DISTINCT client_ip, cookie FROM parsed_requests WHERE client_ip IS NOT NULL AND cookie NOT IN ('', '-')
), links AS (
    SELECT DISTINCT one.client_ip AS here, other.client_ip AS there FROM uses AS one JOIN uses AS other USING (cookie)
), clients AS (
    SELECT client_ip, count(*) FILTER (is_suspect) AS n_suspect
    FROM distinct_requests
    WHERE client_ip IS NOT NULL
    GROUP BY client_ip
), reach AS (
    SELECT client_ip, client_ip AS here FROM clients
    UNION
    SELECT client_ip, there FROM reach JOIN links USING (here)
)
SELECT
    client_ip, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(n_suspect) OVER (PARTITION BY group_id)::BIGINT AS group_suspect
FROM (SELECT client_ip, min(here) AS group_id FROM reach GROUP BY client_ip)
JOIN clients USING (client_ip)
