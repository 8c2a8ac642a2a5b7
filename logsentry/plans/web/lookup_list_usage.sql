WITH entries AS (
    SELECT 'allowlist' AS list_name, user_agent AS entry, count(*) AS n_lines FROM allowed_agents GROUP BY ALL
    UNION ALL
    SELECT 'vocabulary', term, count(*) FROM uri_vocabulary GROUP BY ALL
), uses AS (
    SELECT 'allowlist' AS list_name, user_agent AS entry, event_key, client_ip FROM parsed_requests
    UNION ALL
    SELECT 'vocabulary', unnest(words), event_key, client_ip FROM parsed_requests
)
SELECT list_name, entry, n_lines, count(DISTINCT event_key) AS n_requests, count(DISTINCT client_ip) AS n_clients
FROM entries
LEFT JOIN uses USING (list_name, entry)
GROUP BY ALL
