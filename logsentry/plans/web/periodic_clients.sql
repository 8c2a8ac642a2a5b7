SELECT
    client_ip, len(gaps) AS n_gaps, gaps[(len(gaps) + 1) // 2] AS median_gap,
    len([gap FOR gap IN gaps IF abs(gap - median_gap) * 10 <= median_gap]) AS n_regular,
    median_gap >= 10 AND n_regular * 5 >= n_gaps * 4 AS is_periodic
FROM (
    SELECT client_ip, list(request_gap::BIGINT ORDER BY request_gap) AS gaps
    FROM request_features
    WHERE request_gap > 0
    GROUP BY client_ip
)
WHERE len(gaps) >= 10
