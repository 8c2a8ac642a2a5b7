WITH outcomes AS (
    SELECT log_type, label AS truth, prediction FROM scored_events JOIN standing_verdicts USING (log_type, event_key)
)
SELECT
    log_type, label, count(*) FILTER (truth = label) AS n_true, count(*) FILTER (prediction = label) AS n_predicted,
    count(*) FILTER (truth = label AND prediction = label) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS precision_rate, n_correct / nullif(n_true, 0) AS recall_rate
FROM (SELECT DISTINCT log_type, unnest([truth, prediction]) AS label FROM outcomes)
JOIN outcomes USING (log_type)
GROUP BY log_type, label
