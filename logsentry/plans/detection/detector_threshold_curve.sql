WITH margins AS (
    SELECT
        label <> 'clean' AS is_attack,
        (max(score) FILTER (prediction <> 'clean') - max(score) FILTER (prediction = 'clean'))::BIGINT AS margin
    FROM line_class_scores
    JOIN standing_verdicts USING (event_key)
    WHERE NOT is_legacy AND log_type = 'DB'
    GROUP BY event_key, label
)
SELECT DISTINCT
    margin AS threshold,
    count(*) FILTER (is_attack) OVER (ORDER BY margin DESC) AS n_caught,
    count(*) FILTER (NOT is_attack) OVER (ORDER BY margin DESC) AS n_false,
    n_caught / nullif(count(*) FILTER (is_attack) OVER (), 0) AS caught_rate,
    n_false / nullif(count(*) FILTER (NOT is_attack) OVER (), 0) AS false_rate
FROM margins
WHERE margin IS NOT NULL
