WITH RECURSIVE attacks AS (
    SELECT *, row_number() OVER (PARTITION BY host, prediction ORDER BY indexed_at, event_key) AS place
    FROM (
        SELECT DISTINCT coalesce(host, '') AS host, prediction, indexed_at, event_key
        FROM scored_lines
        WHERE prediction <> 'clean'
    )
), steps AS (
    SELECT sent.host, sent.prediction, sent.indexed_at, sent.event_key, sent.place, min(later.place) AS next_place
    FROM attacks AS sent
    LEFT JOIN attacks AS later ON later.host = sent.host AND later.prediction = sent.prediction
        AND later.indexed_at >= sent.indexed_at + INTERVAL 600 SECOND
    GROUP BY ALL
), notified AS (
    SELECT *, 0::BIGINT AS n_held FROM steps WHERE place = 1
    UNION ALL
    SELECT steps.*, steps.place - notified.place - 1
    FROM notified
    JOIN steps ON steps.host = notified.host AND steps.prediction = notified.prediction
        AND steps.place = notified.next_place
)
SELECT host, prediction, indexed_at AS notified_at, event_key, n_held FROM notified
