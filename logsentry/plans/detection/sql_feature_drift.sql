WITH cells AS (
    SELECT ts::DATE AS seen_on, feature, amount, count(*) AS n
    FROM (UNPIVOT (SELECT * FROM sql_features) ON COLUMNS(* EXCLUDE (event_key, ts)) INTO NAME feature VALUE amount)
    WHERE ts IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT log_day, feature, amount, if(seen_on = log_day, n, 0) AS today, if(seen_on < log_day, n, 0) AS earlier
    FROM (SELECT DISTINCT seen_on AS log_day FROM cells WHERE seen_on > (SELECT min(seen_on) FROM cells))
    JOIN cells ON seen_on <= log_day
), compared AS (
    SELECT *, sum(today) OVER up_to / sum(today) OVER whole - sum(earlier) OVER up_to / sum(earlier) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY log_day, feature), up_to AS (PARTITION BY log_day, feature ORDER BY amount)
)
SELECT
    log_day, feature, sum(today)::BIGINT AS n_rows, sum(earlier)::BIGINT AS n_baseline,
    sum(amount * today) / n_rows AS day_mean, sum(amount * earlier) / n_baseline AS baseline_mean,
    max(abs(gap)) AS distance
FROM compared
GROUP BY log_day, feature
