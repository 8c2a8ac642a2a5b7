WITH shaped AS (
    SELECT DISTINCT
        event_key, host, ts,
        query.regexp_replace('''[^'']*''', '?', 'g')
            .regexp_replace('\b[0-9]\w*', '?', 'g')
            .regexp_replace('\?([,. ]*\?)+', '?', 'g')
            .regexp_replace(' +', ' ', 'g')
            .trim(' ')
            .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shape
    FROM database_lines
    WHERE ends_with(entry_field, ' Query')
)
SELECT
    shape, count(*) AS n_queries, count(DISTINCT host) AS n_hosts, min(ts) AS first_ts,
    min(event_key) AS example_key
FROM shaped
GROUP BY shape
