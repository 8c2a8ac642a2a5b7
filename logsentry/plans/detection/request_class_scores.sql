-- Per distinct request and form of features, each class's score apart from the gap, and the gap's
-- weight. The gap is left open because jobs measure it in different ways.
WITH inputs AS (
    SELECT false AS is_legacy, * FROM request_features WHERE NOT is_copy
    UNION ALL
    SELECT true, * REPLACE (method AS status, regexp_extract_all(method, '[\pL\pN_]+') AS words)
    FROM request_features WHERE NOT is_copy
), sums AS (
    SELECT
        is_legacy, event_key, class_id, coalesce(label, 'unknown') AS prediction,
        sum(if(feature = 'request_gap', weight, 0))::DOUBLE AS per_second,
        sum(weight::DOUBLE * coalesce(CASE
            WHEN feature = 'bias' OR feature = 'port_' || server_port THEN 1
            WHEN feature = 'request_bytes' THEN request_bytes
            WHEN feature = 'response_bytes' THEN response_bytes
            WHEN feature = 'unknown_agent' THEN unknown_agent
            WHEN regexp_full_match(feature, 'status_(200|206|302|304|404|500)')
                THEN contains(status, substr(feature, 8))::INTEGER
            WHEN feature IN (SELECT 'term_' || term FROM uri_vocabulary)
                THEN list_contains(words, substr(feature, 6))::INTEGER
        END, 0)) AS base
    FROM inputs
    JOIN (SELECT * FROM model_weights LEFT JOIN class_labels USING (log_type, class_id)) ON log_type = 'IIS'
    GROUP BY ALL
)
SELECT is_legacy, event_key, list(sums) AS classes FROM sums GROUP BY ALL
