SELECT
    (SELECT coalesce(list_sort(list_distinct(list(server_port))), []) FROM parsed_requests) AS ports,
    ['200', '206', '302', '304', '404', '500'] AS codes,
    (SELECT coalesce(list(term ORDER BY term_no), []) FROM uri_vocabulary) AS terms
