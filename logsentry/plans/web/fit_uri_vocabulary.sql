SELECT row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_no, term, count(*) AS n_requests
FROM (SELECT unnest(list_distinct(words)) AS term FROM distinct_requests)
GROUP BY term
QUALIFY term_no < 100
