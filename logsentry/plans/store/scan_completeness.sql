SELECT
    scan_id, count(*) AS n_pages, count(*) - count(hits) AS n_bad_pages, max(total) AS announced,
    coalesce(sum(len(hits)), 0)::BIGINT AS n_hits,
    list_unique(flatten(list([hit ->> '$._id' FOR hit IN coalesce(hits, [])])))::BIGINT AS n_documents,
    n_documents IS NOT DISTINCT FROM announced AS is_complete
FROM checked_pages
GROUP BY scan_id
