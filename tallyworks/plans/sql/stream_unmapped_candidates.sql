SELECT candidate AS name, count(*) AS n_cells, coalesce(sum(votes), 0)::BIGINT AS votes,
       make_timestamp(epoch_us(min(received_at))) AS first_seen,
       first(file_path ORDER BY received_at, file_path) AS first_file
FROM ${named_cells}
WHERE candidate <> '' AND candidate NOT IN (SELECT full_name FROM party_lookup)
GROUP BY candidate
