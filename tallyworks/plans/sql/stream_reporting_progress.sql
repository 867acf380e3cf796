SELECT annee, tour, code_departement,
       time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(counted_at))) AS window_start,
       count(*) AS n_lines,
       count(*) FILTER (epoch_us(received_at) - epoch_us(counted_at) > 3600000000) AS n_late,
       coalesce(sum(votants), 0)::BIGINT AS votants
FROM ${distinct_lines}
WHERE counted_at IS NOT NULL AND code_departement IS NOT NULL
GROUP BY ALL
