SELECT election_type, len(held)::INTEGER AS n_years, held[2] AS previous_year,
       held[1] AS latest_year, len(held) >= 2 AS usable
FROM (SELECT election_type, list_sort(list(DISTINCT election_year), 'DESC') AS held
      FROM ${flat_vote_view}
      GROUP BY election_type)
