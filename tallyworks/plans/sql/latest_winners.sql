SELECT * FROM ${district_winners}
WHERE election_type = 'Presidentielle'
QUALIFY election_year = max(election_year) OVER ()
