SELECT * EXCLUDE (vote_id, nom, prenom) FROM ${database_round_trip}
