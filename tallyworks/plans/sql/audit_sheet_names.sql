WITH roster AS ${extract_candidate_roster}
SELECT * FROM ${one_sided_names}
