WITH roster AS ${roster_names}
SELECT * FROM ${one_sided_names}
