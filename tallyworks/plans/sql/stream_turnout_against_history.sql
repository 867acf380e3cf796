SELECT line_id, l.annee, l.tour, code_circonscription, l.votants / l.inscrits AS turnout,
       h.annee AS previous_year, h.votants / h.inscrits AS previous_turnout,
       turnout - previous_turnout AS turnout_change
FROM presidential_stations l
LEFT JOIN (SELECT * FROM ${stored_presidential_turnout} WHERE inscrits > 0) h
    ON h.district_code = l.code_circonscription AND h.tour = l.tour AND h.annee < l.annee
WHERE l.inscrits > 0 AND l.votants IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY h.annee DESC, h.id) = 1
