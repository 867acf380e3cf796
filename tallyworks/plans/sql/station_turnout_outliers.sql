SELECT line_id, annee, tour, code_circonscription, turnout,
       (sorted[(n_stations + 1) // 2] + sorted[n_stations // 2 + 1]) / 2 AS district_median,
       n_stations
FROM (
    SELECT annee, tour, code_circonscription, count(*) AS n_stations,
           list_sort(list(votants / inscrits)) AS sorted,
           unnest(list({line_id: line_id, turnout: votants / inscrits}), recursive := true)
    FROM ${latest_district_reports}
    WHERE inscrits > 0 AND votants IS NOT NULL
    GROUP BY annee, tour, code_circonscription
)
WHERE abs(turnout - district_median) > 0.25
