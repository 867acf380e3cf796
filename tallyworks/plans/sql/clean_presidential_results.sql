WITH stations AS ${complete_stations}
SELECT * FROM ${presidential_district_results}
