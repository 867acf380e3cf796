WITH cells AS (
    UNPIVOT (SELECT district_code AS code, * REPLACE (district_code::DOUBLE AS district_code)
             FROM ${build_feature_table})
    ON COLUMNS(* EXCLUDE (code, party_label, winning_party)) INTO NAME feature VALUE raw_value
), scales AS (
    SELECT feature, avg(raw_value) AS mean,
           CASE WHEN count(DISTINCT raw_value) > 1 THEN stddev_pop(raw_value) ELSE 0 END
               AS deviation
    FROM cells
    GROUP BY feature
)
SELECT code AS district_code, party_label, feature, raw_value, mean, deviation,
       CASE WHEN deviation > 0 THEN (raw_value - mean) / deviation ELSE 0 END AS scaled_value
FROM cells JOIN scales USING (feature)
