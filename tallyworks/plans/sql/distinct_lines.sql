-- Each delivered station line once.
SELECT * FROM ${slotted_stations} QUALIFY row_number() OVER (PARTITION BY line_id) = 1
