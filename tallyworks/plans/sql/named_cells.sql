-- One row per headed candidate cell. `copy_no` numbers the copies of its sheet row.
SELECT * EXCLUDE (entry), entry.cell,
       regexp_replace(regexp_replace(entry.header, '^(M\. |Mme )', ''), ${padding}, '', 'g')
           AS candidate,
       CASE WHEN regexp_full_match(entry.cell, '[0-9]{1,9}')
            THEN TRY_CAST(entry.cell AS BIGINT) END AS votes
FROM (
    SELECT file_path, row_no, annee, tour, num_circ, received_at, copy_no,
           unnest(candidate_cells) AS entry
    FROM (SELECT *, row_number() OVER (PARTITION BY file_path, row_no) AS copy_no
          FROM municipal_stations)
)
WHERE entry.header IS NOT NULL
