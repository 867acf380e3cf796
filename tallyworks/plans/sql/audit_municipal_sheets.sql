WITH per_row AS (
    SELECT file_path, count(DISTINCT row_no) AS n_rows, count(*) - n_rows AS repeated_rows,
           count(DISTINCT row_no) FILTER (annee IS NULL OR tour IS NULL OR num_circ IS NULL)
               AS unkeyed_rows,
           count(DISTINCT row_no)
               FILTER (NOT starts_with(file_path, 'data/' || annee || '/' || tour || '/'))
               AS misfiled_rows,
           count(DISTINCT num_circ) AS n_districts
    FROM municipal_stations
    GROUP BY file_path
), per_cell AS (
    SELECT file_path, count(DISTINCT candidate) AS n_names,
           count(DISTINCT candidate) FILTER (n_columns > 1) AS colliding_names,
           count(*) FILTER (cell IS NOT NULL AND votes IS NULL) AS bad_cells
    FROM (SELECT *, count(*) OVER (PARTITION BY file_path, row_no, candidate) AS n_columns
          FROM ${named_cells}
          WHERE copy_no = 1)
    GROUP BY file_path
)
SELECT per_row.*, coalesce(n_names, 0) AS n_names, coalesce(colliding_names, 0) AS colliding_names,
       coalesce(bad_cells, 0) AS bad_cells
FROM per_row LEFT JOIN per_cell USING (file_path)
