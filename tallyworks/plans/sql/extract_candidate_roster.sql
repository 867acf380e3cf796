SELECT name, row_number() OVER (ORDER BY name) AS line_no
FROM (SELECT DISTINCT candidate AS name FROM ${named_cells} WHERE candidate <> '')
