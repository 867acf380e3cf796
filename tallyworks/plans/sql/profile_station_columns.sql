WITH layout AS (
    SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal,
           CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                            WHEN 'VARCHAR' THEN 'string' ELSE 'timestamp' END AS data_type
    FROM (DESCRIBE presidential_stations)
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM presidential_stations)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM presidential_stations) AS n_rows,
       count(cell) AS n_filled,
       min(CASE WHEN data_type LIKE '%int' THEN TRY_CAST(cell AS BIGINT) END) AS min_value,
       max(CASE WHEN data_type LIKE '%int' THEN TRY_CAST(cell AS BIGINT) END) AS max_value
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, data_type
