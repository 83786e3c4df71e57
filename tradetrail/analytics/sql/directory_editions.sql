-- uses: valid_directories
SELECT max(file_id) AS file_id, fetched_at, row_number() OVER (ORDER BY fetched_at) AS edition
FROM valid_directories
GROUP BY fetched_at
