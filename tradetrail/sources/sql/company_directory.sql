-- uses: valid_directories, directory_entries
SELECT pos, cik, ticker
FROM directory_entries
WHERE file_id = (SELECT file_id FROM valid_directories ORDER BY fetched_at DESC, file_id DESC LIMIT 1)
