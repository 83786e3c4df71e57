-- uses: valid_directories
SELECT file_id, fetched_at, pos::INTEGER AS pos,
       lpad(entry ->> 'cik_str', greatest(10, length(entry ->> 'cik_str'))::INTEGER, '0') AS cik,
       entry ->> 'ticker' AS ticker
FROM (
    SELECT file_id, fetched_at, unnest(entries) AS entry, unnest(range(len(entries))) AS pos
    FROM valid_directories
)
