-- The directory downloads that are one JSON object in which every entry has a CIK and a ticker.
WITH parsed AS (
    SELECT file_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM directory_files
)
SELECT file_id, fetched_at, json_extract(document, '$.*') AS entries
FROM parsed
WHERE json_type(document) = 'OBJECT'
  AND len(entries) = len(list_filter(entries, lambda entry:
        json_type(entry, '$.cik_str') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
        AND json_type(entry, '$.ticker') = 'VARCHAR'))
