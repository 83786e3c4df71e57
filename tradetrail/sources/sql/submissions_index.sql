WITH lists AS (
    SELECT file_id, cik,
           from_json(CASE WHEN json_valid(body) THEN body::JSON -> '$.filings.recent' END,
               '{"accessionNumber": ["VARCHAR"], "form": ["VARCHAR"], "acceptanceDateTime": ["VARCHAR"]}'
           ) AS recent
    FROM submission_files
),
zipped AS (
    SELECT file_id, cik,
           list_zip(recent.accessionNumber, recent.form, recent.acceptanceDateTime, true) AS items
    FROM lists
),
listed AS (
    SELECT file_id, pos::INTEGER AS pos, cik, item[1] AS accession_number, item[2] AS form,
           CASE WHEN regexp_full_match(item[3],
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)')
                THEN try_cast(item[3] AS TIMESTAMPTZ) END AS acceptance_datetime
    FROM (SELECT file_id, cik, unnest(items) AS item, unnest(range(len(items))) AS pos FROM zipped)
)
SELECT * FROM listed
WHERE file_id NOT IN (
    SELECT file_id FROM listed
    WHERE form = '4' AND (accession_number IS NULL OR acceptance_datetime IS NULL)
)
