SELECT (place // 100)::INTEGER AS page, (place % 100)::INTEGER AS pos,
       cik, accession_number, acceptance_datetime
FROM (
    SELECT *, row_number() OVER (ORDER BY acceptance_datetime DESC, accession_number, cik) - 1 AS place
    FROM (SELECT DISTINCT cik, accession_number, acceptance_datetime FROM filing_refs)
)
WHERE place < 300
