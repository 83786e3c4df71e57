-- uses: listed_company_filings
SELECT accession_number, cik, status, acceptance_datetime, created_at, false AS is_new
FROM to_process
UNION ALL
SELECT accession_number, cik, 'pending', acceptance_datetime, TIMESTAMPTZ '2025-02-01 00:00:00+00', true
FROM listed_company_filings
ANTI JOIN to_process USING (accession_number)
ANTI JOIN processed_filings USING (accession_number)
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY acceptance_datetime, cik) = 1
