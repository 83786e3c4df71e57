-- uses: dedupe_candidates
SELECT accession_number, cik, 'pending' AS status, acceptance_datetime,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS created_at
FROM dedupe_candidates
ANTI JOIN to_process USING (accession_number)
ANTI JOIN processed_filings USING (accession_number)
