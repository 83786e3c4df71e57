SELECT accession_number, cik, acceptance_datetime,
       accession_number IN (SELECT accession_number FROM processed_filings) AS is_processed
FROM filing_refs
