SELECT DISTINCT accession_number, payload_id, processed_at
FROM filing_payloads JOIN processed_filings USING (accession_number)
