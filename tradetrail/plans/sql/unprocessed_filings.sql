SELECT * FROM filing_refs ANTI JOIN processed_filings USING (accession_number)
