SELECT * FROM to_process ANTI JOIN processed_filings USING (accession_number)
