SELECT cik, accession_number, acceptance_datetime
FROM filing_refs
QUALIFY row_number() OVER (PARTITION BY accession_number ORDER BY acceptance_datetime, cik) = 1
