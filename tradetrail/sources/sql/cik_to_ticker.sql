-- uses: directory_lookups
SELECT accession_number, cik, lookup_value AS ticker
FROM (SELECT accession_number, lpad(cik, greatest(10, length(cik))::INTEGER, '0') AS cik FROM to_process)
LEFT JOIN (FROM directory_lookups WHERE direction = 'cik_to_ticker') ON lookup_key = cik
