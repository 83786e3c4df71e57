-- uses: listed_company_filings, directory_lookups
SELECT cik, lookup_value AS ticker,
       count(DISTINCT accession_number) AS n_listed,
       count(DISTINCT accession_number) FILTER (processed) AS n_processed,
       count(DISTINCT accession_number) FILTER (queued AND NOT processed) AS n_queued,
       count(DISTINCT accession_number) FILTER (NOT queued AND NOT processed) AS n_unseen,
       min(acceptance_datetime) FILTER (NOT processed) AS oldest_open
FROM (
    SELECT *,
           accession_number IN (SELECT accession_number FROM processed_filings) AS processed,
           accession_number IN (SELECT accession_number FROM to_process) AS queued
    FROM listed_company_filings
)
JOIN directory_lookups ON direction = 'cik_to_ticker' AND lookup_key = cik
GROUP BY cik, lookup_value
