SELECT q.accession_number,
       'https://filings.example/Archives/edgar/data/' || q.cik || '/'
           || replace(q.accession_number, '-', '') || '/' || q.accession_number || '.txt' AS url,
       count(DISTINCT fetch_id) AS n_attempts,
       count(*) FILTER (http_status < 400 AND NOT contains(body, 'Request Rate Threshold Exceeded')) = 0
           AS needs_fetch
FROM to_process q
LEFT JOIN filing_texts USING (accession_number)
GROUP BY q.accession_number, q.cik
