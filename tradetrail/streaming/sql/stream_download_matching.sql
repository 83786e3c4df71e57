SELECT q.accession_number, fetch_id IS NOT NULL AS is_matched, fetch_id, fetched_at
FROM to_process q
LEFT JOIN (
    FROM filing_texts WHERE http_status < 400 AND NOT contains(body, 'Request Rate Threshold Exceeded')
) d ON d.accession_number = q.accession_number
   AND fetched_at BETWEEN created_at - INTERVAL 24 HOUR AND created_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY q.accession_number ORDER BY fetched_at, fetch_id) = 1
