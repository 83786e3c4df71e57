-- uses: directory_editions, directory_entries
SELECT id, e.file_id, arg_max(cik, pos) AS cik
FROM filing_transactions t
ASOF LEFT JOIN directory_editions e ON t.acceptance_datetime >= e.fetched_at
LEFT JOIN directory_entries d ON d.file_id = e.file_id AND upper(d.ticker) = upper(t.ticker)
GROUP BY id, e.file_id
