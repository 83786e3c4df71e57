SELECT year(acceptance_datetime AT TIME ZONE 'UTC')::INTEGER AS acceptance_year,
       count(DISTINCT accession_number) AS n_filings, count(*) AS n_rows,
       coalesce(sum(qty), 0)::BIGINT AS net_qty,
       coalesce(sum(value), 0)::DECIMAL(28, 2) AS net_value,
       min(id) AS min_id, max(id) AS max_id
FROM filing_transactions
GROUP BY acceptance_year
