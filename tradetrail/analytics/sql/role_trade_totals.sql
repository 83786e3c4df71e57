WITH memberships AS (
    SELECT year(acceptance_datetime AT TIME ZONE 'UTC')::VARCHAR AS accepted,
           unnest(['ALL',
                   if(is_officer, 'officer', NULL),
                   if(is_dir, 'director', NULL),
                   if(is_10_percent_owner, 'ten_percent_owner', NULL),
                   if(is_officer OR is_dir OR is_10_percent_owner, NULL, 'none')]) AS insider_role,
           coalesce(trade_type, 'none') AS code, accession_number, qty, value
    FROM filing_transactions
)
SELECT coalesce(accepted, 'ALL') AS acceptance_year, insider_role, coalesce(code, 'ALL') AS trade_type,
       count(*) AS n_rows, count(DISTINCT accession_number) AS n_filings,
       coalesce(sum(qty), 0)::BIGINT AS net_qty, coalesce(sum(value), 0)::DECIMAL(28, 2) AS net_value
FROM memberships
WHERE insider_role IS NOT NULL
GROUP BY insider_role, CUBE (accepted, code)
