-- uses: distinct_ciks, listed_company_filings, discover_filings
WITH companies AS (
    SELECT cik, 1::BIGINT AS n_ciks,
           (SELECT count(DISTINCT accession_number) FROM listed_company_filings f WHERE f.cik = c.cik)
               AS n_found,
           (SELECT count(*) FROM discover_filings d WHERE d.cik = c.cik AND is_new) AS n_added
    FROM distinct_ciks c
)
SELECT * FROM companies
UNION ALL
SELECT 'ALL', count(*), coalesce(sum(n_found), 0)::BIGINT, coalesce(sum(n_added), 0)::BIGINT
FROM companies
