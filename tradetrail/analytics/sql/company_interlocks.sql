-- uses: ticker_to_cik
WITH seats AS (
    SELECT DISTINCT insider_name, cik FROM filing_transactions JOIN ticker_to_cik USING (id) WHERE is_dir
)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS n_shared
FROM seats a JOIN seats b ON a.insider_name = b.insider_name AND a.cik < b.cik
GROUP BY a.cik, b.cik
