-- uses: company_directory
SELECT 'ticker_to_cik' AS direction, upper(ticker) AS lookup_key,
       arg_max(cik, pos) AS lookup_value, count(DISTINCT cik) AS n_values
FROM company_directory
GROUP BY upper(ticker)
UNION ALL
SELECT 'cik_to_ticker', cik, arg_max(ticker, pos), count(DISTINCT ticker)
FROM company_directory
GROUP BY cik
