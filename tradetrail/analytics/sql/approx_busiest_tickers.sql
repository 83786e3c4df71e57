SELECT upper(ticker) AS symbol, count(*) AS est_rows
FROM filing_transactions
GROUP BY symbol
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM filing_transactions)
