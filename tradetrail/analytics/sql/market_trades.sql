SELECT *, upper(ticker) AS symbol
FROM filing_transactions
WHERE trade_type IN ('P', 'S') AND trade_date IS NOT NULL AND price > 0 AND qty != 0
