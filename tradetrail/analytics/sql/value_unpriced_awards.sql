-- uses: day_prices
SELECT id, max(quote_date) AS price_date, arg_max(day_price, quote_date) AS est_price,
       est_price * qty AS est_value
FROM filing_transactions
LEFT JOIN day_prices ON symbol = upper(ticker) AND quote_date BETWEEN trade_date - 90 AND trade_date
WHERE trade_type IN ('A', 'G') AND coalesce(price, 0) = 0 AND trade_date IS NOT NULL AND qty IS NOT NULL
GROUP BY id, qty
