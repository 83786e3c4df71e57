WITH priced AS (
    SELECT id, upper(ticker) AS symbol, year(trade_date) AS y, price
    FROM filing_transactions
    WHERE trade_type IN ('P', 'S') AND trade_date IS NOT NULL AND price > 0
),
medians AS (
    SELECT symbol, y, ((prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5)::DECIMAL(15, 3) AS median_price
    FROM (SELECT symbol, y, count(*) AS n, list(price ORDER BY price) AS prices FROM priced GROUP BY ALL)
    WHERE n >= 5
)
SELECT id, symbol, price, median_price
FROM priced JOIN medians USING (symbol, y)
WHERE price >= 10 * median_price OR 10 * price <= median_price
