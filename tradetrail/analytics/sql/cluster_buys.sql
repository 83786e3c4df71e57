WITH purchases AS (
    SELECT upper(ticker) AS symbol, trade_date, insider_name, value
    FROM filing_transactions
    WHERE trade_type = 'P' AND trade_date IS NOT NULL
)
SELECT d.symbol, d.trade_date, count(DISTINCT insider_name) AS n_buyers, count(*) AS n_buys,
       coalesce(sum(abs(value)), 0)::DECIMAL(28, 2) AS buy_value
FROM (SELECT DISTINCT symbol, trade_date FROM purchases) d
JOIN purchases p ON p.symbol = d.symbol AND d.trade_date - p.trade_date BETWEEN 0 AND 13
GROUP BY d.symbol, d.trade_date
HAVING n_buyers >= 3
