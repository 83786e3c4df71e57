-- uses: market_trades
SELECT symbol, trade_date AS quote_date, sum(price * abs(qty))::DOUBLE / sum(abs(qty)) AS day_price
FROM market_trades
GROUP BY symbol, trade_date
