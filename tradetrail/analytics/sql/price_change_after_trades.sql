-- uses: market_trades, day_prices
SELECT id, trade_type, min(quote_date) AS later_date, arg_min(day_price, quote_date) AS later_price,
       later_price / price::DOUBLE AS price_ratio
FROM market_trades t
LEFT JOIN day_prices q ON q.symbol = t.symbol AND quote_date BETWEEN trade_date + 30 AND trade_date + 120
GROUP BY id, trade_type, price
