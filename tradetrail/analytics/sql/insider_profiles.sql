SELECT insider_name, count(DISTINCT accession_number) AS n_filings, count(DISTINCT symbol) AS n_symbols,
       first(symbol ORDER BY n_in_symbol DESC, symbol) AS main_symbol,
       min(trade_date) AS first_trade, max(trade_date) AS last_trade,
       coalesce(sum(abs(value)) FILTER (trade_type = 'P'), 0)::DECIMAL(28, 2) AS buy_value,
       coalesce(sum(abs(value)) FILTER (trade_type = 'S'), 0)::DECIMAL(28, 2) AS sell_value
FROM (
    SELECT *, upper(ticker) AS symbol,
           count(*) OVER (PARTITION BY insider_name, upper(ticker)) AS n_in_symbol
    FROM filing_transactions
)
GROUP BY insider_name
